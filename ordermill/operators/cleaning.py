"""Parse, validate and deduplicate the raw lines of an export.

A line is rejected for the first reason that applies: 'unreadable', 'negative_amount', 'missing_amount',
'missing_customer', 'duplicate'. Deduplication therefore keeps the first *valid* line for each key.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.exports import ORDER_EXPORT, Export, Field
from ordermill.functions.fields import is_missing
from ordermill.operators.joins import select_hot_keys, lookup_join
from ordermill.operators.merging import keep_first
from ordermill.schemas import require_columns
from ordermill.session import materialize


def parse_lines(
    lines: DataFrame, export: Export, position_columns: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Rename and cast the export's fields. Missing or unparseable values become null.

    Besides ``position_columns`` and the parsed values, the result has the original strings in the ``raw`` struct,
    all other columns in ``unloaded``, a ``readable`` flag and, for orders, the ``order_date`` stored in tables.
    """
    require_columns(lines, [*position_columns, *export.headers], export.name)
    extra_columns = ", ".join(
        f"`{name}`"
        for name in lines.columns
        if name not in (*position_columns, *export.headers)
    )
    raw_df = lines.selectExpr(
        *position_columns,
        f"struct({', '.join(export.headers)}) AS raw",
        f"struct({extra_columns}) AS unloaded",
    )
    values = F.struct(
        *(
            field.parse(f"raw.{field.header}").alias(field.column)
            for field in export.fields
        )
    )
    # The generator ensures each field is parsed once; Catalyst would copy a plain projection into every later filter.
    parsed = raw_df.select("*", F.inline(F.array(values)))
    derived_columns = {
        "readable": ~reduce(operator.or_, map(unreadable, export.fields))
    }
    if "order_time" in export.columns:
        derived_columns["order_date"] = F.expr("CAST(order_time AS DATE)")
    return parsed.withColumns(derived_columns)


def is_field_missing(field: Field) -> Column:
    """Return a predicate matching parsed lines where this field is missing."""
    return F.expr(f"{field.column} IS NULL") & is_missing(f"raw.{field.header}")


def unreadable(field: Field) -> Column:
    """Return a predicate matching parsed lines where this field is present but cannot be parsed as its type."""
    return F.expr(f"{field.column} IS NULL") & ~is_missing(f"raw.{field.header}")


def with_rejection_reason(
    parsed: DataFrame, export: Export, amount_required: bool | None = None
) -> DataFrame:
    """Add a ``reason`` column with the first row-level validation failure, or null for valid lines.

    By default, missing amounts are allowed only if the export has no negative amounts. Jobs that never see
    the full input, such as streaming jobs, pass ``amount_required=True``.
    """
    rules = {"unreadable": "NOT readable"}
    if export.has_amounts:
        rules["negative_amount"] = "total_amount < 0"
        if amount_required is None:
            # ``first`` scans partitions incrementally until it finds a row, whereas ``isEmpty`` opens them all.
            amount_required = (
                parsed.where("readable AND total_amount < 0").select("readable").first()
                is not None
            )
        if amount_required:
            rules["missing_amount"] = "total_amount IS NULL"
    rules["missing_customer"] = "customer_id IS NULL"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
    )
    return parsed.selectExpr("*", f"CASE {when_clauses} END AS reason")


def select_accepted_rows(validated: DataFrame, export: Export) -> DataFrame:
    """Return the first valid line (null ``reason``) for each key, projected to the table schema."""
    valid_df = validated.where("reason IS NULL").selectExpr(
        *export.with_line_numbers().table_schema
    )
    return keep_first(valid_df, export.key).select(*export.table_schema)


def clean_lines(lines: DataFrame, export: Export) -> DataFrame:
    """Parse, validate and deduplicate a complete export into table rows."""
    return select_accepted_rows(
        with_rejection_reason(parse_lines(lines, export), export), export
    )


def select_mergeable_orders(order_lines: DataFrame) -> DataFrame:
    """Return cleaned orders with a non-null order_id, which can be matched against stored orders."""
    return clean_lines(order_lines, ORDER_EXPORT).where("order_id IS NOT NULL")


def select_rejected_lines(validated: DataFrame, export: Export) -> DataFrame:
    """Return the lines dropped by ``select_accepted_rows``.

    Each has its line_no, reason, kept_line_no (duplicates only) and all original fields.
    """
    duplicate_keys = materialize(
        validated.groupBy(export.key)
        .agg(
            F.expr("min(line_no) FILTER (WHERE reason IS NULL) AS first_valid"),
            F.expr("count(*) AS count"),
        )
        .where("count > 1")
    )
    hot_keys = select_hot_keys(duplicate_keys, export.key)
    return (
        lookup_join(
            validated,
            duplicate_keys,
            export.key,
            "line_no",
            "left",
            null_safe=True,
            hot=hot_keys,
        )
        .where("reason IS NOT NULL OR line_no > first_valid")
        .selectExpr(
            "line_no",
            "coalesce(reason, 'duplicate') AS reason",
            "IF(reason IS NULL, first_valid, NULL) AS kept_line_no",
            "raw.*",
            "unloaded.*",
        )
    )
