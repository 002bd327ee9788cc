"""Data quality checks for raw exports and stored tables. Each returns its findings as a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.exports import ORDER_EXPORT, Export
from ordermill.functions.fields import is_missing
from ordermill.functions.measures import count_total
from ordermill.operators.cleaning import is_field_missing, parse_lines, unreadable
from ordermill.operators.joins import lookup_join, filter_unknown_customers
from ordermill.schemas import union_by_name
from ordermill.session import materialize


def profile_fields(lines: DataFrame, export: Export) -> DataFrame:
    """Count the missing and unparseable values of each loaded field in a single scan."""
    field_counts = [
        F.struct(
            F.expr(f"'{export.name}' AS table_name"),
            F.expr(f"'{field.header}' AS column_name"),
            F.expr("count(*) AS line_count"),
            F.count_if(is_field_missing(field)).alias("missing_count"),
            F.count_if(unreadable(field)).alias("unreadable_count"),
        )
        for field in export.fields
    ]
    return (
        parse_lines(lines, export)
        .agg(F.array(*field_counts).alias("counts"))
        .selectExpr("inline(counts)")
    )


def find_invalid_fields(lines: DataFrame, export: Export) -> DataFrame:
    """Return one row per field value that cannot be parsed as its type, with the raw text."""
    field_structs = [
        F.struct(
            F.expr(f"'{field.header}' AS column_name"),
            F.when(unreadable(field), F.expr(f"raw.{field.header}")).alias(
                "field_text"
            ),
        )
        for field in export.fields
    ]
    return (
        parse_lines(lines, export)
        .where("NOT readable")
        .select(
            F.expr(f"'{export.name}' AS table_name"),
            "line_no",
            F.inline(F.array(*field_structs)),
        )
        .where("field_text IS NOT NULL")
    )


def find_duplicate_keys(lines: DataFrame, export: Export) -> DataFrame:
    """Return keys that occur on multiple parseable lines. A version_count above 1 means their values conflict."""
    versions = (
        parse_lines(lines, export)
        .where(f"readable AND {export.key} IS NOT NULL")
        .groupBy(*export.columns)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(line_no) AS lowest"),
            F.expr("max(line_no) AS highest"),
        )
    )
    key_stats = versions.groupBy(F.expr(f"{export.key} AS key_value")).agg(
        F.expr("sum(copies) AS line_count"),
        F.expr("count(*) AS version_count"),
        F.expr("min(lowest) AS first_line_no"),
        F.expr("max(highest) AS last_line_no"),
    )
    return key_stats.where("line_count > 1").selectExpr(
        f"'{export.name}' AS table_name", "*"
    )


def find_orders_without_customer(order_lines: DataFrame) -> DataFrame:
    """Return export lines with a missing customer_id, parsing the other fields where possible."""
    missing_customer = order_lines.where(is_missing("customer_id"))
    return parse_lines(missing_customer, ORDER_EXPORT).selectExpr(
        "line_no", "order_id", "total_amount", "order_time"
    )


def find_duplicate_uploads(files: DataFrame) -> DataFrame:
    """Return files whose content duplicates an earlier upload, identified by first_file_id."""
    digests = materialize(
        files.selectExpr("file_id", "file_name", "sha2(csv_text, 256) AS digest")
    )
    digest_stats = digests.groupBy("digest").agg(
        F.expr("min(file_id) AS first_file_id"), F.expr("count(*) AS uploads")
    )
    duplicates = lookup_join(
        digests, digest_stats.where("uploads > 1"), "digest", spread_by="file_id"
    )
    return duplicates.where("file_id > first_file_id").selectExpr(
        "file_id", "file_name", "first_file_id"
    )


def find_null_keys(rows: DataFrame, key: str = "customer_id") -> DataFrame:
    """Return the rows of a stored table with a null key. There should be none after a valid import."""
    return rows.where(f"{key} IS NULL")


def find_nonpositive_amounts(orders: DataFrame) -> DataFrame:
    """Return orders with a zero or negative amount. The import accepts zero amounts."""
    return orders.where("total_amount <= 0")


def null_profile(rows: DataFrame, table_name: str) -> DataFrame:
    """Return each column's null count, along with the table's shape and the number of rows with any null."""
    columns = rows.columns
    null_counts = ", ".join(f"'{name}', count_if({name} IS NULL)" for name in columns)
    any_null = " OR ".join(f"{name} IS NULL" for name in columns)
    return rows.selectExpr(
        f"map({null_counts}) AS nulls",
        "count(*) AS row_count",
        f"count_if({any_null}) AS rows_with_null",
    ).selectExpr(
        f"'{table_name}' AS table_name",
        "explode(nulls) AS (column_name, null_count)",
        "row_count",
        f"{len(columns)} AS column_count",
        "rows_with_null",
    )


def find_orphan_keys(
    rows: DataFrame, table_name: str, customers: DataFrame
) -> DataFrame:
    """Return referenced customer ids that are missing from the customers table, with their row counts."""
    counts = rows.groupBy("customer_id").agg(F.expr("count(*) AS row_count"))
    return filter_unknown_customers(counts, customers).selectExpr(
        f"'{table_name}' AS table_name", "*"
    )


def run_load_checks(
    customers: DataFrame, orders: DataFrame, labelled: DataFrame
) -> DataFrame:
    """Return one row counting each table's rows and the orders with a null customer id or nonpositive amount."""
    counts = union_by_name(
        [
            customers.selectExpr("count(*) AS customer_rows"),
            orders.selectExpr(
                "count(*) AS order_rows",
                "count_if(customer_id IS NULL) AS null_customer_orders",
                "count_if(total_amount <= 0) AS nonpositive_orders",
            ),
            labelled.selectExpr("count(*) AS labelled_rows"),
        ]
    )
    count_columns = (
        "customer_rows",
        "order_rows",
        "labelled_rows",
        "null_customer_orders",
        "nonpositive_orders",
    )
    return counts.agg(*map(count_total, count_columns))


def diff_customers(
    stored: DataFrame, replacement: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the customers that ``replacement`` would add, remove or rename, with their stored_order_count."""
    old = stored.selectExpr(
        "customer_id", "customer_name AS old_name", "true AS in_old"
    )
    new = replacement.selectExpr(
        "customer_id", "customer_name AS new_name", "true AS in_new"
    )
    order_counts = orders.groupBy("customer_id").count()
    change_type_expr = """CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed'
                     WHEN NOT old_name <=> new_name THEN 'renamed' END"""
    return (
        old.join(new, "customer_id", "full")
        .selectExpr(
            "customer_id", f"{change_type_expr} AS change_type", "old_name", "new_name"
        )
        .where("change_type IS NOT NULL")
        .join(order_counts, "customer_id", "left")
        .selectExpr("* EXCEPT (count)", "coalesce(count, 0) AS stored_order_count")
    )
