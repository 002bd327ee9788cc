"""Feature preparation: build the model training table from the customers and orders tables."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from ordermill import schemas
from ordermill.operators.features import (
    FEATURE_AUDIT_SCHEMA,
    build_features,
    audit_features,
)
from ordermill.operators.outliers import (
    FENCE_STATISTICS_SCHEMA,
    Fences,
    compute_column_fences,
    exact_fences,
    aggregate_customer_amounts,
)
from ordermill.session import run_concurrently, persisted
from ordermill.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
FEATURE_REPORT_SCHEMA = FENCE_STATISTICS_SCHEMA | FEATURE_AUDIT_SCHEMA
COLUMN_BOUNDS_SCHEMA = (
    {"column_name": "STRING", "value_count": "BIGINT"}
    | dict.fromkeys(("q1", "q3", "lower_bound", "upper_bound"), "DOUBLE")
    | {"rejected_rows": "BIGINT"}
)

OutlierBoundsFn = Callable[[DataFrame], Fences]


class PreparedFeatures(NamedTuple):
    """The written feature table with its outlier fences, audit counts and preview rows."""

    table: DataFrame
    fences: Fences
    account: Row
    preview: list[Row]


def write_features(
    table: Table,
    orders: DataFrame,
    customers: DataFrame,
    compute_fences: OutlierBoundsFn = exact_fences,
) -> Fences:
    """Overwrite a feature table without generating a report, and return the fences used."""
    with persisted(aggregate_customer_amounts(orders)) as pairs:
        fences = compute_fences(pairs)
        table.replace(build_features(pairs, customers, fences))
    return fences


def feature_report(warehouse: Warehouse) -> Table:
    """Return the audit table for the latest feature run. It is written last, so its run id marks completion."""
    return warehouse.table("feature_report", FEATURE_REPORT_SCHEMA)


def remove_outliers(
    warehouse: Warehouse, name: str, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Overwrite the table ``name`` with the rows within the fences of all numeric ``columns``, and return it.

    All fences are computed before any rows are removed. They are logged and stored in ``<name>_fences`` with each
    column's rejected row count, which includes nulls.
    """
    fences = compute_column_fences(schemas.require_columns(df, columns, name), columns)
    predicates = {
        column: f"({bounds.holds(column)}) IS TRUE" for column, bounds in fences.items()
    }
    inliers, (total_count, *rejected_counts) = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(name, dict(df.dtypes)).replace(
            df.where(" AND ".join(predicates.values()))
        ),
        lambda: df.selectExpr(
            "count(*)",
            *(f"count_if(NOT {predicate})" for predicate in predicates.values()),
        ).first(),
    )
    report = [
        bounds.statistics()
        | {"column_name": column, "value_count": bounds.count, "rejected_rows": count}
        for (column, bounds), count in zip(fences.items(), rejected_counts)
    ]
    report_table = warehouse.table(f"{name}_fences", COLUMN_BOUNDS_SCHEMA)
    report_table.replace(
        schemas.create_small_df(warehouse.spark, report, COLUMN_BOUNDS_SCHEMA)
    )
    log.info(
        "removed %d of %d rows by these fences: %s",
        total_count - inliers.count(),
        total_count,
        report,
    )
    return inliers


def prepare_features(
    warehouse: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    compute_fences: OutlierBoundsFn = exact_fences,
    run_id: str | None = None,
) -> PreparedFeatures:
    """Overwrite ``customer_features``, then write and log its ``feature_report``."""
    with persisted(aggregate_customer_amounts(orders)) as pairs:
        fences = compute_fences(pairs)
        features, audit = run_concurrently(
            warehouse.spark,
            lambda: warehouse.customer_features.replace(
                build_features(pairs, customers, fences), run_id
            ),
            lambda: audit_features(pairs, customers, fences).first(),
        )
    report = schemas.create_small_df(
        warehouse.spark, [fences.statistics() | audit.asDict()], FEATURE_REPORT_SCHEMA
    )
    preview, _ = run_concurrently(
        warehouse.spark,
        lambda: features.orderBy("customer_id").take(PREVIEW_ROWS),
        lambda: feature_report(warehouse).replace(report, run_id),
    )
    prepared = PreparedFeatures(features, fences, audit, preview)
    _log_report(prepared)
    return prepared


def _log_report(prepared: PreparedFeatures) -> None:
    audit = prepared.account
    log.info("read %d customers and %d orders", audit.customer_rows, audit.order_rows)
    log.info("amount fences: %s", prepared.fences.statistics())
    log.info(
        "removed %d of %d price pairs (outliers or no amount)",
        audit.removed_pairs,
        audit.distinct_pairs,
    )
    log.info("%d customers have no counted order", audit.zero_order_customers)
    log.info(
        "the feature table has %d rows and %d columns, and begins:\n%s",
        audit.customer_rows,
        len(prepared.table.columns),
        "\n".join(map(str, prepared.preview)),
    )
    if audit.null_name_customers:
        log.warning(
            "the feature table holds nulls: %d customers have no name",
            audit.null_name_customers,
        )
