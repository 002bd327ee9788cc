"""Queries for order amount outliers and per-customer features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.ml.splits import FEATURES
from ordermill.operators import features, outliers
from ordermill.operators.cleaning import select_mergeable_orders
from ordermill.operators.drift import compute_feature_drift
from ordermill.operators.merging import upsert_rows
from ordermill.operators.outliers import (
    FENCE_STATISTICS_SCHEMA,
    exact_fences,
    aggregate_customer_amounts,
)
from ordermill.plans.features import prepare_features, remove_outliers, write_features
from ordermill.plans.incremental import refresh_features
from ordermill.queries.inputs import read_orders_and_customers
from ordermill.session import materialize, persisted
from ordermill.sources.tables import read_table
from ordermill.sources.warehouse import Warehouse

# The feature table stores revenue as an exact decimal; models and their consumers expect a double.
MODEL_FEATURES_SCHEMA = schemas.CUSTOMER_FEATURES_SCHEMA | {"total_revenue": "DOUBLE"}


def amount_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles and outlier fences used in feature preparation."""
    fences = exact_fences(_read_customer_amount_pairs(spark, data_dir))
    return schemas.create_small_df(
        spark, [fences.statistics()], FENCE_STATISTICS_SCHEMA
    )


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and outlier fences in a single pass."""
    fences = outliers.estimated_fences(_read_customer_amount_pairs(spark, data_dir))
    return schemas.create_small_df(
        spark, [fences.statistics()], FENCE_STATISTICS_SCHEMA
    ).drop("iqr")


def iterated_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat outlier removal until no more rows are removed, and return the fences for each iteration."""
    iteration_rows = [
        {"round_no": round_no, "removed_count": removed_count} | fences.statistics()
        for round_no, (fences, removed_count) in enumerate(
            outliers.compute_iterative_fences(
                _read_customer_amount_pairs(spark, data_dir)
            ),
            start=1,
        )
    ]
    schema = {"round_no": "INT"} | FENCE_STATISTICS_SCHEMA | {"removed_count": "BIGINT"}
    return schemas.create_small_df(spark, iteration_rows, schema).drop("iqr")


def amount_outlier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose amounts are treated as outliers in feature preparation."""
    orders = read_table(spark, data_dir, "stored_orders")
    return outliers.find_outliers(
        orders, exact_fences(aggregate_customer_amounts(orders))
    )


def training_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove training rows with an outlier in either feature, then write and return the remaining rows."""
    labelled = read_table(spark, data_dir, "labelled_customers")
    return remove_outliers(
        Warehouse.scratch(spark), "training_rows", labelled, FEATURES
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table: per-customer orders and revenue excluding outliers, and the repeat label."""
    result = prepare_features(
        Warehouse.scratch(spark), *read_orders_and_customers(spark, data_dir)
    )
    return schemas.conform_to_schema(result.table, MODEL_FEATURES_SCHEMA)


def approx_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table using approximate quartiles, and return it with those quartiles as columns."""
    feature_table = Warehouse.scratch(spark).customer_features
    fence_stats = write_features(
        feature_table,
        *read_orders_and_customers(spark, data_dir),
        outliers.estimated_fences
    ).statistics()
    quartile_columns = {
        name: F.lit(fence_stats.get(name)).cast("DOUBLE") for name in ("q1", "q3")
    }
    return schemas.conform_to_schema(
        feature_table.read(), schemas.LABELLED_CUSTOMERS_SCHEMA
    ).withColumns(quartile_columns)


def customer_features_all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features without deduplicating orders by amount, flagging customers whose label changes as a result."""
    orders, customers = read_orders_and_customers(spark, data_dir)
    features_df = features.build_features_from_all_orders(
        orders, customers, exact_fences(orders)
    )
    return schemas.conform_to_schema(
        features_df, MODEL_FEATURES_SCHEMA, keep=["single_price_repeat"]
    )


def customer_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows removed in feature preparation, and the customers left without orders or labelled as repeat."""
    orders, customers = read_orders_and_customers(spark, data_dir)
    with persisted(aggregate_customer_amounts(orders)) as customer_amounts_df:
        return materialize(
            features.audit_features(
                customer_amounts_df, customers, exact_fences(customer_amounts_df)
            )
        )


def customer_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored feature table with the order export, and return it with changed customers flagged."""
    orders, customers = read_orders_and_customers(spark, data_dir)
    feature_table = Warehouse.scratch(spark).customer_features
    write_features(feature_table, orders, customers)
    incoming_df = materialize(
        select_mergeable_orders(read_table(spark, data_dir, "order_export"))
    )
    refreshed_df = refresh_features(
        feature_table, upsert_rows(orders, incoming_df, "order_id"), customers
    )
    return schemas.conform_to_schema(
        refreshed_df,
        schemas.LABELLED_CUSTOMERS_SCHEMA,
        keep=["action != 'kept' AS changed"],
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each feature between the training table and the stored customers."""
    orders, customers = read_orders_and_customers(spark, data_dir)
    with persisted(aggregate_customer_amounts(orders)) as customer_amounts_df:
        scoring_df = features.build_features(
            customer_amounts_df, customers, exact_fences(customer_amounts_df)
        )
        return compute_feature_drift(
            read_table(spark, data_dir, "labelled_customers"), scoring_df, FEATURES
        )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each customer's revenue across the stored orders, the dashboard and the feature table."""
    return features.reconcile_revenue(*read_orders_and_customers(spark, data_dir))


def _read_customer_amount_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_customer_amounts(read_table(spark, data_dir, "stored_orders"))
