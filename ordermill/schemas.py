"""Table schemas and helpers for enforcing them on DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordermill.errors import MissingColumnsError

Schema = Mapping[str, str]

AMOUNT_TYPE = "DECIMAL(18,2)"
REVENUE_TYPE = "DECIMAL(28,2)"

CUSTOMERS_SCHEMA = {"customer_id": "BIGINT", "customer_name": "STRING"}
ORDERS_SCHEMA = {
    "order_id": "BIGINT",
    "total_amount": AMOUNT_TYPE,
    "order_date": "DATE",
    "customer_id": "BIGINT",
}
ENRICHED_ORDERS_SCHEMA = ORDERS_SCHEMA | {"customer_name": "STRING"}
CUSTOMER_FEATURES_SCHEMA = CUSTOMERS_SCHEMA | {
    "total_orders": "BIGINT",
    "total_revenue": REVENUE_TYPE,
    "repeat_customer": "INT",
}
LABELLED_CUSTOMERS_SCHEMA = {
    "customer_id": "BIGINT",
    "total_orders": "BIGINT",
    "total_revenue": "DOUBLE",
    "repeat_customer": "INT",
}
REPEAT_SCORES_SCHEMA = {
    "customer_id": "BIGINT",
    "total_orders": "BIGINT",
    "total_revenue": REVENUE_TYPE,
    "probability": "DOUBLE",
    "prediction": "INT",
}

SUMMARY_SCHEMA = {
    "total_revenue": REVENUE_TYPE,
    "unique_customers": "BIGINT",
    "total_orders": "BIGINT",
}
TOP_CUSTOMERS_SCHEMA = {
    "customer_id": "BIGINT",
    "total_revenue": REVENUE_TYPE,
    "revenue_rank": "INT",
}
WEEKLY_REVENUE_SCHEMA = {"week_end": "DATE", "total_revenue": REVENUE_TYPE}
DASHBOARD_SETTINGS_SCHEMA = {
    "setting_id": "BIGINT",
    "start_date": "DATE",
    "end_date": "DATE",
    "min_amount": "BIGINT",
    "min_orders": "BIGINT",
}

CUSTOMER_LINES_SCHEMA = {
    "line_no": "BIGINT",
    "customer_id": "STRING",
    "name": "STRING",
    "address": "STRING",
}
ORDER_LINES_SCHEMA = {
    "line_no": "BIGINT",
    "id": "STRING",
    "total_amount": "STRING",
    "created_at": "STRING",
    "customer_id": "STRING",
    "note": "STRING",
}
ORDER_FILES_SCHEMA = {"file_id": "BIGINT", "file_name": "STRING", "csv_text": "STRING"}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing every missing required column."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(source, missing_columns)
    return df


def conform_to_schema(
    df: DataFrame, schema: Schema, keep: Iterable[str] = ()
) -> DataFrame:
    """Select and cast the schema's columns in schema order, followed by the columns in ``keep``."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items()), *keep
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def create_small_df(
    spark: SparkSession, records: Sequence[Mapping], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as a report or model weights.

    The records are transferred via Arrow, so reading the DataFrame does not start a Python worker.
    """
    if not records:
        return create_empty_df(spark, schema)
    columns = {name: [record.get(name) for record in records] for name in schema}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))
