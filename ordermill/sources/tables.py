"""Read input tables from a data directory containing one ``<name>.parquet`` file or folder per table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.session import run_concurrently

INPUT_TABLES = {
    "customer_export": schemas.CUSTOMER_LINES_SCHEMA,
    "order_export": schemas.ORDER_LINES_SCHEMA,
    "order_files": schemas.ORDER_FILES_SCHEMA,
    "stored_customers": schemas.CUSTOMERS_SCHEMA,
    "stored_orders": schemas.ORDERS_SCHEMA,
    "labelled_customers": schemas.LABELLED_CUSTOMERS_SCHEMA,
    "dashboard_settings": schemas.DASHBOARD_SETTINGS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table. A missing declared column raises an error instead of being filled with nulls."""
    schema = INPUT_TABLES[name]
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return schemas.require_columns(df, schema, name).selectExpr(*schema)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, listing their files and reading their Parquet footers concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )
