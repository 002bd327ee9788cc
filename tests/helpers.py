"""Helpers for comparing results and running DuckDB SQL against a data directory."""

from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.sources.tables import INPUT_TABLES
from ordermill.sources.warehouse import Warehouse


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(tuple, result),
        key=lambda row: [(value is not None, value) for value in row],
    )


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return to_sorted_rows(run_sql(data_dir, sql))


def read_stored_rows(warehouse: Warehouse, table_name: str) -> list[tuple]:
    """Read the rows of a table's latest commit directly with PyArrow, bypassing ordermill's readers."""
    return to_sorted_rows(
        pq.read_table(max(Path(warehouse.root.path, table_name).glob("[0-9]*")))
    )


def assert_rows_equal(actual, expected, tolerance: float = 1e-12) -> None:
    """Assert that the rows are equal, ignoring order. Floats are compared with a relative ``tolerance``."""
    expected_approx = [
        tuple(
            pytest.approx(value, rel=tolerance) if isinstance(value, float) else value
            for value in row
        )
        for row in to_sorted_rows(expected)
    ]
    assert to_sorted_rows(actual) == expected_approx


def make_df(spark: SparkSession, schema: schemas.Schema, *rows: tuple) -> DataFrame:
    return schemas.create_small_df(
        spark, [dict(zip(schema, row)) for row in rows], schema
    )


def make_order(
    order_id: int | None,
    amount: int | str | None,
    iso_date: str | None,
    customer_id: int | None,
) -> tuple:
    """Build a row of the orders table from primitive values."""
    return (
        order_id,
        None if amount is None else Decimal(amount),
        iso_date and date.fromisoformat(iso_date),
        customer_id,
    )
