"""Tests for reading and writing relational database tables over JDBC."""

import pytest
from pyspark.sql import DataFrameWriter

from ordermill.errors import StorageError
from ordermill.schemas import CUSTOMERS_SCHEMA, ORDERS_SCHEMA
from ordermill.sources.database import Database, in_memory_database
from tests.helpers import make_df, make_order, to_sorted_rows


def test_table_overwrite_partitioned_read_and_column_selection(spark):
    with in_memory_database(spark) as database:
        database.replace(
            "orders",
            make_df(spark, ORDERS_SCHEMA, make_order(1, 1, None, 1)),
            ORDERS_SCHEMA,
        )
        rows = [
            make_order(None, "0.01", "1999-12-31", 7),
            *(make_order(2**40 + n, n, None, 7) for n in range(1200)),
        ]
        database.replace("orders", make_df(spark, ORDERS_SCHEMA, *rows), ORDERS_SCHEMA)

        partitioned_df = database.read(spark, "orders", split_on="order_id")
        assert to_sorted_rows(partitioned_df) == rows
        assert partitioned_df.rdd.getNumPartitions() == database.connections
        assert to_sorted_rows(
            database.read(spark, "orders", ["customer_id"]).distinct()
        ) == [(7,)]


def test_load_is_retried_after_duplicate_write(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    modes_per_attempt = [["overwrite", "append"], ["overwrite"]]

    def duplicate_first_write(writer, url, table, mode, properties):
        for actual_mode in modes_per_attempt.pop(0):
            original_jdbc(writer, url, table, actual_mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    with in_memory_database(spark) as database:
        database.replace(
            "customers", make_df(spark, CUSTOMERS_SCHEMA, (1, "a")), CUSTOMERS_SCHEMA
        )
        assert to_sorted_rows(database.read(spark, "customers")) == [(1, "a")]


def test_connection_failure_raises_storage_error(spark):
    with pytest.raises(StorageError, match="reading database table orders"):
        Database("jdbc:unknown:nowhere").read(spark, "orders")
    with pytest.raises(StorageError, match="replacing database table orders"):
        Database("jdbc:unknown:nowhere").replace(
            "orders", make_df(spark, ORDERS_SCHEMA), ORDERS_SCHEMA
        )


def test_reads_session_config_and_omits_password_from_repr(spark, session_settings):
    # The URL and password are dummy values.
    session_settings(
        {
            "spark.ordermill.jdbc.url": "jdbc:unknown:shop",
            "spark.ordermill.jdbc.password": "made-up",
        }
    )
    database = Database.of_session(spark)
    assert (database.url, database.properties) == (
        "jdbc:unknown:shop",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
