"""Tests for warehouse tables, merges and incremental refreshes."""

import re
from datetime import date
from pathlib import Path

import pytest

from ordermill.errors import StorageError
from ordermill.operators.filters import DateRange
from ordermill.plans import incremental
from ordermill.plans.features import write_features
from ordermill.schemas import (
    CUSTOMER_LINES_SCHEMA,
    CUSTOMERS_SCHEMA,
    ORDER_LINES_SCHEMA,
    ORDERS_SCHEMA,
)
from ordermill.sources import warehouse as warehouse_module
from tests.helpers import make_df, make_order, to_sorted_rows, read_stored_rows


def test_unwritten_table_reads_as_empty(warehouse):
    assert not warehouse.orders.exists()
    assert (
        warehouse.orders.read().columns == list(ORDERS_SCHEMA)
        and warehouse.orders.read().isEmpty()
    )


def test_replace_preserves_snapshot_for_existing_readers(spark, warehouse):
    snapshot = warehouse.customers.replace(make_df(spark, CUSTOMERS_SCHEMA, (1, "a")))
    assert to_sorted_rows(
        warehouse.customers.replace(make_df(spark, CUSTOMERS_SCHEMA, (2, "b")))
    ) == [(2, "b")]
    assert to_sorted_rows(snapshot) == [(1, "a")]


def test_partial_write_failure_leaves_table_unchanged(spark, warehouse):
    warehouse.customers.replace(make_df(spark, CUSTOMERS_SCHEMA, (1, "a")))
    failing_df = spark.range(100).selectExpr(
        "id AS customer_id", "IF(id < 99, 'x', raise_error('lost')) AS customer_name"
    )
    with pytest.raises(StorageError, match="customers"):
        warehouse.customers.replace(failing_df)
    assert to_sorted_rows(warehouse.customers.read()) == [(1, "a")]


def test_writes_are_idempotent_per_commit_label(spark, warehouse):
    log_table = warehouse.append_table("log", CUSTOMERS_SCHEMA)
    for name, label in (("a", "batch-1"), ("b", "batch-11"), ("c", "batch-1")):
        log_table.append(make_df(spark, CUSTOMERS_SCHEMA, (1, name)), label)
        warehouse.customers.upsert(
            make_df(spark, CUSTOMERS_SCHEMA, (1, name)), label=label
        )
    assert to_sorted_rows(log_table.read()) == [(1, "a"), (1, "b")]
    assert to_sorted_rows(warehouse.customers.read()) == [(1, "b")]


def test_commit_label_with_path_traversal_is_rejected(spark, warehouse):
    with pytest.raises(StorageError, match="label"):
        warehouse.customers.replace(make_df(spark, CUSTOMERS_SCHEMA), "../elsewhere")


def test_compaction_preserves_upserts(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_CHANGE_COMMITS", 2)
    expected = {}
    for upserts in ({1: "a", 2: "b", None: "c"}, {1: None}, {2: "d"}, {None: "e"}, {}):
        warehouse.customers.upsert(make_df(spark, CUSTOMERS_SCHEMA, *upserts.items()))
        expected |= upserts
        assert to_sorted_rows(warehouse.customers.read()) == to_sorted_rows(
            expected.items()
        )


def test_orders_use_partition_pruning_and_rewrite_only_affected_months(
    spark, warehouse, at_scale, capsys
):
    def get_rewritten_months() -> list[str]:
        latest_commit = max(Path(warehouse.orders.folder.path).glob("commit=*"))
        return sorted(
            partition.name.removeprefix("order_month=")
            for partition in latest_commit.glob("order_month=*")
        )

    existing_rows = [
        make_order(month, 1, f"2024-0{month}-15", 1) for month in range(1, 6)
    ]
    warehouse.orders.replace(make_df(spark, ORDERS_SCHEMA, *existing_rows[:4]))
    warehouse.orders.append(
        make_df(
            spark,
            ORDERS_SCHEMA,
            existing_rows[4],
            make_order(6, 1, "2024-02-01", 1),
            make_order(7, 1, "2024-04-01", 1),
        )
    )
    upserts = [make_order(1, 2, "2024-02-02", 1), make_order(8, 2, None, 1)]
    incremental.merge_into(
        warehouse.orders, make_df(spark, ORDERS_SCHEMA, *upserts, existing_rows[2])
    )
    assert get_rewritten_months() == ["0", "202401", "202402"]
    reload_range = DateRange(date(2024, 4, 2), date(2024, 5, 31))
    incremental.reload_date_range(
        warehouse.orders, make_df(spark, ORDERS_SCHEMA), reload_range
    )
    assert get_rewritten_months() == ["202404", "202405"]
    assert to_sorted_rows(
        warehouse.orders.read().select("order_id", "total_amount")
    ) == [
        (1, 2),
        (2, 1),
        (3, 1),
        (6, 1),
        (7, 1),
        (8, 2),
    ]

    february_orders = warehouse.orders.read(
        DateRange(date(2024, 2, 2), date(2024, 2, 29))
    )
    february_orders.explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and re.search(
        r"PartitionFilters: .*order_month#\d+ >= 202402", plan
    )
    assert to_sorted_rows(february_orders) == [upserts[0], existing_rows[1]]


def test_merge_recovers_from_interruption_and_writes_only_changed_rows(
    spark, warehouse, stop_before_writing
):
    existing_rows = [(1, "same"), (2, "old"), (3, None), (4, "untouched")]
    warehouse.customers.replace(make_df(spark, CUSTOMERS_SCHEMA, *existing_rows))
    incoming = make_df(
        spark, CUSTOMERS_SCHEMA, (1, "same"), (2, None), (3, None), (5, None)
    )
    with stop_before_writing("customers"):
        incremental.merge_into(warehouse.customers, incoming)
    assert to_sorted_rows(warehouse.customers.read()) == existing_rows

    merged = to_sorted_rows(incremental.merge_into(warehouse.customers, incoming))
    assert [row[2] for row in merged] == ["kept", "updated", "kept", "kept", "inserted"]
    assert len(read_stored_rows(warehouse, "customers")) == 2
    assert to_sorted_rows(incremental.merge_into(warehouse.customers, incoming)) == [
        (*row[:2], "kept") for row in merged
    ]


def test_date_range_reload_is_idempotent(spark, warehouse):
    unchanged_rows = [make_order(3, 3, None, 1), make_order(4, 4, "2024-03-01", 1)]
    stale_rows = [
        make_order(None, 1, "2024-02-29", 1),
        make_order(2, 2, "2023-01-01", 1),
    ]
    warehouse.orders.replace(
        make_df(spark, ORDERS_SCHEMA, *unchanged_rows, *stale_rows)
    )
    reloaded_row = make_order(2, 20, "2024-02-01", 1)
    incoming = make_df(
        spark, ORDERS_SCHEMA, reloaded_row, make_order(4, 40, "2024-01-31", 1)
    )
    reload_range = DateRange(date(2024, 2, 1), date(2024, 2, 29))
    for _ in range(2):
        result = incremental.reload_date_range(warehouse.orders, incoming, reload_range)
        assert (
            to_sorted_rows(result.drop("reloaded"))
            == to_sorted_rows(warehouse.orders.read())
            == [reloaded_row, *unchanged_rows]
        )


@pytest.mark.parametrize("stopped_at", ["orders", "customer_features"])
def test_reapplying_export_after_interruption_does_not_double_count(
    spark, warehouse, stop_before_writing, stopped_at
):
    customers = warehouse.customers.replace(
        make_df(spark, CUSTOMERS_SCHEMA, (1, "a"), (2, "b"))
    )
    existing_rows = [
        make_order(1, 10, "2024-01-01", 1),
        make_order(2, 11, "2024-01-08", 2),
        make_order(4, 12, "2024-01-15", 2),
    ]
    orders = warehouse.orders.replace(make_df(spark, ORDERS_SCHEMA, *existing_rows))
    incremental.write_weekly_revenue(warehouse.weekly_revenue, orders, customers)
    write_features(warehouse.customer_features, orders, customers)

    lines = make_df(
        spark,
        ORDER_LINES_SCHEMA,
        (1, "1", "13", "2024-01-16", "1", None),
        (2, "3", "14", "2024-01-22", "1", None),
    )
    with stop_before_writing(stopped_at):
        incremental.apply_order_export(warehouse, lines)
    incremental.apply_order_export(warehouse, lines)

    expected_revenue = [
        (date(2024, 1, 14), 11),
        (date(2024, 1, 21), 25),
        (date(2024, 1, 28), 14),
    ]
    assert to_sorted_rows(warehouse.weekly_revenue.read()) == expected_revenue
    assert to_sorted_rows(warehouse.customer_features.read()) == [
        (1, "a", 2, 27, 1),
        (2, "b", 2, 23, 1),
    ]


def test_late_arriving_customer_backfills_orders_into_derived_tables(spark, warehouse):
    customers = warehouse.customers.replace(make_df(spark, CUSTOMERS_SCHEMA, (1, "a")))
    orders = warehouse.orders.replace(
        make_df(spark, ORDERS_SCHEMA, make_order(1, 10, "2024-01-01", 2))
    )
    incremental.write_weekly_revenue(warehouse.weekly_revenue, orders, customers)
    write_features(warehouse.customer_features, orders, customers)

    incremental.apply_customer_export(
        warehouse, make_df(spark, CUSTOMER_LINES_SCHEMA, (1, "2", "b", None))
    )
    assert to_sorted_rows(warehouse.weekly_revenue.read()) == [(date(2024, 1, 7), 10)]
    assert to_sorted_rows(warehouse.customer_features.read()) == [
        (1, "a", 0, 0, 0),
        (2, "b", 1, 10, 0),
    ]
