"""Tests for dashboard filters, and for approximate aggregates against exact SQL results."""

from datetime import date
from decimal import Decimal

import pandas as pd
import pytest

from ordermill.errors import DateRangeError, MissingColumnsError
from ordermill.operators.filters import DateRange, Filters, filter_orders
from ordermill.queries import dashboard
from ordermill.queries.shared_sql import calendar_cte, week_end_sql
from ordermill.schemas import CUSTOMERS_SCHEMA, ORDERS_SCHEMA
from ordermill.sources.tables import read_table
from tests.datasets import write_tables
from tests.helpers import make_df, make_order, to_sorted_rows, fetch_sql_rows

VALID_ORDERS_CTE = f"""kept AS (
    SELECT *, {week_end_sql("order_date")} AS week_end FROM stored_orders SEMI JOIN stored_customers USING (customer_id)
    WHERE order_date IS NOT NULL AND total_amount >= 0)"""


def approx_count(true_count: int):
    return pytest.approx(true_count, rel=0.05, abs=2) if true_count else 0


def test_reversed_date_range_raises():
    with pytest.raises(DateRangeError, match="2024-01-02 is after"):
        DateRange(date(2024, 1, 2), date(2024, 1, 1))


def test_error_lists_missing_columns(spark, tmp_path):
    orders = make_df(spark, ORDERS_SCHEMA).drop("order_id", "order_date")
    with pytest.raises(MissingColumnsError, match="order_id, order_date"):
        filter_orders(orders, make_df(spark, CUSTOMERS_SCHEMA))
    orders.write.parquet(str(tmp_path / "stored_orders.parquet"))
    with pytest.raises(
        MissingColumnsError,
        match="stored_orders lacks required columns: order_id, order_date",
    ):
        read_table(spark, str(tmp_path), "stored_orders")


def test_date_filter_includes_timestamps_on_end_date(spark):
    orders = make_df(
        spark,
        ORDERS_SCHEMA | {"order_date": "STRING"},
        (1, Decimal(5), "2024-01-07 23:00:00", 1),
    )
    filtered_df = filter_orders(
        orders,
        make_df(spark, CUSTOMERS_SCHEMA, (1, "a")),
        Filters(DateRange(end=date(2024, 1, 7))),
    )
    assert to_sorted_rows(filtered_df) == [(*make_order(1, 5, "2024-01-07", 1), "a")]


def test_approx_range_customers_is_within_tolerance(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""WITH {VALID_ORDERS_CTE}
        SELECT setting_id, coalesce(sum(total_amount), 0), count(DISTINCT customer_id), count(order_id)
        FROM dashboard_settings LEFT JOIN kept ON start_date > end_date OR order_date BETWEEN start_date AND end_date
        GROUP BY setting_id""",
    )
    expected = [
        (setting, revenue, approx_count(customers), orders)
        for setting, revenue, customers, orders in exact
    ]
    assert to_sorted_rows(dashboard.approx_range_customers(spark, data_dir)) == expected


def test_approx_weekly_customers_is_within_tolerance(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""WITH {VALID_ORDERS_CTE}, {calendar_cte("kept")}
        SELECT week_end, count(customer_id), count(DISTINCT customer_id),
               (SELECT count(DISTINCT customer_id) FROM kept k WHERE k.week_end <= calendar.week_end)
        FROM calendar LEFT JOIN kept USING (week_end) GROUP BY week_end""",
    )
    weeks = to_sorted_rows(dashboard.approx_weekly_customers(spark, data_dir))
    assert weeks == [
        (week, orders, approx_count(distinct), approx_count(cumulative))
        for week, orders, distinct, cumulative in exact
    ]
    assert all(
        week[3] == prev_week[3]
        for prev_week, week in zip(weeks, weeks[1:])
        if week[1] == 0
    )


def test_approx_top_customers_matches_sql(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""WITH {VALID_ORDERS_CTE}
        SELECT customer_id, sum(total_amount) AS own, sum(sum(total_amount)) OVER () AS overall
        FROM kept GROUP BY customer_id QUALIFY own * 1000 >= overall AND overall > 0""",
    )
    expected = [
        (customer_id, float(revenue), total_revenue)
        for customer_id, revenue, total_revenue in exact
    ]
    assert to_sorted_rows(dashboard.approx_top_customers(spark, data_dir)) == expected


def test_approx_top_customers_is_empty_for_zero_revenue(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stored_customers=[(1, "a")],
        stored_orders=[make_order(1, 0, "2024-01-01", 1)],
    )
    assert dashboard.approx_top_customers(spark, data_dir).isEmpty()
