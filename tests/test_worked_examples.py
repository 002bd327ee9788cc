"""Tests for reports on a dataset small enough to verify by hand. The shop data and corrupted fields are synthetic."""

from datetime import date

import pytest

from ordermill.queries import dashboard, features, quality
from tests.datasets import write_tables
from tests.helpers import make_order, to_sorted_rows


def january(day: int) -> date:
    return date(2023, 1, day)


# The distinct amounts are 0, 50, 500, 600, 650, 700.50, 800, 1250 and 9000, so the IQR fences are exactly 50 and 1250.
# With both orders of 500 counted, they are about 87 and 1188. Customer 99 is unknown, and customer 4 has no orders.
ORDERS = [
    make_order(1, 500, "2023-01-02", 1),
    make_order(2, 500, "2023-01-08", 1),
    make_order(None, "700.50", "2023-01-18", 1),
    make_order(3, 800, "2023-01-03", 2),
    make_order(4, 0, "2022-12-31", 2),
    make_order(5, None, "2023-01-04", 2),
    make_order(6, 1250, None, 2),
    make_order(7, 600, "2023-01-17", 3),
    make_order(8, 50, "2023-01-05", 99),
    make_order(9, 650, "2023-01-05", 99),
    make_order(10, 9000, "2024-05-05", 99),
]
SHOP_TABLES = {
    "stored_orders": ORDERS,
    "stored_customers": [(1, "Ash"), (2, "Oak"), (3, None), (4, "Elm")],
    "labelled_customers": [
        (1, 1, 5.0, 0),
        (2, 2, 5.0, 1),
        (3, 4, 5.0, 1),
        (4, 4, 5.5, 1),
        (77, 8, 5.0, 1),
    ],
    # The second date range is reversed. In the third, customer 1 has two orders, but only one with a non-null id.
    "dashboard_settings": [
        (1, january(1), january(31), 500, 2),
        (2, january(31), january(1), 500, 2),
        (3, january(8), january(31), 0, 2),
    ],
    "customer_export": [
        (1, "1", "Ash", None),
        (2, "02", "Oaks", None),
        (3, "2.0", "Oak", None),
        (4, "NA", "Yew", None),
        (5, "abc", None, None),
        (6, "5", "Fir", None),
        (7, "3", "null", None),
    ],
    "order_export": [
        (1, "1", "5", "2024-01-01", "1", None),
        (2, "01", "5.00", "2024-01-01", "1", "again"),
        (3, "1", "x", "2024-01-01", "1", None),
        (4, "2", "7.005", "2024-02-30", "", None),
        (5, None, "-1", "2024-01-02 03:04:05", "N/A", None),
    ],
    "order_files": [(1, "a.csv", "x"), (2, "a.csv", "y"), (5, "b.csv", "x")],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **SHOP_TABLES)


@pytest.mark.parametrize(
    "query", [dashboard.settings_top_customers, dashboard.weekly_top_customers]
)
def test_top_customer_queries_break_ties_by_lowest_id(spark, tmp_path, query):
    data_dir = write_tables(
        tmp_path,
        stored_customers=[(i, None) for i in range(1, 13)],
        stored_orders=[
            make_order(i, 7 if i == 12 else 5, "2023-01-02", i) for i in range(1, 13)
        ],
        dashboard_settings=[(1, january(1), january(31), 0, 1)],
    )
    ranking = to_sorted_rows(
        query(spark, data_dir).select("revenue_rank", "customer_id")
    )
    assert ranking == list(enumerate([12, *range(1, 10)], start=1))
