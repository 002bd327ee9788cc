"""Tests for exact and approximate IQR outlier fences and the features derived from them."""

import logging
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from math import ceil, floor

from ordermill.operators.features import build_features
from ordermill.operators.outliers import (
    Fences,
    compute_column_fences,
    exact_fences,
    compute_iterative_fences,
    find_outliers,
)
from ordermill.plans.features import prepare_features, remove_outliers
from ordermill.queries import features
from ordermill.schemas import AMOUNT_TYPE, CUSTOMERS_SCHEMA, ORDERS_SCHEMA
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    make_df,
    make_order,
    to_sorted_rows,
    fetch_sql_rows,
    read_stored_rows,
)

DISTINCT_PAIRS_SQL = "SELECT DISTINCT total_amount, customer_id FROM stored_orders WHERE total_amount IS NOT NULL"


def make_amounts_df(spark, *values):
    return make_df(
        spark, {"total_amount": AMOUNT_TYPE}, *((Decimal(value),) for value in values)
    )


def iterate_iqr_rule(values: list) -> list[tuple]:
    """Return (count, q1, q3, lower, upper, removed) for each iteration of the IQR rule."""
    iterations = []
    while values and not (iterations and iterations[-1][-1] == 0):
        q1, q3 = brute_force.compute_quartiles(values)
        lower, upper = q1 - (q3 - q1) * 3 / 2, q3 + (q3 - q1) * 3 / 2
        inliers = [value for value in values if lower <= Fraction(value) <= upper]
        iterations.append(
            (
                len(values),
                *map(float, (q1, q3, lower, upper)),
                len(values) - len(inliers),
            )
        )
        values = inliers
    return iterations


def assert_close_in_rank(sorted_values: list, q1: float, q3: float) -> None:
    for quantile, estimate in ((0.25, q1), (0.75, q3)):
        last_index = len(sorted_values) - 1
        assert (
            float(sorted_values[floor((quantile - 0.001) * last_index)])
            <= estimate
            <= float(sorted_values[ceil((quantile + 0.001) * last_index)])
        )


def test_quartiles_are_interpolated(spark):
    assert exact_fences(make_amounts_df(spark, 1, 2, 4, 10)) == Fences(
        4, Decimal("1.75"), Decimal("5.5")
    )


def test_amount_equal_to_a_fence_is_not_an_outlier(spark):
    df = make_amounts_df(spark, "-0.06", "-0.05", "0.35", "0.36")
    outliers = find_outliers(df, Fences(5, Decimal("0.1"), Decimal("0.2")))
    assert to_sorted_rows(outliers) == [
        (Decimal("-0.06"), "low"),
        (Decimal("0.36"), "high"),
    ]


def test_fractional_cent_fences_classify_adjacent_amounts_correctly(spark):
    outliers = find_outliers(
        make_amounts_df(spark, "0.99", "1.00", "1.01"),
        Fences(4, Decimal("1"), Decimal("1.0025")),
    )
    assert to_sorted_rows(outliers) == [
        (Decimal("0.99"), "low"),
        (Decimal("1.01"), "high"),
    ]


def test_iterated_bounds_match_reference_implementation(spark, data_dir):
    iterations = iterate_iqr_rule(
        [amount for amount, _ in fetch_sql_rows(data_dir, DISTINCT_PAIRS_SQL)]
    )
    expected = [(i, *stats) for i, stats in enumerate(iterations, start=1)]
    assert_rows_equal(features.iterated_outlier_bounds(spark, data_dir), expected)


def test_iterative_fences_have_no_iteration_limit(spark):
    values = [3**power for power in range(33)]
    iterations = compute_iterative_fences(make_amounts_df(spark, *values))
    assert [(fences.count, removed) for fences, removed in iterations] == [
        (s[0], s[-1]) for s in iterate_iqr_rule(values)
    ]
    assert len(iterations) > 10


def test_approx_bounds_use_quartiles_within_rank_tolerance(spark, filled_dir):
    sorted_amounts = [
        amount for amount, _ in fetch_sql_rows(filled_dir, DISTINCT_PAIRS_SQL)
    ]
    result = features.approx_outlier_bounds(spark, filled_dir)
    _, q1, q3, _, _ = result.first()
    assert_close_in_rank(sorted_amounts, q1, q3)
    assert_rows_equal(
        result,
        [(len(sorted_amounts), q1, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))],
    )


def test_approx_bounds_are_null_for_empty_input(spark, empty_dir):
    assert to_sorted_rows(features.approx_outlier_bounds(spark, empty_dir)) == [
        (0, None, None, None, None)
    ]


def test_approx_features_are_consistent_with_reported_quartiles(spark, filled_dir):
    result = to_sorted_rows(features.approx_customer_features(spark, filled_dir))
    pairs = fetch_sql_rows(filled_dir, DISTINCT_PAIRS_SQL)
    estimates = result[0][-2:]
    assert_close_in_rank([amount for amount, _ in pairs], *estimates)
    q1, q3 = (Decimal(str(estimate)) for estimate in estimates)
    inliers = defaultdict(list)
    for amount, customer_id in pairs:
        if q1 - (q3 - q1) * 3 / 2 <= amount <= q3 + (q3 - q1) * 3 / 2:
            inliers[customer_id].append(amount)
    customer_ids = [
        key
        for key, in fetch_sql_rows(
            filled_dir, "SELECT customer_id FROM stored_customers"
        )
    ]
    assert_rows_equal(
        result,
        [
            (
                key,
                len(inliers[key]),
                float(sum(inliers[key])),
                int(len(inliers[key]) > 1),
                *estimates,
            )
            for key in customer_ids
        ],
    )


def test_repeat_threshold_is_configurable(spark):
    orders = make_df(
        spark, ORDERS_SCHEMA, *(make_order(n, 10 + n, None, n % 2) for n in range(5))
    )
    result = build_features(
        orders,
        make_df(spark, CUSTOMERS_SCHEMA, (0, "a"), (1, "b")),
        exact_fences(orders),
        repeat_threshold=2,
    )
    assert to_sorted_rows(result) == [(0, "a", 3, 36, 1), (1, "b", 2, 24, 0)]


def test_feature_preparation_writes_report_and_logs_statistics(
    spark, warehouse, caplog
):
    caplog.set_level(logging.INFO, "ordermill")
    customers = make_df(
        spark, CUSTOMERS_SCHEMA, *((i, "name" if i else None) for i in range(7))
    )
    orders = make_df(
        spark,
        ORDERS_SCHEMA,
        *(
            make_order(n, amount, None, 1)
            for n, amount in enumerate([1, 1, 2, 3, 4, 100, None])
        )
    )
    prepared = prepare_features(warehouse, orders, customers)
    assert [row.customer_id for row in prepared.preview] == [0, 1, 2, 3, 4]
    assert read_stored_rows(warehouse, "feature_report") == [
        (5, 2.0, 4.0, 2.0, -1.0, 7.0, 7, 6, 4, 2, 7, 6, 1, 1)
    ]
    assert (
        "removed 2 of 6 price pairs" in caplog.text
        and "7 rows and 5 columns" in caplog.text
    )
    assert "holds nulls" in caplog.text


def test_outlier_removal_supports_arbitrary_columns_and_reports_fences(
    spark, warehouse
):
    schema = {"id": "INT", "size": "INT", "flat": "DOUBLE"}
    df = make_df(spark, schema, (1, 1, 5.0), (2, 2, 5.0), (3, 4, None), (4, 10, 5.0))
    assert to_sorted_rows(
        remove_outliers(warehouse, "kept", df, ["size", "flat"]).select("id")
    ) == [(1,), (2,), (4,)]
    assert read_stored_rows(warehouse, "kept_fences") == [
        ("flat", 3, 5, 5, 5, 5, 1),
        ("size", 4, 1.75, 5.5, -3.875, 11.125, 0),
    ]
    with_duplicate = df.union(df.where("id = 4"))
    assert compute_column_fences(
        with_duplicate, ["size"], distinct_by=["id"]
    ) == compute_column_fences(df, ["size"])


def test_duplicate_customer_rows_produce_one_feature_row(spark, warehouse):
    customers = make_df(spark, CUSTOMERS_SCHEMA, (1, "a"), (1, "a"))
    prepared = prepare_features(
        warehouse, make_df(spark, ORDERS_SCHEMA, make_order(1, 5, None, 1)), customers
    )
    assert (
        to_sorted_rows(prepared.table) == [(1, "a", 1, 5, 0)]
        and prepared.account.order_rows == 1
    )
