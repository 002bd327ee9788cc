"""Tests for exact order statistics and running totals, checked against sorting in Python."""

import random
from bisect import bisect_left, bisect_right
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ordermill.operators.quantiles import RankIndex
from ordermill.operators.ranking import top_customers, with_running_totals
from tests.helpers import make_df, to_sorted_rows

rng = random.Random(3)
COLUMNS = {
    "all of bigint": (
        "BIGINT",
        [
            -(2**63),
            2**63 - 1,
            0,
            *(rng.randrange(-(2**63), 2**63) for _ in range(3000)),
        ],
    ),
    "neighbours beyond double precision": (
        "BIGINT",
        [2**62 + 2**50, *(2**62 + offset for offset in range(3000))],
    ),
    "one hot value": ("BIGINT", [5] * 2000 + list(range(-500, 500))),
    "cents": (
        "DECIMAL(18,2)",
        [Decimal(int(rng.lognormvariate(12, 4)) - 500) / 100 for _ in range(3000)],
    ),
    "doubles near zero": (
        "DOUBLE",
        [
            0.0,
            1e300,
            *(rng.gauss(0, 1) * 10.0 ** -rng.randrange(9) for _ in range(500)),
        ],
    ),
    "single value": ("BIGINT", [42]),
}


@pytest.mark.parametrize("name", COLUMNS)
def test_rank_index_positions_and_values_match_python_sort(spark, name):
    data_type, values = COLUMNS[name]
    index = RankIndex(
        make_df(spark, {"x": data_type}, (None,), *((value,) for value in values)), "x"
    )
    sorted_values = sorted(values)
    positions = [
        0,
        len(values) // 4,
        len(values) // 2,
        len(values) * 9 // 10,
        len(values) - 1,
    ]
    assert index.size() == len(values)
    low = sorted_values[len(values) // 3]
    high = sorted_values[len(values) * 2 // 3]
    assert index.positions_between(low, high) == range(
        bisect_left(sorted_values, low), bisect_right(sorted_values, high)
    )
    assert index.values_at(positions) == [
        sorted_values[position] for position in positions
    ]


def test_rank_index_ranks_groups_independently_and_applies_weights(spark):
    df = spark.range(100_000, 101_000).selectExpr(
        "id", "IF(id % 2 = 0, 'even', 'odd') AS parity"
    )
    index = RankIndex(df, "id", group="parity", weight="3")
    assert (index.size("even"), index.size("neither")) == (1500, 0)
    assert index.values_by_group({"even": [2, 3], "odd": [1499]}) == {
        "even": [100_000, 100_002],
        "odd": [100_999],
    }


def test_running_totals_are_correct_across_range_partitions_and_ties(spark, at_scale):
    rows = [(key, 5 if key % 3 else rng.randrange(-50, 50)) for key in range(2000)]
    totals = with_running_totals(
        make_df(spark, {"key": "BIGINT", "amount": "BIGINT"}, *rows),
        [F.desc("amount"), F.asc("key")],
        {"rank": "1", "running": "amount"},
    )
    rows.sort(key=lambda row: (-row[1], row[0]))
    expected_totals = accumulate(amount for _, amount in rows)
    assert to_sorted_rows(totals) == sorted(
        (*row, rank, total)
        for rank, (row, total) in enumerate(zip(rows, expected_totals), start=1)
    )


def test_top_customers_breaks_ties_by_lowest_id(spark):
    tied = spark.range(11).selectExpr("10 - id AS customer_id", "7 AS total_revenue")
    assert to_sorted_rows(top_customers(tied)) == [
        (customer_id, 7, customer_id + 1) for customer_id in range(10)
    ]
