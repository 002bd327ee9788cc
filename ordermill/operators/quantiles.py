"""Exact order statistics of a large column, without sorting or collecting it.

Spark's exact ``percentile`` and an unpartitioned window both send every distinct value to a single task. Here
each pass aggregates into a histogram of bounded size, and only the buckets containing a requested position
are refined, each into a few thousand sub-buckets. Two passes are usually enough to find a quantile.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from decimal import Decimal
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.constants import explode_literal_records

Number = int | float | Decimal

# The first histogram is logarithmic, so it needs no known value range: at most 11,200 buckets span all of BIGINT.
BUCKETS_PER_LOG_UNIT = 128
SPLIT_PARTS = 4096


def log_bucket(value: str, buckets_per_log_unit: int) -> str:
    """Return a SQL expression for the log-scale bucket index of ``value``, preserving sort order."""
    return f"floor(signum({value}) * log1p(abs(CAST({value} AS DOUBLE))) * {buckets_per_log_unit})"


class Bucket(NamedTuple):
    """A histogram bucket of ``rows`` values from one group, with observed minimum ``low`` and maximum ``high``."""

    group: Hashable
    low: Number
    high: Number
    rows: int


class RankIndex:
    """An index that maps between a column's values and their zero-based positions in sort order.

    ``value``, ``group`` and ``weight`` are SQL expressions. Null values are ignored, each group is ranked
    separately, and a row counts ``weight`` times. ``group`` must have low cardinality. Every pass re-evaluates
    ``df``, so it must be deterministic and should be stored or persisted.
    """

    def __init__(self, df: DataFrame, value: str, group: str = "0", weight: str = "1"):
        projected = df.selectExpr(
            f"{group} AS group_id", f"{value} AS value", f"{weight} AS weight"
        )
        self._values = projected.where("value IS NOT NULL")
        self._buckets: dict[Hashable, list[Bucket]] = defaultdict(list)
        self._add_buckets(self._values, log_bucket("value", BUCKETS_PER_LOG_UNIT))

    def size(self, group: Hashable = 0) -> int:
        """Return the weighted count of values in ``group``."""
        return sum(bucket.rows for bucket in self._buckets[group])

    def values_at(self, positions: Sequence[int]) -> list[Number]:
        """Return the values at the given positions of an ungrouped column."""
        return self.values_by_group({0: positions})[0]

    def values_by_group(
        self, positions: Mapping[Hashable, Sequence[int]], rank_tolerance: int = 0
    ) -> dict[Hashable, list[Number]]:
        """Return the values at the given positions of each group, sharing passes across groups.

        A nonzero ``rank_tolerance`` saves passes by accepting a value up to that many positions higher.
        """
        while True:
            matches = {
                group: self._buckets_at(group, requested)
                for group, requested in positions.items()
            }
            to_split = {
                b
                for buckets in matches.values()
                for b in buckets
                if b.low < b.high and b.rows > rank_tolerance
            }
            if not to_split:
                return {
                    group: [bucket.high for bucket in buckets]
                    for group, buckets in matches.items()
                }
            self._split(to_split)

    def positions_between(self, low: Number, high: Number) -> range:
        """Return the positions of the values from ``low`` to ``high`` inclusive in an ungrouped column."""
        while boundary_buckets := {
            b
            for b in self._buckets[0]
            if b.low < low <= b.high or b.low <= high < b.high
        }:
            self._split(boundary_buckets)
        buckets = self._buckets[0]
        return range(
            sum(b.rows for b in buckets if b.high < low),
            sum(b.rows for b in buckets if b.high <= high),
        )

    def _buckets_at(self, group: Hashable, positions: Iterable[int]) -> list[Bucket]:
        buckets = self._buckets[group]
        cumulative_counts = list(accumulate(bucket.rows for bucket in buckets))
        return [
            buckets[bisect_right(cumulative_counts, position)] for position in positions
        ]

    def _split(self, buckets: set[Bucket]) -> None:
        """Split buckets into equal-width sub-buckets. Min and max always separate, so refinement terminates."""
        for bucket in buckets:
            self._buckets[bucket.group].remove(bucket)
        ranges = [
            {"owner": bucket.group, "low": bucket.low, "high": bucket.high}
            for bucket in buckets
        ]
        types = dict(self._values.dtypes)
        schema = {
            "owner": types["group_id"],
            "low": types["value"],
            "high": types["value"],
        }
        bucket_values = self._values.select(
            "*", explode_literal_records(ranges, schema)
        ).where("group_id = owner AND value >= low AND value <= high")
        sub_bucket_id = f"floor(CAST(value - low AS DOUBLE) / CAST(high - low AS DOUBLE) * {SPLIT_PARTS})"
        self._add_buckets(bucket_values, "low", sub_bucket_id)

    def _add_buckets(self, values: DataFrame, *bucket_key: str) -> None:
        histogram = values.groupBy("group_id", *map(F.expr, bucket_key)).agg(
            F.expr("min(value)"), F.expr("max(value)"), F.expr("sum(weight)")
        )
        for group, *_, low, high, row_count in histogram.collect():
            self._buckets[group].append(Bucket(group, low, high, row_count))
        for buckets in self._buckets.values():
            buckets.sort()
