"""Outlier detection with Tukey's fences: values more than 1.5 interquartile ranges (IQR) below Q1 or above Q3."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal
from itertools import batched
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.quantiles import Number, RankIndex
from ordermill.session import materialize, persisted

QUARTILES = (Decimal("0.25"), Decimal("0.75"))
IQR_MULTIPLIER = Decimal("1.5")
CENT = Decimal("0.01")
# The relative rank error of an approximate quartile is at most 1 / ESTIMATE_ACCURACY.
ESTIMATE_ACCURACY = 10_000

FENCE_STATISTICS_SCHEMA = {
    "pair_count": "BIGINT",
    "q1": "DOUBLE",
    "q3": "DOUBLE",
    "iqr": "DOUBLE",
    "lower_bound": "DOUBLE",
    "upper_bound": "DOUBLE",
}


@dataclass(frozen=True)
class Fences:
    """The quartiles of ``count`` values and the resulting outlier bounds, as exact decimals."""

    count: int
    q1: Decimal | None = None
    q3: Decimal | None = None

    @property
    def lower(self) -> Decimal:
        return self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1)

    @property
    def upper(self) -> Decimal:
        return self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1)

    @property
    def inside(self) -> str:
        """A SQL predicate for total_amount within the fences, inclusive; null if the amount or fences are missing."""
        if not self.count:
            return "CAST(NULL AS BOOLEAN)"
        min_amount = self.lower.quantize(CENT, ROUND_CEILING)
        max_amount = self.upper.quantize(CENT, ROUND_FLOOR)
        return f"(total_amount >= {min_amount} AND total_amount <= {max_amount})"

    def holds(self, column: str) -> str:
        """Return a predicate like ``inside`` for any numeric column, using double precision."""
        if not self.count:
            return "CAST(NULL AS BOOLEAN)"
        return (
            f"{column} >= {float(self.lower)!r}D AND {column} <= {float(self.upper)!r}D"
        )

    def statistics(self) -> dict:
        """Return the ``FENCE_STATISTICS_SCHEMA`` values, or only the count if there were no amounts."""
        if not self.count:
            return {"pair_count": 0}
        values = (self.q1, self.q3, self.q3 - self.q1, self.lower, self.upper)
        return dict(zip(FENCE_STATISTICS_SCHEMA, (self.count, *map(float, values))))


def aggregate_customer_amounts(orders: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the distinct (customer_id, total_amount) pairs, each with its ``order_count``."""
    return orders.groupBy("customer_id", "total_amount").agg(
        F.expr("count(*) AS order_count"), *aggregates
    )


def exact_fences(amounts: DataFrame) -> Fences:
    """Compute fences for the non-null total_amount values from exact, linearly interpolated quartiles."""
    with _build_amount_index(amounts) as index:
        return _compute_fences(index, range(index.size()))


def compute_column_fences(
    df: DataFrame, columns: Sequence[str], distinct_by: Sequence[str] = ()
) -> dict[str, Fences]:
    """Compute exact fences for each numeric column, ignoring nulls and sharing passes across columns.

    If ``distinct_by`` is given, rows are first deduplicated on ``columns`` and ``distinct_by`` together.
    """
    if distinct_by:
        df = materialize(df.select(*columns, *distinct_by).distinct())
    stack_args = ", ".join(f"'{name}', CAST({name} AS DOUBLE)" for name in columns)
    index = RankIndex(
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (name, value)"),
        "value",
        "name",
    )
    positions = {name: range(index.size(name)) for name in columns}
    neighbour_values = index.values_by_group(
        {name: _quartile_neighbour_positions(positions[name]) for name in columns}
    )
    return {
        name: _interpolate_fences(positions[name], neighbour_values[name])
        for name in columns
    }


def estimated_fences(amounts: DataFrame) -> Fences:
    """Compute fences from approximate quartiles in a single pass, using a sketch of bounded size."""
    probabilities = ", ".join(map(str, QUARTILES))
    count, quartiles = amounts.selectExpr(
        "count(total_amount)",
        f"percentile_approx(CAST(total_amount AS DOUBLE), array({probabilities}), {ESTIMATE_ACCURACY})",
    ).first()
    return Fences(count, *(Decimal(repr(quartile)) for quartile in quartiles or ()))


def compute_iterative_fences(amounts: DataFrame) -> list[tuple[Fences, int]]:
    """Reapply the IQR rule until no outliers remain, and return each iteration's fences and removed count.

    The remaining values are always a contiguous range of the sorted amounts, so each iteration only narrows a
    range of positions, without filtering or reshuffling the input rows.
    """
    iterations = []
    with _build_amount_index(amounts) as index:
        remaining = range(index.size())
        while remaining:
            fences = _compute_fences(index, remaining)
            inlier_range = index.positions_between(fences.lower, fences.upper)
            retained = range(
                max(remaining.start, inlier_range.start),
                min(remaining.stop, inlier_range.stop),
            )
            iterations.append((fences, len(remaining) - len(retained)))
            if retained == remaining:
                break
            remaining = retained
    return iterations


def find_outliers(orders: DataFrame, fences: Fences) -> DataFrame:
    """Return the rows whose total_amount is strictly outside the fences, with ``side`` set to 'low' or 'high'."""
    side = f"IF(total_amount < {fences.q1 or 0:f}, 'low', 'high') AS side"
    return orders.where(f"NOT {fences.inside}").selectExpr("*", side)


@contextmanager
def _build_amount_index(amounts: DataFrame) -> Iterator[RankIndex]:
    """Yield a rank index over persisted per-amount counts, so that only the first pass reads the input."""
    with persisted(amounts.groupBy("total_amount").count()) as counts:
        yield RankIndex(counts, "total_amount", weight="count")


def _compute_fences(index: RankIndex, positions: range) -> Fences:
    return _interpolate_fences(
        positions, index.values_at(_quartile_neighbour_positions(positions))
    )


def _quartile_positions(positions: range) -> list[Decimal]:
    return [
        positions.start + probability * (len(positions) - 1)
        for probability in QUARTILES
        if positions
    ]


def _quartile_neighbour_positions(positions: range) -> list[int]:
    return [
        round_func(rank)
        for rank in _quartile_positions(positions)
        for round_func in (floor, ceil)
    ]


def _interpolate_fences(positions: range, neighbour_values: Sequence[Number]) -> Fences:
    neighbours = zip(
        _quartile_positions(positions), batched(map(Decimal, neighbour_values), 2)
    )
    return Fences(
        len(positions),
        *(low + (high - low) * (rank % 1) for rank, (low, high) in neighbours),
    )
