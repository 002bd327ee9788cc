"""Process many overlapping subsets of a table, such as saved filters or training folds, in one scan.

Subset membership is encoded as a BIGINT bitmask. Rows can then be aggregated and shuffled once, regardless
of how many subsets they belong to, and are exploded per subset only within the task that aggregates them.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.constants import explode_literal_records
from ordermill.schemas import Schema

T = TypeVar("T")

MAX_SUBSETS = 63


def batch_subsets(subsets: Iterable[T]) -> Iterator[list[T]]:
    """Yield batches of at most ``MAX_SUBSETS`` subsets, the limit for one scan."""
    remaining = iter(subsets)
    while batch := list(islice(remaining, MAX_SUBSETS)):
        yield batch


def membership_bitmask(conditions: Sequence[str]) -> Column:
    """Build the ``subsets`` bitmask column, whose n-th bit is set when the n-th SQL condition is true."""
    bits = " | ".join(
        f"IF({condition}, {1 << index}L, 0L)"
        for index, condition in enumerate(conditions)
    )
    return F.expr(f"{bits or '0L'} AS subsets")


def is_member(index: int) -> str:
    """Return a SQL predicate that tests whether a row belongs to the subset at ``index``."""
    return f"(subsets & {1 << index}L) != 0"


def explode_by_subset(
    df: DataFrame, attributes: Mapping[int, Mapping], schema: Schema
) -> DataFrame:
    """Explode each row into one row per matching subset, adding that subset's ``attributes`` (keyed by index)."""
    records = [
        {"subset_bit": 1 << index, **values} for index, values in attributes.items()
    ]
    exploded = df.select(
        "*", explode_literal_records(records, {"subset_bit": "BIGINT", **schema})
    )
    return exploded.where("(subsets & subset_bit) != 0").drop("subsets", "subset_bit")
