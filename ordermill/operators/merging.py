"""Deduplication, upserts and change detection by key. All key comparisons are null-safe."""

from heapq import nlargest
from itertools import batched, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_BUCKETS = 4096
MAX_KEY_RANGES = 16


def keep_first(df: DataFrame, key: str, order_col: str = "line_no") -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_col``, whose values must be unique.

    Uses an aggregation rather than a window so that duplicates of a hot key are combined before the shuffle.
    """
    return _deduplicate_by_key(df, key, "min_by", order_col)


def keep_latest(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_col``."""
    return _deduplicate_by_key(df, key, "max_by", version_col)


def _deduplicate_by_key(
    df: DataFrame, key: str, agg_func: str, order_col: str
) -> DataFrame:
    aggregates = [
        F.expr(f"{agg_func}({name}, {order_col}) AS {name}")
        for name in df.columns
        if name != key
    ]
    return df.groupBy(key).agg(*aggregates).selectExpr(*df.columns)


def anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key does not occur in ``other``."""
    return df.join(
        other.selectExpr(f"{key} AS other_key"),
        F.expr(f"{key} <=> other_key"),
        "left_anti",
    )


def find_matching_rows(history: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Semi join a large ``history`` to ``incoming`` on an integer key. ``incoming`` should be stored or persisted.

    Filtering on a few ranges that cover the incoming keys enables data skipping when ``history`` is sorted by key.
    The join needs no shuffle if ``incoming`` is below Spark's broadcast threshold.
    """
    pruned = history.where(
        " OR ".join(_build_key_range_predicates(incoming, key)) or "false"
    )
    return pruned.join(
        incoming.selectExpr(f"{key} AS arriving_key"),
        F.expr(f"{key} <=> arriving_key"),
        "left_semi",
    )


def _build_key_range_predicates(df: DataFrame, key: str) -> list[str]:
    """Build SQL predicates that together cover all keys in ``df`` and exclude the largest gaps between them."""
    min_key, max_key, null_count = df.selectExpr(
        f"min({key})", f"max({key})", f"count_if({key} IS NULL)"
    ).first()
    predicates = [f"{key} IS NULL"] if null_count else []
    if min_key is None:
        return predicates
    bucket_id = F.expr(f"{key} DIV {(max_key - min_key) // KEY_BUCKETS + 1}")
    buckets = sorted(
        row[1:]
        for row in df.dropna(subset=key)
        .groupBy(bucket_id)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    gaps = nlargest(
        MAX_KEY_RANGES - 1, pairwise(buckets), key=lambda pair: pair[1][0] - pair[0][1]
    )
    bounds = sorted(
        [
            min_key,
            max_key,
            *(bound for left, right in gaps for bound in (left[1], right[0])),
        ]
    )
    return predicates + [
        f"{key} BETWEEN {lower}L AND {upper}L" for lower, upper in batched(bounds, 2)
    ]


def find_new_rows(incoming: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the ``incoming`` rows whose key does not occur in ``history``."""
    return anti_join(incoming, find_matching_rows(history, incoming, key), key)


def upsert_rows(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert ``changes`` into ``target``, replacing rows with matching keys and inserting the rest."""
    return anti_join(target, changes, key).unionByName(
        changes, allowMissingColumns=True
    )


def find_changed_rows(current: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return incoming rows that are new or differ from ``current``, with an ``action`` of 'inserted' or 'updated'."""
    value_cols = ", ".join(name for name in current.columns if name != key)
    stored = current.selectExpr(
        f"{key} AS stored_key", f"struct({value_cols}) AS stored"
    )
    return (
        incoming.join(stored, F.expr(f"{key} <=> stored_key"), "left")
        .where(f"NOT stored <=> struct({value_cols})")
        .selectExpr(
            *current.columns, "IF(stored IS NULL, 'inserted', 'updated') AS action"
        )
    )
