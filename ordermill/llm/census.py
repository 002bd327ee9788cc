"""Distributed counting and lookup of corpus-wide frequencies for hashed text segments.

Texts are partitioned into groups and hashes into buckets, both of bounded size. Each group sends each bucket one
request row with its distinct hashes and their counts. The bucket sums the counts and responds with the hashes that
occur more than once. This pre-aggregation limits skew: a hot hash costs one entry per group, not one per occurrence.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ordermill.llm.arrays import list_array, lengths_to_offsets, find_run_starts
from ordermill.session import get_shuffle_partitions

GROUP_BYTES = 3 << 20
MAX_COUNT = np.iinfo(np.int32).max


class TextGroups:
    """Texts deduplicated by ``key``, with a ``copies`` count, and partitioned into groups of about ``group_bytes``.

    The key must determine the other columns. Batches are deduplicated before the shuffle, which all passes in a query
    reuse. A task needs about fifty times a group's size in memory; larger groups emit fewer, larger rows.
    """

    def __init__(
        self, texts: DataFrame, text_bytes: int | None, group_bytes: int = GROUP_BYTES
    ):
        self._texts = texts
        self.count = max(
            ceil((text_bytes or 0) / group_bytes),
            texts.sparkSession.sparkContext.defaultParallelism,
        )

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func(texts)`` to each group."""
        return self._grouped().applyInArrow(lambda texts: func(texts), schema)

    def apply_with(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the texts with ``responses`` and apply ``func(texts, responses)`` to each group."""
        cogrouped = self._grouped().cogroup(
            _repartition_round_robin(responses, "group", self.count).groupBy("group")
        )
        return cogrouped.applyInArrow(
            lambda texts, group_responses: func(texts, group_responses), schema
        )

    def _grouped(self) -> GroupedData:
        schema = self._texts.selectExpr("*", "CAST(NULL AS BIGINT) AS copies").schema
        df = self._texts.mapInArrow(_deduplicate_batches, schema)
        df = _repartition_round_robin(
            df.selectExpr("*", f"int(pmod(xxhash64(key), {self.count})) AS group"),
            "group",
            self.count,
        )
        agg_exprs = [
            F.first(name).alias(name) for name in self._texts.columns if name != "key"
        ]
        return (
            df.groupBy("group", "key")
            .agg(*agg_exprs, F.sum("copies").alias("copies"))
            .groupBy("group")
        )


def _repartition_round_robin(df: DataFrame, id_col: str, num_groups: int) -> DataFrame:
    """Assign equal-sized groups to partitions round-robin by ID. Hash partitioning would double some tasks' load."""
    return df.repartitionById(
        min(num_groups, get_shuffle_partitions(df.sparkSession)), id_col
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch["key"].dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        yield batch.take(first_indices).append_column("copies", pa.array(counts))


@dataclass(frozen=True)
class HashCounter:
    """Corpus-wide frequency counter for 64-bit hashes.

    By default, a hash is identified by its bucket and 32 more bits. Collisions inflate about one count in ten
    thousand, consistently across groups, and counts are never underestimated. With ``exact``, callers also pass a
    second, independent hash that selects the bucket, and all 64 bits of the first hash are compared within it.
    """

    buckets: int
    exact: bool = False

    @property
    def schema(self) -> str:
        """The DDL schema shared by requests and responses."""
        return f"group INT, bucket INT, keys ARRAY<{'BIGINT' if self.exact else 'INT'}>, counts ARRAY<INT>"

    def requests(
        self,
        group_id: int,
        hashes: np.ndarray,
        weights: np.ndarray,
        bucket_hashes: np.ndarray | None = None,
    ) -> pa.Table:
        """Build a group's per-bucket count requests, summing ``weights`` for each hash. Runs on executors."""
        buckets, keys = self._address(hashes, bucket_hashes)
        composite_keys = _names(buckets, keys)
        key_order = np.argsort(composite_keys)
        run_starts = find_run_starts(composite_keys[key_order])
        counts = np.minimum(
            np.add.reduceat(weights[key_order], run_starts), MAX_COUNT
        ).astype(np.int32)
        bucket_order = np.argsort(buckets[key_order[run_starts]], kind="stable")
        distinct_indices = key_order[run_starts[bucket_order]]
        offsets = np.append(
            find_run_starts(buckets[distinct_indices]), len(distinct_indices)
        )
        return pa.table(
            {
                "group": np.full(len(offsets) - 1, group_id, np.int32),
                "bucket": buckets[distinct_indices[offsets[:-1]]].astype(np.int32),
                "keys": list_array(offsets, keys[distinct_indices]),
                "counts": list_array(offsets, counts[bucket_order]),
            }
        )

    def totals(
        self,
        responses: pa.Table,
        hashes: np.ndarray,
        bucket_hashes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Look up each hash's total count in the group's ``responses``, defaulting to 1. Runs on executors."""
        buckets = np.repeat(
            responses["bucket"].to_numpy(),
            pc.list_value_length(responses["keys"]).to_numpy(),
        )
        response_keys = pa.array(_names(buckets, _flatten_to_numpy(responses["keys"])))
        indices = pc.index_in(
            _names(*self._address(hashes, bucket_hashes)), response_keys
        ).fill_null(len(response_keys))
        return np.append(_flatten_to_numpy(responses["counts"]), np.int32(1))[
            indices.to_numpy()
        ]

    def _address(
        self, hashes: np.ndarray, bucket_hashes: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        buckets = (
            ((bucket_hashes if self.exact else hashes) >> 32) * np.uint64(self.buckets)
        ) >> 32
        return buckets.view(np.int64), hashes.astype(
            np.int64 if self.exact else np.int32
        )


def resolve_count_requests(counter: HashCounter, requests: DataFrame) -> DataFrame:
    """Return the total counts of hashes that occur more than once, keyed by the requesting group."""
    return (
        _repartition_round_robin(requests, "bucket", counter.buckets)
        .groupBy("bucket")
        .applyInArrow(_sum_hash_counts, counter.schema)
    )


def _names(buckets: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Combine each bucket and key into a 64-bit composite key that identifies a hash within a group."""
    return (buckets.astype(np.int64, copy=False) << 32) + keys


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _sum_hash_counts(requests: pa.Table) -> pa.Table:
    keys = _flatten_to_numpy(requests["keys"])
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.minimum(
        np.bincount(codes, _flatten_to_numpy(requests["counts"])), MAX_COUNT
    ).astype(np.int32)[codes]
    is_repeated = totals > 1
    offsets = lengths_to_offsets(is_repeated)[
        lengths_to_offsets(pc.list_value_length(requests["keys"]).to_numpy())
    ]
    responses = requests.select(["group", "bucket"]).append_column(
        "keys", list_array(offsets, keys[is_repeated])
    )
    return responses.append_column(
        "counts", list_array(offsets, totals[is_repeated])
    ).filter(np.diff(offsets) > 0)
