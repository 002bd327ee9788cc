"""Exact deduplication using a sharded cuckoo-filter index of text digests.

Texts are duplicates if they are identical after removing ASCII whitespace. They are compared by the SHA-256 of that
normalised content, so no text is shuffled to find duplicates. Each batch is first deduplicated with a local index,
which collapses hot keys before the shuffle. Each shard's rows are then streamed into that shard's index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.llm.corpus import (
    WHITESPACE_PATTERN,
    documents,
    select_kept_documents,
    row_key,
    materialize,
)
from ordermill.llm.cuckoo import CuckooIndex
from ordermill.operators.joins import select_hot_keys, lookup_join

SHARD_DIGESTS = 100_000
_GROUP_COLUMNS = {
    "digest": "BINARY",
    "generation": "INT",
    "n_chars": "INT",
    "keep_id": "BIGINT",
    "keep_key": "BINARY",
    "keep_row": "BIGINT",
    "group_size": "BIGINT",
}
_ENTRY_COLUMNS = {
    "shards": "INT",
    "shard": "INT",
    "buckets": "INT",
    "slot": "INT",
    **_GROUP_COLUMNS,
}


class _DuplicateGroup(NamedTuple):
    """A group of duplicate texts, represented by the row to keep and the group size."""

    generation: int
    n_chars: int
    keep_id: int | None
    keep_key: bytes
    keep_row: int
    group_size: int | None

    def precedence(self) -> tuple:
        return (
            self.generation,
            -self.n_chars,
            self.keep_id is None,
            self.keep_id or 0,
            self.keep_key,
            self.keep_row,
        )


class DigestIndex:
    """An index of the texts added so far, with one row per current digest recording its slot in its shard's filter."""

    def __init__(self, entries_df: DataFrame):
        self.entries = entries_df

    @classmethod
    def empty(cls, spark: SparkSession) -> DigestIndex:
        return cls(schemas.create_empty_df(spark, _ENTRY_COLUMNS))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        return cls(spark.read.schema(schemas.to_ddl(_ENTRY_COLUMNS)).parquet(path))

    def save(self, path: str) -> None:
        """Write the index as Parquet to a new directory."""
        self.entries.write.parquet(path)

    def add(self, docs_df: DataFrame) -> DataFrame:
        """Insert documents and return one row for each: doc_id, keep_id, group_size, kept, text_sha256 and row_key.

        Among duplicates, a document added by an earlier call takes precedence, then the longest original text, then
        the smallest doc_id (nulls last). Identical rows are tie-broken so that only one is kept. Null, empty and blank
        texts are duplicates of each other, and long texts are not truncated. ``group_size`` is cumulative across
        calls. Empty input returns no rows.
        """
        rows_df = documents(
            docs_df, row_key=row_key(), row_no=F.monotonically_increasing_id()
        )
        digest = F.unhex(F.sha2(F.regexp_replace("text", WHITESPACE_PATTERN, ""), 256))
        rows_df = materialize(
            rows_df.withColumns({"digest": digest, "n_chars": F.length("text")}).drop(
                "text"
            )
        )
        generation = self.entries.selectExpr(
            "coalesce(max(generation) + 1, 0)"
        ).first()[0]
        inserts_df = rows_df.select(
            "digest",
            F.lit(generation),
            "n_chars",
            "doc_id",
            "row_key",
            "row_no",
            F.expr("1L"),
        )
        self._apply(
            inserts_df.toDF(*_GROUP_COLUMNS).mapInArrow(
                _deduplicate_batches, schemas.to_ddl(_GROUP_COLUMNS)
            ),
            rows_df.count(),
        )
        groups_df = self.entries.select(
            "digest", "generation", "keep_id", "keep_row", "group_size"
        )
        return lookup_join(
            rows_df,
            groups_df,
            "digest",
            "row_no",
            hot=select_hot_keys(groups_df, "digest", "group_size"),
        ).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            f"row_no = keep_row AND generation = {generation} AS kept",
            "translate(hex(digest), 'ABCDEF', 'abcdef') AS text_sha256",
            "row_key",
        )

    def remove(self, texts_df: DataFrame) -> None:
        """Delete the digests in the text_sha256 column of ``texts_df``, so their next occurrence is treated as new."""
        digests_df = texts_df.selectExpr("unhex(text_sha256) AS digest").where(
            "length(digest) = 32"
        )
        self._apply(digests_df.distinct(), 0)

    def _apply(self, changes_df: DataFrame, max_inserts: int) -> None:
        """Apply ``changes_df`` to the shards. Rows with a null group_size are deletes; all others are upserts."""
        n_entries, n_shards = self.entries.selectExpr(
            "count(*)", "coalesce(max(shards), 0)"
        ).first()
        required_shards = ceil((n_entries + max_inserts) / SHARD_DIGESTS)
        entries_df = self.entries
        if not n_shards or required_shards > n_shards:
            n_shards = max(
                2 * required_shards,
                4 * entries_df.sparkSession.sparkContext.defaultParallelism,
            )
            entries_df = entries_df.withColumn("slot", F.lit(None).cast("int"))
        sharded_df = entries_df.unionByName(
            changes_df, allowMissingColumns=True
        ).withColumns(
            {
                "shards": F.lit(n_shards),
                "shard": F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int"),
            }
        )
        sorted_df = sharded_df.repartition("shard").sortWithinPartitions(
            "shard", F.isnull("buckets")
        )
        self.entries = materialize(
            sorted_df.mapInArrow(_update_shards, schemas.to_ddl(_ENTRY_COLUMNS))
        )


def find_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the deduplication decisions of ``DigestIndex.add`` for a single corpus, starting from an empty index."""
    return DigestIndex.empty(docs_df.sparkSession).add(docs_df)


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return select_kept_documents(docs_df, find_exact_duplicates(docs_df))


def _upsert_group(index: CuckooIndex, digest: bytes, group: _DuplicateGroup) -> None:
    if existing := index.get(digest):
        group = min(existing, group, key=_DuplicateGroup.precedence)._replace(
            group_size=existing.group_size + group.group_size
        )
    index.put(digest, group)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        index = CuckooIndex()
        for digest, *group in _rows([batch]):
            _upsert_group(index, digest, _DuplicateGroup(*group))
        yield from _to_record_batches(
            [(digest, *group) for _, digest, group in index.entries()], _GROUP_COLUMNS
        )


def _update_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard_key, rows in groupby(_rows(batches), key=itemgetter(0, 1)):
        index = None
        for _, _, buckets, slot, digest, *values in rows:
            index = index or (CuckooIndex() if slot is None else CuckooIndex(buckets))
            group = _DuplicateGroup(*values)
            if slot is not None:
                index.restore(slot, digest, group)
            elif group.group_size is None:
                index.delete(digest)
            else:
                _upsert_group(index, digest, group)
        entries = [
            (*shard_key, index.buckets, slot, digest, *group)
            for slot, digest, group in index.entries()
        ]
        yield from _to_record_batches(entries, _ENTRY_COLUMNS)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    rows: list[tuple], columns: dict[str, str]
) -> list[pa.RecordBatch]:
    arrow_types = {"INT": pa.int32(), "BIGINT": pa.int64(), "BINARY": pa.binary()}
    schema = pa.schema(
        {name: arrow_types[sql_type] for name, sql_type in columns.items()}
    )
    return [pa.record_batch(list(zip(*rows)), schema=schema)] if rows else []
