"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

Only documents longer than a sequence are split. Chunks are hash-partitioned into shards of bounded size, so a hot
source or cluster does not cause skew, and each shard is packed independently.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.best_fit import pack_best_fit
from ordermill.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    content_key,
    documents,
    number_duplicates,
    row_key,
    materialize,
    word_count,
)

_PLACEMENT_SCHEMA = (
    "sequence_id BIGINT, offset BIGINT, n_words BIGINT, doc_id BIGINT, copy BIGINT, first_word BIGINT, "
    "doc_words BIGINT, source STRING, row_key BINARY"
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    source: str | None = "source",
    max_per_source: int = 4,
    cluster: str | None = None,
    shard_pieces: int = 4096,
    with_texts: bool = False,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` words without dropping any words.

    A sequence holds at most ``max_per_source`` chunks per value of the ``source`` column, if given, and at most one
    chunk per duplicate cluster. Clusters are defined by the ``cluster`` column or, by default, by identical text
    ignoring whitespace. A null source or cluster never causes a conflict.

    Returns one row per chunk: sequence_id, offset (in the sequence), n_words, doc_id, copy (which distinguishes
    duplicate rows), first_word (in the document), doc_words, source and row_key. A null, empty or blank text yields
    one row with zero words and a null sequence_id. Null doc_ids are passed through, ties in size are broken by
    content rather than row order, and empty input returns no rows. ``with_texts`` adds each chunk's text;
    concatenating a document's chunks reproduces its text, regardless of length.
    """
    if capacity < 1 or max_per_source < 1:
        raise ValueError(
            "a sequence holds at least one word, and at least one piece of a source"
        )
    cluster_key = (
        F.col(cluster).cast("string")
        if cluster
        else F.regexp_replace("text", WHITESPACE_PATTERN, "")
    )
    sized_docs = documents(
        docs,
        source=(F.col(source) if source else F.lit(None)).cast("string"),
        cluster=F.when(F.col(cluster or "text").isNotNull(), content_key(cluster_key)),
        doc_words=word_count("text"),
        row_key=row_key(),
    )
    chunk_starts_expr = (
        f"explode(sequence(0L, greatest(doc_words - 1, 0), {capacity})) AS first_word"
    )
    chunks = number_duplicates(sized_docs.drop("text")).selectExpr(
        "*", chunk_starts_expr
    )
    chunks = materialize(
        chunks.withColumn(
            "n_words", F.expr(f"least(doc_words - first_word, {capacity})")
        )
    )
    n_shards = max(ceil(chunks.count() / shard_pieces), 1)
    sharded = chunks.withColumn(
        "shard", F.pmod(F.xxhash64("row_key", "copy", "first_word"), F.lit(n_shards))
    )
    packed = sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity, max_per_source), _PLACEMENT_SCHEMA
    )
    if not with_texts:
        return packed
    return (
        _chunk_texts(docs, capacity)
        .join(packed, ["row_key", "first_word"])
        .select(*packed.columns, "text")
    )


def _chunk_texts(docs: DataFrame, capacity: int) -> DataFrame:
    """Return row_key, first_word and text per chunk. Each text is split in one pass, so only chunks are shuffled."""
    text = F.col("text").cast("string")
    split_text = F.regexp_extract_all(
        text,
        F.lit(
            rf"\G{WHITESPACE_PATTERN}*+(?:{WORD_PATTERN}{WHITESPACE_PATTERN}*+){{1,{capacity}}}+"
        ),
        0,
    )
    may_overflow = (F.octet_length(text) > 2 * capacity) & text.rlike(WORD_PATTERN)
    texts = docs.select(
        row_key().alias("row_key"),
        F.when(may_overflow, split_text).otherwise(F.array(text)).alias("texts"),
    )
    chunks = texts.selectExpr("row_key", "posexplode_outer(texts) AS (piece, text)")
    chunks = chunks.withColumn("first_word", F.col("piece").cast("long") * capacity)
    return chunks.groupBy("row_key", "first_word").agg(F.first("text").alias("text"))


def _pack_shard(chunks: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    chunks = chunks.sort_by(
        [("row_key", "ascending"), ("copy", "ascending"), ("first_word", "ascending")]
    )
    is_empty = chunks["n_words"].to_numpy() == 0
    item_columns = (
        chunks[name].filter(~is_empty).to_pylist()
        for name in ("n_words", "source", "cluster")
    )
    placements = np.zeros((len(chunks), 2), np.int64)
    placements[~is_empty] = np.reshape(
        pack_best_fit(*item_columns, capacity, max_per_source), (-1, 2)
    )
    sequence_ids = (chunks["shard"].to_numpy() << 32) + placements[:, 0]
    packed = chunks.append_column("sequence_id", pa.array(sequence_ids, mask=is_empty))
    return packed.append_column(
        "offset", pa.array(placements[:, 1], mask=is_empty)
    ).drop_columns(["shard", "cluster"])
