"""Mix sources to target weights using balanced sampling.

If a source's target is 1.4 times its size, each document is included once, and a second time with probability 0.4.
The cube method rounds these inclusion probabilities to 0 or 1 while balancing the source's word and document counts.
The flight phase runs on blocks of bounded size. Each block's few undecided documents carry over to the next round,
until a source's remaining documents fit in a single block, where the landing phase resolves them.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm import cube
from ordermill.llm.corpus import (
    documents,
    explode_copies,
    number_duplicates,
    row_key,
    materialize,
    join_documents,
    word_count,
)
from ordermill.operators.joins import select_hot_keys, lookup_join
from ordermill.operators.ranking import with_running_totals
from ordermill.schemas import require_columns

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_documents: int = 4096,
) -> DataFrame:
    """Compute the number of copies of each document in a mix of ``fraction`` times the corpus word count.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence assigned round-robin
    to the sources in code point order, nulls last. Each target is capped at ``max_repeats`` times the source size,
    and the excess is redistributed by weight.

    Returns one row per input row: doc_id, source, size, source_size, target, copies, taken and row_key. A source
    deviates from its target by at most about half its longest document. The result depends on the rows and the seed,
    not on row order. Null is treated as a separate source, null or empty texts have size 0, and null doc_ids are
    passed through. Duplicate rows and equal-sized documents are sampled like any others. Empty input returns no rows.
    """
    if block_documents < 4 * cube.LANDING_UNITS:
        raise ValueError(f"a block holds at least {4 * cube.LANDING_UNITS} documents")
    require_columns(docs, ["source"], "the documents table")
    sized_docs = documents(
        docs,
        source=F.col("source").cast("string"),
        size=word_count("text"),
        row_key=row_key(),
    )
    units = materialize(
        number_duplicates(sized_docs.drop("text")).withColumn(
            "lot", F.xxhash64("row_key", "copy", F.lit(seed))
        )
    )
    sources = units.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_documents")
    )
    sources = materialize(_with_weights(sources, weights))
    targets = sources.withColumn(
        "target", _target_word_count(sources, fraction, max_repeats)
    ).drop("weight")
    hot_keys = select_hot_keys(sources, "source", "source_documents")
    sampling_rate = "coalesce(try_divide(target, source_size), 0)"
    pending = lookup_join(
        units, targets, "source", "lot", null_safe=True, hot=hot_keys
    ).selectExpr(
        "*",
        f"floor({sampling_rate}) AS certain",
        f"{sampling_rate} % 1 AS chance",
        "source_documents AS most_open",
    )

    decided_dfs = []
    max_pending = sources.agg(F.max("source_documents")).first()[0] or 0
    while True:
        blocks = pending.withColumn(
            "blocks", F.ceil(F.col("most_open") / block_documents)
        )
        blocks = blocks.withColumn("block", F.pmod("lot", "blocks"))
        updated = materialize(
            blocks.groupBy("source", "block").applyInArrow(
                _update_inclusion_probabilities, blocks.schema
            )
        )
        decided_dfs.append(updated.where("chance IN (0, 1)"))
        if max_pending <= block_documents:
            break
        max_pending = ceil(max_pending / block_documents) * cube.LANDING_UNITS
        pending = updated.where("chance NOT IN (0, 1)").withColumns(
            {
                "most_open": F.col("blocks") * cube.LANDING_UNITS,
                "lot": F.xxhash64("lot"),
            }
        )
    plan = reduce(DataFrame.unionByName, decided_dfs).withColumn(
        "copies", F.expr("certain + CAST(chance AS BIGINT)")
    )
    return plan.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
        "row_key",
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` as many times as ``plan`` specifies, preserving all columns."""
    copies = (
        plan.where("copies > 0").groupBy("row_key").agg(F.sum("copies").alias("copies"))
    )
    return explode_copies(join_documents(copies, docs)).select("row.*")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("a mix needs weights, none of them negative")
    if isinstance(weights, Mapping):
        names = F.array(*(F.array(F.lit(name).cast("string")) for name in weights))
        index = F.array_position(names, F.array("source")) - 1
    else:
        sources = with_running_totals(
            sources, [F.asc_nulls_last("source")], {"rank": "1"}
        )
        index = (F.col("rank") - 1) % len(values)
    return sources.withColumn(
        "weight", F.coalesce(F.get(F.lit(values), index.cast("int")), F.lit(0.0))
    ).drop("rank")


def _target_word_count(sources: DataFrame, fraction: float, max_repeats: int) -> Column:
    """Compute each source's target word count, redistributing the excess by weight until no more sources are capped."""
    cap = F.col("source_size") * max_repeats
    target, prev_n_capped = F.lit(0.0), -1
    while True:
        is_capped = target > cap
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return F.least(target, cap)
        target = (
            F.col("weight")
            * (fraction * total_words - (capped_words or 0))
            / uncapped_weight
        )
        prev_n_capped = n_capped


def _update_inclusion_probabilities(block: pa.Table) -> pa.Table:
    block = block.sort_by("lot")
    first_row = block[:1].to_pylist()[0]
    rng = np.random.default_rng(first_row["lot"] % 2**64)
    sizes = block["size"].to_numpy()
    probabilities = cube.run_flight_phase(block["chance"].to_numpy(), sizes, rng)
    if first_row["blocks"] == 1:
        probabilities = cube.run_landing_phase(
            probabilities,
            sizes,
            first_row["source_size"] / first_row["source_documents"],
            rng,
        )
    return block.set_column(
        block.schema.get_field_index("chance"), "chance", pa.array(probabilities)
    )
