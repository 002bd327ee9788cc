"""Weighted MinHash document fingerprints using improved consistent weighted sampling (Ioffe, 2010) in pure Spark SQL.

Each document is a bag of words weighted by term frequency. Two fingerprints match on any given sample with
probability sum(min(weights)) / sum(max(weights)), the generalised Jaccard similarity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import (
    WORD_PATTERN,
    content_key,
    documents,
    explode_copies,
    split_words,
)

SAMPLE_BYTES = 2
# A document's minimum rank is exponentially distributed with its total weight as the rate. It exceeds this multiple of
# its mean with probability 1e-7, far below the collision probability of two-byte samples, so higher ranks are pruned.
MAX_RANK = 16


def fingerprint_documents(
    docs_df: DataFrame, samples: int = 64, seed: int = 0, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row: doc_id, the ``keep`` columns, and a binary fingerprint of two bytes per sample.

    Identical texts, including duplicate rows, get the same fingerprint. Null, empty and blank texts share a dedicated
    one, and long texts are not truncated. A null doc_id is passed through, and empty input returns no rows. Words are
    counted and ranked map-side, so only the samples are shuffled.
    """
    if samples < 1:
        raise ValueError("a fingerprint holds at least one sample")
    keep_columns = {f"kept_{i}": F.col(name) for i, name in enumerate(keep)}
    group_keys = ["doc_id", "text_key", *keep_columns]
    words = F.when(F.col("text").rlike(WORD_PATTERN), split_words("text")).otherwise(
        F.lit([""])
    )
    words = F.sort_array(F.transform(words, lambda word: F.xxhash64(F.lit(seed), word)))
    hashed_df = documents(docs_df, **keep_columns).withColumns(
        {"text_key": content_key("text"), "words": words}
    )
    run_ends_expr = "filter(sequence(1, size(words)), i -> NOT words[i - 1] <=> get(words, i)) AS run_ends"
    runs_df = hashed_df.selectExpr(*group_keys, "words", run_ends_expr).selectExpr(
        "*", "posexplode_outer(run_ends) AS (run, run_end)"
    )
    terms_df = runs_df.selectExpr(
        *group_keys,
        "words[run_end - 1] AS term",
        "CAST(run_end - coalesce(get(run_ends, run - 1), 0) AS DOUBLE) AS weight",
        # Never prune the first term: it gives every sample a candidate and is used to count duplicate rows.
        f"IF(run = 0, double('inf'), {MAX_RANK}D / size(words)) AS horizon",
    )
    min_ranks_df = (
        _build_sample_candidates(terms_df, samples)
        .groupBy(*group_keys)
        .agg(
            F.expr("count_if(sample = 0 AND horizon = double('inf')) AS copies"),
            *(
                F.expr(f"min(rank) FILTER (WHERE sample = {sample}) AS rank_{sample}")
                for sample in range(samples)
            ),
        )
    )
    # The rank depends only on the term and its step, so its hash identifies that pair.
    hash_exprs = ", ".join(
        f"right(hex(xxhash64(rank_{sample})), {2 * SAMPLE_BYTES})"
        for sample in range(samples)
    )
    fingerprint = F.expr(f"unhex(concat({hash_exprs})) AS fingerprint")
    restored_columns = [
        F.col(alias).alias(name) for alias, name in zip(keep_columns, keep)
    ]
    return explode_copies(
        min_ranks_df.select("doc_id", *keep_columns, fingerprint, "copies")
    ).select("doc_id", *restored_columns, "fingerprint")


def _build_sample_candidates(terms_df: DataFrame, samples: int) -> DataFrame:
    """Return one row per weighted term and ``sample`` whose ``rank`` does not exceed the ``horizon`` cutoff.

    The rank is c / exp(r * (step - beta + 1)), where step = floor(ln(weight) / r + beta). Given four uniform draws,
    r = -ln(u * v) and c = -ln(w * x) are Gamma(2, 1), and beta = -ln(v) / r is uniform and independent of both. The
    rank then simplifies to c * u * (u * v) ^ step, with step = 0 for a word that occurs once.
    """
    u, v, w, x = (
        f"(({bits_expr} + 0.5D) * {2.0**-32}D)"
        for hash_expr in ("xxhash64(term ^ sample)", "xxhash64(term ^ ~sample)")
        for bits_expr in (
            f"shiftrightunsigned({hash_expr}, 32)",
            f"({hash_expr} & {2**32 - 1})",
        )
    )
    step = f"floor(ln({v} / weight) / ln({u} * {v}))"
    return (
        terms_df.selectExpr("*", f"explode(sequence(0L, {samples - 1})) AS sample")
        .where(f"(1D - {w} * {x}) * {u} * IF(weight = 1, 1D, {v}) <= horizon * weight")
        .selectExpr(
            "*",
            f"float(-ln({w} * {x}) * {u} * IF(weight <= 1, 1D, pow({u} * {v}, {step}))) AS rank",
        )
        .where("rank <= horizon")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples between two fingerprints with the same size and seed."""
    positions = F.sequence(F.lit(1), F.length(left), F.lit(SAMPLE_BYTES))
    matches = F.filter(
        positions,
        lambda pos: F.substring(left, pos, SAMPLE_BYTES)
        == F.substring(right, pos, SAMPLE_BYTES),
    )
    return F.size(matches) / F.size(positions)
