"""Tests that the collision rate of fingerprint samples estimates the generalised Jaccard similarity."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm.fingerprints import fingerprint_documents, fingerprint_similarity
from tests.helpers import make_df, to_sorted_rows
from tests.llm.corpora import make_edge_case_rows, make_corpus, get_executed_plan, words

# Pairs of word-count vectors. Most pairs contain the same words and differ only in their weights.
WEIGHTS = [
    ([1], [2]),
    ([1, 9], [9, 1]),
    ([3, 5, 40], [4, 5, 30]),
    ([2] * 90, [3] * 90),
    ([1] * 60 + [0] * 20, [0] * 20 + [1] * 60),
]


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    rng, texts = random.Random(4), []
    for pair in WEIGHTS:
        for _ in range(100):
            prefix = rng.random()
            texts += [
                " ".join(
                    f"{prefix}-{word} " * count for word, count in enumerate(counts)
                )
                for counts in pair
            ]
    fingerprints = [
        value
        for _, value in to_sorted_rows(
            fingerprint_documents(make_corpus(spark, list(enumerate(texts))))
        )
    ]
    samples = np.frombuffer(b"".join(fingerprints), np.uint16).reshape(
        len(WEIGHTS), 100, 2, 64
    )
    collision_rates = (samples[:, :, 0] == samples[:, :, 1]).mean(axis=2)
    exact_jaccard = np.array(
        [sum(map(min, *pair)) / sum(map(max, *pair)) for pair in WEIGHTS]
    )
    assert collision_rates.mean(axis=1) == pytest.approx(exact_jaccard, abs=0.02)
    assert collision_rates.std(axis=1) == pytest.approx(
        np.sqrt(exact_jaccard * (1 - exact_jaccard) / 64), rel=0.25
    )


def test_edge_case_rows_share_fingerprint_only_when_word_counts_match(spark):
    rows = make_edge_case_rows()
    result_df = fingerprint_documents(
        make_corpus(spark, rows), samples=16, keep=["text", "copies"]
    )
    actual = result_df.collect()
    assert to_sorted_rows(row[:3] for row in actual) == to_sorted_rows(
        (doc_id, text, "copies") for doc_id, text, _ in rows
    )
    pairs = {
        (frozenset(Counter(words(row.text)).items()), row.fingerprint) for row in actual
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert {len(fingerprint) for _, fingerprint in pairs} == {32}
    assert (
        "Python" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("Exchange") == 1
    )


def test_similarity_is_fraction_of_matching_samples(spark):
    pairs_df = make_df(
        spark,
        {"one": "BINARY", "other": "BINARY"},
        (b"aabbccdd", b"aabxccxd"),
        (b"ab", b"ab"),
    )
    assert to_sorted_rows(
        pairs_df.select(fingerprint_similarity(F.col("one"), F.col("other")))
    ) == [(0.5,), (1.0,)]


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(make_corpus(spark, []), samples=4).isEmpty()
