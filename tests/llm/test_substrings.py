"""Tests for recompression, and for substring deduplication against a brute-force count of all windows."""

import random
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import queries, queries_sql
from ordermill.llm.arrays import combine, ranges_to_mask
from ordermill.llm.recompression import build_high_level_symbols
from ordermill.llm.substrings import remove_duplicate_substrings
from tests.helpers import to_sorted_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    make_corpus,
    get_executed_plan,
    make_random_text,
    run_sql,
    words,
)


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    doc_tokens = [words(row[1]) for row in rows]
    doc_ngrams = [
        [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in doc_tokens
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    results = []
    for row, tokens, ngrams in zip(rows, doc_tokens, doc_ngrams):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        kept_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_indices
        )
        results.append(
            (
                row[0],
                len(tokens),
                len(removed_indices),
                sorted(removed_indices),
                kept_text,
            )
        )
    return to_sorted_rows(results)


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 6, 1000])
def test_interior_symbols_are_independent_of_surrounding_text(vocabulary):
    rng = np.random.default_rng(vocabulary)
    for salt in range(120):
        passage = np.resize(
            rng.integers(0, vocabulary, rng.choice([5, 11, 50, 50])), 50
        )
        symbol_sets = set()
        for prefix_len, suffix_len in ((0, 0), (1, 40), (40, 40)):
            tokens = np.concatenate(
                [
                    rng.integers(0, vocabulary, prefix_len),
                    passage,
                    rng.integers(0, vocabulary, suffix_len),
                ]
            )
            symbols = build_high_level_symbols(
                combine(tokens.astype(np.uint64), salt), 35
            )
            interior = symbols.take(
                np.flatnonzero(
                    (symbols.low >= prefix_len) & (symbols.high <= prefix_len + 50)
                )
            )
            symbol_sets.add(frozenset(zip(interior.name, interior.start - prefix_len)))
        assert len(symbol_sets) == 1


def test_few_symbols_cover_most_windows():
    symbols = build_high_level_symbols(
        combine(np.arange(20_000, dtype=np.uint64), 0), 35
    )
    assert len(symbols.name) < 5000
    assert (
        ranges_to_mask(np.maximum(symbols.high - 35, 0), symbols.low + 1, 20_000).mean()
        > 0.85
    )


@pytest.mark.parametrize("window", [1, 8, 35])
def test_substring_deduplication_matches_brute_force(spark, window):
    rng = random.Random(window)
    rows = make_edge_case_rows()
    for length in [window - 1, window, window + 1, 3 * window] * 25:
        passage = make_random_text(rng, length, rng.choice([2, 5, 5000]))
        rows += [
            (
                len(rows),
                f"{make_random_text(rng, rng.randrange(50))} {passage} {make_random_text(rng, 9)}",
            )
            for _ in range(2)
        ]
    rows += [
        (-1, "ha " * window),
        (-2, "ho " * (window + 1)),
        (-3, "tic tac toe " * window),
    ]
    # Windows must not span document boundaries.
    halves = make_random_text(rng, window // 2), make_random_text(
        rng, window - window // 2
    )
    rows += [(-4, halves[0]), (-5, halves[1]), (-6, " ".join(halves))]
    result = remove_duplicate_substrings(make_corpus(spark, rows), window).collect()
    actual = [
        (*row[:3], [i for span in row.removed for i in range(*span)], row.kept_text)
        for row in result
    ]
    assert to_sorted_rows(actual) == brute_force(rows, window)


def test_handles_empty_input_and_null_text(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).isEmpty()
    assert to_sorted_rows(
        remove_duplicate_substrings(make_corpus(spark, [(1, None)]))
    ) == [(1, 0, 0, [], "")]


def test_query_matches_sql_and_scans_input_once(spark, sample_dir):
    result = queries.substring_dedup(spark, sample_dir)
    assert to_sorted_rows(result.collect()) == to_sorted_rows(
        run_sql(sample_dir, queries_sql.SUBSTRING_DEDUP_SQL)
    )
    assert get_executed_plan(result).count("FileScan") == 1
