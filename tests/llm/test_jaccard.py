"""Tests for signature trees, connected components and the Jaccard join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.components import connected_components
from ordermill.llm.jaccard import JaccardJoin, drop_near_duplicates
from ordermill.llm.signature_tree import build_tree, find_components, find_similar_pairs
from tests.helpers import make_df, to_sorted_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    make_corpus,
    make_random_text,
    read_sample_rows,
)


def compute_shingles(text: str | None, width: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + 1)
        if tokens
    }


def all_links(sets: list[set], threshold: Fraction) -> list[tuple[int, int]]:
    overlapping = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if not sets[a].isdisjoint(sets[b])
    )
    return [
        (a, b)
        for a, b in overlapping
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def label_components(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def brute_force(rows: list[tuple], width: int, threshold: Fraction) -> list[tuple]:
    sets = [set(map(hash, compute_shingles(row[1], width))) for row in rows]
    labels = label_components(len(rows), all_links(sets, threshold))
    labelled_ids = sorted(
        ((row[0], label) for row, label in zip(rows, labels) if row[0] is not None),
        reverse=True,
    )
    min_ids = {label: doc_id for doc_id, label in labelled_ids}
    return to_sorted_rows(
        (row[0], len(shingles), min_ids.get(label))
        for row, shingles, label in zip(rows, sets, labels)
    )


def make_near_duplicates(
    rng: random.Random, num_words: int, count: int, chain_edits: bool
) -> list[str]:
    """Generate variants of a text by replacing, inserting or deleting a few words. Edits accumulate if chained."""
    base_tokens = make_random_text(rng, num_words).split()
    texts = []
    for _ in range(count):
        tokens = list(base_tokens)
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(tokens))
            tokens[start : start + rng.randrange(3)] = make_random_text(
                rng, rng.randrange(3), 4
            ).split()
        texts.append(" ".join(tokens))
        base_tokens = tokens if chain_edits else base_tokens
    return texts


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(17, 20), Fraction(1)])
def test_dual_tree_traversal_matches_brute_force(threshold):
    rng = random.Random(5)
    sets = [
        set(range(start := rng.randrange(25), start + rng.randrange(1, 40)))
        for _ in range(101)
    ]
    arrays = [np.array(sorted(tokens)) for tokens in sets]
    actual = sorted(find_similar_pairs(build_tree(arrays), threshold))
    assert actual == [
        (a, b, len(sets[a] & sets[b])) for a, b in all_links(sets, threshold)
    ]
    assert find_components(arrays, threshold) == label_components(
        len(sets), all_links(sets, threshold)
    )


def test_traversal_prunes_nodes_without_common_tokens():
    visited = []
    duplicate_sets = [np.arange(20) + 20 * (i // 2) for i in range(256)]
    edges = list(
        find_similar_pairs(
            build_tree(duplicate_sets),
            Fraction(4, 5),
            lambda *pair: visited.append(pair),
        )
    )
    assert len(edges) == 128 and len(visited) < 3 * len(duplicate_sets)


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = random.Random(6).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(100, 300)),
        (400, 400),
        (100, 300),
    ]
    roots_df = connected_components(
        make_df(spark, {"node": "BIGINT", "other": "BIGINT"}, *edges)
    )
    assert to_sorted_rows(roots_df) == [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in range(101, 301)),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "tile_places"),
    [(4, Fraction(17, 20), 256), (2, Fraction(4, 5), 8)],
)
def test_join_matches_brute_force_with_tiled_blocks(
    spark, width, threshold, tile_places
):
    rng = random.Random(width)
    texts = [
        *make_near_duplicates(rng, 70, 150, False),
        *make_near_duplicates(rng, 40, 40, True),
        *make_near_duplicates(rng, 14, 40, False),
    ]
    texts += [make_random_text(rng, rng.randrange(9), 2) for _ in range(60)]
    # Add pairs with similarity exactly at and just below the threshold.
    for overlap in (threshold.numerator * 4, threshold.numerator * 4 - 1):
        tokens = make_random_text(rng, threshold.denominator * 4 + width - 1).split()
        texts += [" ".join(tokens), " ".join(tokens[: overlap + width - 1])]
    rows = [*enumerate(texts, start=100), *make_edge_case_rows()]
    join = JaccardJoin(make_corpus(spark, rows), width, float(threshold), tile_places)
    components = join.components().collect()
    assert to_sorted_rows(row[:3] for row in components) == brute_force(
        rows, width, threshold
    )

    nodes = [
        node
        for _, node in sorted(
            (row.doc_id, row.node)
            for row in components
            if row.doc_id in range(100, 999)
        )
    ]
    edges = all_links([compute_shingles(text, width) for text in texts], threshold)
    expected = {
        tuple(sorted((nodes[a], nodes[b]))) for a, b in edges if nodes[a] != nodes[b]
    }
    assert [
        row[:2] for row in to_sorted_rows(join.pairs()) if row[0] in nodes
    ] == sorted(expected)


def test_dedup_retains_one_row_per_group_with_skewed_input(spark, at_scale):
    docs_df = make_corpus(
        spark,
        [
            *make_edge_case_rows(),
            *((doc_id, "a hot text", "a") for doc_id in range(100, 2500)),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [None, None, -(2**63), 1, 2, 3, 4, 5, 5, 6, 8, 9, 100, 2**63 - 1]
    assert [
        doc_id for (doc_id,) in to_sorted_rows(deduped_df.select("doc_id"))
    ] == expected


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(make_corpus(spark, [])).components().isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    result_df = queries.jaccard_components(spark, sample_dir).drop("component_size")
    assert to_sorted_rows(result_df) == brute_force(
        read_sample_rows(sample_dir), 4, Fraction(17, 20)
    )
