"""Tests for constrained best-fit bin packing and sequence packing."""

import random

import pytest

from ordermill.llm import queries
from ordermill.llm.best_fit import pack_best_fit
from ordermill.llm.packing import pack_documents
from tests.helpers import to_sorted_rows
from tests.llm.corpora import make_edge_case_rows, make_corpus, read_sample_rows, words


def brute_force_best_fit(
    items: list[tuple], capacity: int, max_per_source: int
) -> list[int]:
    """Return each item's offset by checking every bin. The best fit is not unique when bins are equally full."""
    bins, offsets = [], []
    for size, source, cluster in items:
        candidate_bins = [
            bin_items
            for bin_items in bins
            if sum(item[0] for item in bin_items) + size <= capacity
            and (
                source is None
                or [item[1] for item in bin_items].count(source) < max_per_source
            )
            and (cluster is None or cluster not in [item[2] for item in bin_items])
        ]
        if not candidate_bins:
            bins.append([])
        best_bin = max(
            candidate_bins or bins[-1:],
            key=lambda bin_items: sum(item[0] for item in bin_items),
        )
        offsets.append(sum(item[0] for item in best_bin))
        best_bin.append((size, source, cluster))
    return offsets


@pytest.mark.parametrize("max_per_source", [1, 2, 9])
def test_best_fit_matches_brute_force(max_per_source):
    rng = random.Random(max_per_source)
    head_sizes, tail_sizes = (
        sorted(rng.sample(range(1, 600_000), count), reverse=True)
        for count in (130, 30)
    )
    items = [
        (size, rng.choice(["hot", "hot", "b", None]), rng.randrange(12))
        for size in head_sizes
    ]
    items += [(size, None, rng.choice([None, size])) for size in tail_sizes]
    placements = pack_best_fit(*zip(*items), 1_000_000, max_per_source)
    assert [offset for _, offset in placements] == brute_force_best_fit(
        items, 1_000_000, max_per_source
    )


def test_edge_case_chunks_reconstruct_original_texts(spark):
    rows = make_edge_case_rows(long_words=3000)
    packed_df = pack_documents(make_corpus(spark, rows), capacity=32, with_texts=True)
    texts = {}
    for chunk in (
        packed_df.selectExpr("*", "hex(row_key) AS document")
        .orderBy("first_word")
        .collect()
    ):
        assert len(words(chunk.text)) == chunk.n_words <= 32 and (
            chunk.sequence_id is None
        ) == (chunk.n_words == 0)
        texts.setdefault((chunk.doc_id, chunk.document, chunk.copy), []).append(
            chunk.text or ""
        )
    reconstructed = [(key[0], "".join(parts)) for key, parts in texts.items()]
    assert to_sorted_rows(reconstructed) == to_sorted_rows(
        (i, t or "") for i, t, _ in rows
    )


def test_chunking_preserves_long_documents_and_whitespace_runs(spark):
    texts = [
        "\n" + "one two\tthree  four\n" * 150_000,
        " " * 500_000,
        "a " * 2048 + " " * 500_000,
        "a " * 2048 + "b",
    ]
    chunks = pack_documents(
        make_corpus(spark, list(enumerate(texts))), with_texts=True
    ).toPandas()
    assert (
        list(chunks.sort_values("first_word").groupby("doc_id").text.agg("".join))
        == texts
    )
    assert [len(words(text)) for text in chunks.text] == list(chunks.n_words)


def test_packing_skewed_data_is_deterministic_and_respects_constraints(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        "repeat('w ', 1 + pmod(hash(id), 40)) AS text",
        "IF(id % 3 = 0, 'hot', string(id % 7)) AS site",
        "IF(id < 600, 0, IF(id < 2000, id DIV 2, NULL)) AS family",
    )
    options = {
        "capacity": 64,
        "source": "site",
        "max_per_source": 2,
        "cluster": "family",
        "shard_pieces": 500,
    }
    packed_df = pack_documents(docs, **options)
    assert to_sorted_rows(packed_df) == to_sorted_rows(
        pack_documents(docs.repartition(3), **options)
    )
    sequences = (
        packed_df.join(docs, "doc_id")
        .toPandas()
        .sort_values("offset")
        .groupby("sequence_id")
    )
    for _, chunks in sequences:
        assert (
            list(chunks.offset + chunks.n_words) == list(chunks.n_words.cumsum())
            and chunks.n_words.sum() <= 64
        )
        assert (
            chunks.site.value_counts().max() <= 2 and chunks.family.dropna().is_unique
        )
    assert sequences.n_words.sum().mean() > 0.95 * 64


def test_duplicate_rows_never_share_a_sequence(spark):
    packed_df = pack_documents(
        make_corpus(spark, [(1, "a b", "s")] * 3 + [(2, "ab", "t"), (3, "c", "u")])
    )
    assert sorted(
        row["count"] for row in packed_df.groupBy("sequence_id").count().collect()
    ) == [1, 1, 1, 2]


def test_empty_input_produces_no_sequences(spark):
    assert pack_documents(make_corpus(spark, []), source=None).isEmpty()


def test_query_packs_all_words_with_little_padding(spark, sample_dir):
    lengths = (
        queries.packed_sequences(spark, sample_dir)
        .toPandas()
        .groupby("sequence_id")
        .n_words.sum()
    )
    assert lengths.sum() == sum(
        len(words(text)) for _, text, _ in read_sample_rows(sample_dir)
    )
    assert lengths.max() <= 2048 and lengths.mean() > 0.98 * 2048
