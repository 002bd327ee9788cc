"""Tests for the cuckoo index, checked against a dict, and the exact deduplication built on it."""

import hashlib
import random

from ordermill.llm import exact_dedup, queries, queries_sql
from ordermill.llm.cuckoo import BUCKET_SLOTS, CuckooIndex
from ordermill.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.helpers import to_sorted_rows
from tests.llm.corpora import make_edge_case_rows, make_corpus, run_sql


def test_cuckoo_index_matches_dict_across_resizes():
    rng = random.Random(7)
    index = CuckooIndex(1)
    expected = {}
    for step in range(20_000):
        digest = hashlib.sha256(str(rng.randrange(6000)).encode()).digest()
        assert index.get(digest) == expected.get(digest)
        if rng.random() < 0.3:
            index.delete(digest)
            expected.pop(digest, None)
        else:
            index.put(digest, step)
            expected[digest] = step
    restored = CuckooIndex(index.buckets)
    for entry in index.entries():
        restored.restore(*entry)
    assert {
        digest: restored.get(digest) for _, digest, _ in index.entries()
    } == expected
    assert len(expected) > 0.4 * index.buckets * BUCKET_SLOTS


def test_get_and_delete_ignore_filter_false_positives():
    index, (digest, colliding_digest) = CuckooIndex(), (
        bytes(31) + bytes([last_byte]) for last_byte in (1, 2)
    )
    index.put(digest, "one")
    index.delete(colliding_digest)
    assert (index.get(digest), index.get(colliding_digest)) == ("one", None)


def test_dedup_retains_expected_edge_case_rows(spark):
    docs_df = make_corpus(
        spark, [*make_edge_case_rows(), (12, "a b"), (11, "ab "), (None, " ab")]
    )
    unique = [
        (doc_id, doc_id, 1, True)
        for doc_id in (5, 5, None, 8, 9, 10, -(2**63), 2**63 - 1)
    ]
    groups = {3: (1, 2, None), 4: (4,), 7: (6, None), 11: (12, None)}
    retained = [
        (keep_id, keep_id, len(dup_ids) + 1, True)
        for keep_id, dup_ids in groups.items()
    ]
    dropped = [
        (doc_id, keep_id, len(dup_ids) + 1, False)
        for keep_id, dup_ids in groups.items()
        for doc_id in dup_ids
    ]
    assert to_sorted_rows(
        find_exact_duplicates(docs_df).drop("text_sha256", "row_key")
    ) == to_sorted_rows(unique + retained + dropped)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and to_sorted_rows(
        deduped_df.select("doc_id")
    ) == to_sorted_rows(row[:1] for row in unique + retained)


def test_dedup_retains_one_row_for_hot_key(spark, at_scale):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'hot', string(id)) AS text"
    )
    groups_df = (
        find_exact_duplicates(docs_df)
        .groupBy("group_size", "kept")
        .agg({"keep_id": "min", "doc_id": "count"})
    )
    expected = [(1, True, 0, 20_000), (10_000, False, 1, 9999), (10_000, True, 1, 1)]
    assert (
        to_sorted_rows(
            groups_df.select("group_size", "kept", "min(keep_id)", "count(doc_id)")
        )
        == expected
    )


def test_saved_index_flags_later_duplicates_until_digest_is_removed(
    spark, tmp_path, monkeypatch
):
    index = DigestIndex.empty(spark)
    first_df = index.add(make_corpus(spark, [(i, f"text{i}") for i in range(300)]))
    index.remove(first_df.where("doc_id < 100"))
    index.save(str(tmp_path / "index"))

    monkeypatch.setattr(exact_dedup, "SHARD_DIGESTS", 1)
    index = DigestIndex.load(spark, str(tmp_path / "index"))
    second_df = index.add(
        make_corpus(spark, [(1000 + i, f"text {i}") for i in range(400)])
    )
    expected = [
        (1000 + i, i, 2, False) if 100 <= i < 300 else (1000 + i, 1000 + i, 1, True)
        for i in range(400)
    ]
    assert (
        to_sorted_rows(second_df.drop("text_sha256", "row_key")) == expected
        and index.entries.count() == 400
    )


def test_dedup_handles_empty_input(spark):
    assert drop_exact_duplicates(make_corpus(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    assert to_sorted_rows(queries.exact_copies(spark, sample_dir)) == to_sorted_rows(
        run_sql(sample_dir, queries_sql.EXACT_DEDUP_SQL)
    )
