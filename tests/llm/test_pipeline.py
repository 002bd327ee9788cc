"""Tests for each stage of the corpus pipeline. The injected texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from ordermill.llm.corpus import materialize
from tests.helpers import make_df
from tests.llm.corpora import make_edge_case_rows, make_corpus, read_sample_rows, words


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    high_quality_ids = {
        row.doc_id
        for row in spark.read.parquet(f"{sample_dir}/labels.parquet")
        .where("quality = 1")
        .collect()
    }
    clean_text = next(
        text
        for doc_id, text, _ in rows
        if doc_id in high_quality_ids and len(words(text)) > 300
    )
    spam_id = 10**6
    dup_id = 10**6 + 1
    near_dup_id = 10**6 + 2
    injected_rows = [
        (spam_id, "BUY!! NOW!! " * 99, "a"),
        (dup_id, clean_text, "a"),
        (near_dup_id, f"{clean_text} And more.", "a"),
    ]
    docs = make_corpus(spark, [*rows, *injected_rows])
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        results.append(docs.select("doc_id", "text").collect())

    id_counts = [Counter(row.doc_id for row in result) for result in results]
    assert [
        {spam_id, dup_id, near_dup_id} & set(counts) for counts in id_counts[:3]
    ] == [{dup_id, near_dup_id}, {near_dup_id}, set()]
    assert len(high_quality_ids & set(id_counts[0])) > 0.98 * len(high_quality_ids)
    assert set(id_counts[3]) < set(id_counts[2]) and 1 < max(id_counts[3].values()) <= 3
    mixed_words, packed_words = (
        Counter(word for row in result for word in words(row.text))
        for result in results[3:]
    )
    assert mixed_words == packed_words
    assert (
        docs.where("n_words > 0")
        .groupBy("sequence_id", "doc_id")
        .count()
        .where("count > 1")
        .isEmpty()
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "awkward"])
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows):
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, {"doc_id": "BIGINT", "quality": "INT"}).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    sampling_dependent_ids = {4, 9, -(2**63)}
    assert packed_ids - sampling_dependent_ids == (
        {None, 3, 5, 7, 8, 2**63 - 1} if rows else set()
    )
