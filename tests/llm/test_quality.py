"""Tests for the additive model, text features and classifier holdout accuracy. The spam texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermill.llm import queries
from ordermill.llm.additive_model import BoostingConfig
from ordermill.llm.quality import fit_quality_classifier
from ordermill.llm.text_features import FEATURES, extract_text_features
from tests.helpers import make_df, to_sorted_rows
from tests.llm.corpora import make_edge_case_rows, make_corpus

LABELS_SCHEMA = {"doc_id": "BIGINT", "quality": "INT"}


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).random((4000, 5))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(float)
    pairwise, baseline = (
        BoostingConfig(pairs=pairs).fit(features[:3000], labels[:3000])
        for pairs in (1, 0)
    )
    accuracies = [
        np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        for model in (pairwise, baseline)
    ]
    assert (
        pairwise.terms[-1].features == (1, 3)
        and accuracies[0] > 0.95
        and accuracies[1] < 0.6
    )


def test_univariate_term_learns_piecewise_constant_probabilities():
    rng = np.random.default_rng(1)
    features = np.column_stack([rng.random(8000), np.ones(8000)])
    labels = (
        rng.random(8000) < np.where(abs(features[:, 0] - 0.5) < 0.2, 0.9, 0.2)
    ).astype(float)
    test_points = np.array([[0.1, 1], [0.5, 1], [0.9, 1]])
    assert BoostingConfig().fit(features, labels).probabilities(
        test_points
    ) == pytest.approx([0.2, 0.9, 0.2], abs=0.06)


def test_features_are_computed_independently_per_text():
    texts = ["now", "now BUY!! now now\nnow BUY!! now now\n\n| 42.", " \n"]
    batch_features = extract_text_features(pa.array(texts))
    assert np.array_equal(
        batch_features,
        np.vstack([extract_text_features(pa.array([text])) for text in texts]),
    )
    expected = {
        "upper_case_words": 0.2,
        "doubled_words": 0.3,
        "repeated_words": 0.6,
        "repeated_triples": 0.2,
    }
    expected |= {
        "top_word": 0.5,
        "words_without_letters": 0.2,
        "repeated_lines": 1 / 3,
        "unfinished_lines": 2 / 3,
    }
    assert {
        name: batch_features[1, FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not batch_features[2].any()


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores = queries.quality_scores(spark, sample_dir)
    held_out = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9

    flipped_labels = labels.withColumn(
        "quality", F.expr(f"IF({queries.HOLDOUT_CONDITION}, 1 - quality, quality)")
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    masked_docs = queries.read_documents(spark, sample_dir).withColumns(
        {"lang": F.lit("xx"), "source": F.lit("s")}
    )
    masked_docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    ) == to_sorted_rows(scores)


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    rows = [
        *make_edge_case_rows(),
        *(
            (n, f"Plain prose {n}." if n % 2 else f"BUY!! NOW!! {n}", "a")
            for n in range(100, 400)
        ),
    ]
    label_rows = [(n, n % 2) for n in range(100, 400)]
    label_rows += [
        (1, 0),
        (4, 1),
        (4, 1),
        (5, 0),
        (5, 1),
        (6, None),
        (None, 1),
        (77, 0),
    ]
    docs = make_corpus(spark, rows)
    classifier = fit_quality_classifier(
        docs, make_df(spark, LABELS_SCHEMA, *label_rows), max_training_rows=60
    )
    scores = classifier.score(docs).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert all(
        row.predicted == row.doc_id % 2
        for row in scores
        if row.doc_id in range(100, 400)
    )
    assert len({row.score for row in scores if row.doc_id in (1, 2, 3)}) == 1
    filtered_docs = classifier.keep(docs)
    assert filtered_docs.dtypes == docs.dtypes
    assert to_sorted_rows(filtered_docs.select("doc_id")) == to_sorted_rows(
        row[:1] for row in scores if row.predicted
    )


def test_classifier_without_labels_accepts_all_texts(spark):
    classifier = fit_quality_classifier(
        make_corpus(spark, []), make_df(spark, LABELS_SCHEMA)
    )
    assert classifier.score(make_corpus(spark, [])).isEmpty()
    assert to_sorted_rows(classifier.score(make_corpus(spark, [(1, "x")]))) == [
        (1, pytest.approx(BoostingConfig().prior), 1)
    ]
