"""Tests for the random forest and its holdout accuracy, with a recursive reference tree implementation."""

from math import sqrt

import numpy as np
import pytest
from ordermill.ml.splits import FEATURES, build_stratified_folds, with_split
from ordermill.plans import training
from ordermill.queries import models
from ordermill.schemas import LABELLED_CUSTOMERS_SCHEMA
from ordermill.sources.tables import read_table
from tests.datasets import labelled_rows
from tests.helpers import make_df, to_sorted_rows, fetch_sql_rows

MISLABELLED = "abs(repeat_customer - CAST(total_orders > 1 AS INT))"
SMALL_GRID = {"trees": (10, 30), "max_depth": (0, 2)}


def min_expected_accuracy(data_dir: str, row_count: int) -> float:
    """Return the labelling rule's accuracy minus a small margin and the sampling error for ``row_count`` rows."""
    [(label_noise,)] = fetch_sql_rows(
        data_dir, f"SELECT avg({MISLABELLED}) FROM labelled_customers"
    )
    return 1 - 1.25 * label_noise - 1 / sqrt(row_count)


def fit_reference_tree(
    counts: np.ndarray, min_leaf: int, max_depth: int, min_split: int, depth: int = 0
) -> list[float]:
    """Fit a single-feature tree on ``counts[bin, label]`` and return each bin's positive-class probability."""

    def weighted_gini(node_counts: np.ndarray) -> float:
        return 2 * node_counts[:, 0].sum() * node_counts[:, 1].sum() / node_counts.sum()

    nonempty_bins = np.flatnonzero(counts.sum(axis=1))
    midpoints = (nonempty_bins[:-1] + nonempty_bins[1:]) // 2 + 1
    splits = [
        split
        for split in midpoints
        if min(counts[:split].sum(), counts[split:].sum()) >= min_leaf
    ]
    if (
        not splits
        or not weighted_gini(counts)
        or counts.sum() < min_split
        or 0 < max_depth <= depth
    ):
        return [counts[:, 1].sum() / counts.sum()] * len(counts)
    best_split = min(
        splits,
        key=lambda split: round(
            weighted_gini(counts[:split]) + weighted_gini(counts[split:]), 9
        ),
    )
    child_probs = (
        fit_reference_tree(child, min_leaf, max_depth, min_split, depth + 1)
        for child in np.split(counts, [best_split])
    )
    return sum(child_probs, [])


def test_predictions_are_accurate_and_deterministic(spark, filled_dir):
    predictions = models.forest_predictions(spark, filled_dir)
    result = predictions.toPandas()
    assert (
        result.probability.between(0, 1).all()
        and (result.prediction == (result.probability > 0.5)).all()
    )
    for _, split in result.groupby("split"):
        assert (
            split.prediction == split.repeat_customer
        ).mean() >= min_expected_accuracy(filled_dir, len(split))

    shuffled_df = read_table(spark, filled_dir, "labelled_customers").repartition(5)
    assert to_sorted_rows(
        training.predict_with_forest(shuffled_df).select(*predictions.columns)
    ) == to_sorted_rows(predictions)


def test_best_forest_is_evaluated_on_test_split(spark, awkward_dir):
    test_df = models.train_val_test_split(spark, awkward_dir).where("split = 'test'")
    report = {
        row.report_row: row
        for row in models.forest_test_report(spark, awkward_dir).collect()
    }
    assert report["1"].support == test_df.where("repeat_customer = 1").count()
    assert report["weighted avg"].recall_score >= min_expected_accuracy(
        awkward_dir, test_df.count()
    )


def test_grid_search_ignores_validation_and_test_rows(spark, caplog):
    labelled_df = make_df(spark, LABELLED_CUSTOMERS_SCHEMA, *labelled_rows(400))
    flipped_df = with_split(labelled_df).selectExpr(
        "customer_id",
        *FEATURES,
        "IF(split = 'train', repeat_customer, 1 - repeat_customer) AS repeat_customer",
    )
    baseline_result = training.search_forest(labelled_df, SMALL_GRID)
    flipped_result = training.search_forest(flipped_df, SMALL_GRID)
    assert [row[:-2] for row in to_sorted_rows(baseline_result.search)] == [
        row[:-2] for row in to_sorted_rows(flipped_result.search)
    ]
    assert (
        baseline_result.test_report.count(),
        flipped_result.test_report.count(),
    ) == (4, 0)
    assert (
        flipped_result.search.where("test_accuracy IS NOT NULL").isEmpty()
        and "is below 0.7" in caplog.text
    )


def test_feature_importances_sum_to_one(spark, awkward_dir):
    importances = dict(
        models.forest_feature_importance(spark, awkward_dir)
        .select("feature", "importance")
        .collect()
    )
    assert set(importances) == set(FEATURES) and sum(
        importances.values()
    ) == pytest.approx(1)


def test_models_are_compared_on_same_folds(spark, sample_dir):
    comparison = to_sorted_rows(models.model_comparison(spark, sample_dir))
    logistic_cv = to_sorted_rows(models.logistic_cross_validation(spark, sample_dir))
    assert [row[:3] for row in comparison] == [row[:3] for row in logistic_cv]
    assert all(
        accuracy >= min_expected_accuracy(sample_dir, row_count)
        for _, row_count, _, accuracy in comparison
    )
