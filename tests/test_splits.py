"""Tests for train/validation/test splits and stratified folds."""

from collections import Counter
from math import sqrt

import pytest

from ordermill.errors import UntrainableError
from ordermill.ml.splits import build_stratified_folds, with_split
from ordermill.queries import models
from tests.helpers import to_sorted_rows


def customers(spark, count: int):
    return spark.range(count).selectExpr(
        "id * 10 - 50 AS customer_id", "CAST(id < 3 AS INT) AS repeat_customer"
    )


@pytest.mark.parametrize(
    ("count", "sizes"),
    [
        (1114, (779, 167, 168)),
        (100, (70, 15, 15)),
        (170, (119, 25, 26)),
        (1, (0, 0, 1)),
        (0, (0, 0, 0)),
    ],
)
def test_split_sizes_are_exact(spark, count, sizes):
    split_counts = Counter(
        row.split for row in with_split(customers(spark, count), min_rows=0).collect()
    )
    assert (
        split_counts["train"],
        split_counts["validation"],
        split_counts["test"],
    ) == sizes


def test_split_rejects_fewer_than_100_rows(spark):
    with pytest.raises(UntrainableError, match="there are 99"):
        with_split(customers(spark, 99))


def test_split_depends_on_the_seed_but_not_on_row_order(spark):
    df = customers(spark, 500)
    assert to_sorted_rows(with_split(df)) == to_sorted_rows(
        with_split(df.orderBy(-df.customer_id).repartition(3))
    )
    assert to_sorted_rows(with_split(df)) != to_sorted_rows(with_split(df, seed=7))


def test_split_is_not_biased_by_label_or_customer_id(spark, sample_dir):
    pdf = models.train_val_test_split(spark, sample_dir).toPandas()
    pdf["low_id"] = pdf.customer_id < pdf.customer_id.median()
    for _, split_pdf in pdf.groupby("split"):
        for column in ("repeat_customer", "low_id"):
            assert split_pdf[column].mean() == pytest.approx(
                pdf[column].mean(), abs=1.5 / sqrt(len(split_pdf))
            )


def test_stratified_folds_assign_extra_rows_to_earlier_folds(spark):
    folds = build_stratified_folds(customers(spark, 15))
    assert [fold for _, _, fold in to_sorted_rows(folds.rows)] == [1, 2, 3] + [
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        4,
        4,
        5,
        5,
    ]
    assert folds.sizes == {0: [3, 3, 2, 2, 2], 1: [1, 1, 1, 0, 0]}
