"""Tests for balanced sampling with the cube method and the source mixing built on it."""

import random
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import cube, queries
from ordermill.llm.mixing import apply_mix_plan, plan_mix
from tests.helpers import to_sorted_rows
from tests.llm.corpora import make_edge_case_rows, make_corpus, read_sample_rows, words


@pytest.mark.parametrize("spread", [1, 5000])
def test_flight_phase_preserves_totals_and_landing_error_is_bounded(spread):
    rng = np.random.default_rng(0)
    sizes = rng.integers(0, spread, 3000) + 7
    probs = rng.random(3000)
    flight_probs = cube.run_flight_phase(probs, sizes, rng)
    assert (
        cube.is_undecided(flight_probs).sum() <= cube.LANDING_UNITS
        and ((flight_probs >= 0) & (flight_probs <= 1)).all()
    )
    assert (flight_probs.sum(), flight_probs @ sizes) == pytest.approx(
        (probs.sum(), probs @ sizes)
    )
    selected = cube.run_landing_phase(flight_probs, sizes, sizes.mean(), rng)
    assert (
        set(selected) == {0, 1} and abs((selected - probs) @ sizes) <= 0.6 * sizes.max()
    )


def test_flight_phase_preserves_inclusion_probabilities():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 900, 40)
    probs = rng.random(40)
    assert np.mean(
        [cube.run_flight_phase(probs, sizes, rng) for _ in range(1500)], axis=0
    ) == pytest.approx(probs, abs=0.05)


def test_targets_are_capped_at_repeat_limit_and_excess_is_redistributed(spark):
    sizes = {"B": 800, "a": 120, "b": 10, None: 70}
    rows = [
        (doc_id, "w " * 10, source)
        for source, size in sizes.items()
        for doc_id in range(size // 10)
    ]
    totals_df = (
        plan_mix(make_corpus(spark, rows), (1, 2, 3))
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    # With weights 1, 2, 3, 1, "b" hits its cap immediately; "a" and the null source hit theirs after redistribution.
    assert to_sorted_rows(totals_df) == [
        (None, 70, 210, 210),
        ("B", 800, 400, 400),
        ("a", 120, 360, 360),
        ("b", 10, 30, 30),
    ]


def test_skewed_source_is_balanced_over_multiple_rounds_regardless_of_row_order(
    spark, at_scale
):
    rng = random.Random(2)
    rows = [(doc_id, "w " * rng.randrange(200), "hot") for doc_id in range(2200)] + [
        (0, "w " * 50, "other")
    ] * 900
    weights = {"hot": 1, "other": 1}
    plans = [
        plan_mix(make_corpus(spark, ordering), weights, 0.7, block_documents=200)
        for ordering in (rows, rows[::-1])
    ]
    assert to_sorted_rows(plans[0]) == to_sorted_rows(plans[1])
    for _, source_pdf in plans[0].toPandas().groupby("source"):
        sampling_rate = source_pdf.target.max() / source_pdf.source_size.max()
        assert source_pdf.taken.sum() == pytest.approx(source_pdf.target.max(), abs=110)
        assert source_pdf.copies.sum() == pytest.approx(
            sampling_rate * len(source_pdf), abs=2
        )
        assert set(source_pdf.copies) == {int(sampling_rate), int(sampling_rate) + 1}


def test_edge_case_rows_are_repeated_as_planned(spark):
    rows = make_edge_case_rows()
    docs_df = make_corpus(spark, rows)
    plan_df = plan_mix(docs_df, {"a": 1, "b": 1, None: 1})
    assert to_sorted_rows(plan_df.select("doc_id", "source", "size")) == to_sorted_rows(
        (i, s, len(words(t))) for i, t, s in rows
    )
    capped_or_excluded_df = plan_df.where("source IS NULL OR source = 'c'").select(
        "source", "copies"
    )
    assert to_sorted_rows(capped_or_excluded_df.distinct()) == [(None, 3), ("c", 0)]
    mixed_df = apply_mix_plan(docs_df, plan_df)
    expected = Counter(
        (row.doc_id, row.source) for row in plan_df.collect() for _ in range(row.copies)
    )
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and Counter(to_sorted_rows(mixed_df.select("doc_id", "source"))) == expected
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(make_corpus(spark, []), (1, 2, 3)).isEmpty()


def test_source_mix_query_meets_targets(spark, sample_dir):
    mix_pdf = queries.source_mix(spark, sample_dir).toPandas()
    totals_pdf = mix_pdf.groupby("source").agg({"target": "max", "taken": "sum"})
    assert totals_pdf.target.sum() == pytest.approx(
        sum(len(words(text)) for _, text, _ in read_sample_rows(sample_dir))
    )
    assert (
        list(totals_pdf.taken) == pytest.approx(list(totals_pdf.target), rel=0.02)
        and mix_pdf.copies.max() <= 3
    )
