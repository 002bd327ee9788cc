"""A quality classifier: an additive model of text features, fitted on a bounded sample and applied in one scan."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.additive_model import AdditiveModel, BoostingConfig
from ordermill.llm.arrays import iter_slice_bounds, slice_batches
from ordermill.llm.corpus import documents, materialize
from ordermill.llm.text_features import FEATURES, extract_text_features
from ordermill.schemas import require_columns

THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityClassifier:
    """Scores each document from 0 to 1 based only on its full text.

    Identical texts and duplicate rows get the same score, null texts are scored as empty strings, and the threshold
    is inclusive. Null doc_ids are passed through, and empty input returns no rows.
    """

    model: AdditiveModel

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return one row per input row: doc_id, score and predicted (1 if score >= ``threshold``, else 0)."""
        scores = documents(docs).select("doc_id", self._score().alias("score"))
        return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return docs.where(self._score() >= threshold)

    def _score(self) -> Column:
        model = self.model

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = (
                model.probabilities(extract_text_features(texts[start:end]))
                for start, end in iter_slice_bounds(texts)
            )
            return pa.array(np.concatenate([[], *scores]))

        return quality_score(F.coalesce(F.col("text").cast("string"), F.lit("")))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    config: BoostingConfig = BoostingConfig(),
    seed: int = 0,
) -> QualityClassifier:
    """Fit on ``labels`` (doc_id, quality 0 or 1) using a seeded sample of at most ``max_training_rows`` documents.

    Labels that are null, conflicting or have no matching document are ignored, and duplicate rows count once. With
    no usable labels, every text scores ``config.prior``.
    """
    valid_labels = require_columns(
        labels, ["doc_id", "quality"], "the labels table"
    ).where("quality IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .where("label IN (0, 1)")
    )
    texts = documents(docs)
    matched_labels = materialize(
        consistent_labels.join(texts.select("doc_id").distinct(), "doc_id")
    )
    sample_key = F.xxhash64("doc_id", F.lit(seed)) / 2.0**64 + 0.5
    # Prefilter to about twice the sample size so that the limit does not collect a full sample from every task.
    sampled_labels = (
        matched_labels.where(
            sample_key * matched_labels.count() <= 2 * max_training_rows + 100
        )
        .orderBy(sample_key)
        .limit(max_training_rows)
    )
    schema = ", ".join(
        ["doc_id BIGINT", *(f"{name} DOUBLE" for name in ("label", *FEATURES))]
    )
    features = texts.join(F.broadcast(sampled_labels), "doc_id").mapInArrow(
        _extract_labelled_features, schema
    )
    sample = (
        features.distinct()
        .orderBy(sample_key, *FEATURES)
        .limit(max_training_rows)
        .toArrow()
    )
    feature_matrix = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return QualityClassifier(config.fit(feature_matrix, sample["label"].to_numpy()))


def _extract_labelled_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features = dict(zip(FEATURES, extract_text_features(batch["text"]).T))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "label": batch["label"], **features}
        )
