"""L2-regularized logistic regression that trains many models in each pass over the data.

Evaluating a model takes dozens of fits on overlapping rows. Trained one at a time, as with MLlib, each needs
twenty passes. Here a single aggregation returns the loss, gradient and Hessian of every model. Warm-started from
the optimum of a coarse histogram, Newton's method converges to the exact optimum for all of them in about four.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.errors import UntrainableError
from ordermill.ml.evaluation import accuracy_by
from ordermill.ml.newton import NewtonOptimizer, compute_initial_weights
from ordermill.ml.splits import FEATURES, LABEL, require_enough_rows
from ordermill.operators.quantiles import log_bucket
from ordermill.operators.subsets import (
    batch_subsets,
    membership_bitmask,
    explode_by_subset,
)
from ordermill.schemas import Schema, union_by_name
from ordermill.session import persisted

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1000
# The histogram only supplies a starting point, so its size affects the number of passes but not the result.
WARM_START_BINS = 10_000
WARM_START_BINS_PER_LOG_UNIT = 16

COEFFICIENT_SCHEMA = {"term": "STRING", "coefficient": "DOUBLE"}


@dataclass(frozen=True)
class FitSpec:
    """Specification of a model to train on the rows matching the SQL predicate ``where``.

    Training minimizes ``c`` times the summed log loss plus half the squared weights. The features are not scaled
    and the intercept is not penalized.
    """

    where: str = "true"
    features: tuple[str, ...] = FEATURES
    c: float = 1.0

    @property
    def terms(self) -> tuple[str, ...]:
        return (*self.features, "intercept")


@dataclass(frozen=True)
class LogisticModel:
    """Fitted coefficients for each feature and 'intercept'. Positive values favour label 1."""

    coefficients: Mapping[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of label 1 and the ``prediction``, which is 1 if the probability exceeds 0.5."""
        margin = " + ".join(
            f"{weight!r}D * {_term_sql(term)}"
            for term, weight in self.coefficients.items()
        )
        scored = df.selectExpr("*", f"1 / (1 + exp(-({margin}))) AS probability")
        return scored.selectExpr("*", "CAST(probability > 0.5 AS INT) AS prediction")

    def records(self) -> list[dict]:
        """Return the coefficients as ``COEFFICIENT_SCHEMA`` records for reporting and storage."""
        return [
            {"term": term, "coefficient": value}
            for term, value in self.coefficients.items()
        ]


@dataclass(frozen=True)
class EvaluationSpec:
    """A model to evaluate on the rows matching ``where``, with the ``tags`` that identify the result."""

    model: LogisticModel
    where: str
    tags: Mapping[str, object]


def fit_models(
    df: DataFrame, specs: Iterable[FitSpec], max_iterations: int = MAX_ITERATIONS
) -> dict[FitSpec, LogisticModel | None]:
    """Train all ``specs`` in shared passes. A spec maps to None unless its rows contain both labels."""
    models = dict.fromkeys(specs)
    for batch in batch_subsets(list(models)):
        models |= {
            batch[index]: model
            for index, model in _fit_batch(df, batch, max_iterations).items()
        }
    return models


def fit_model(
    df: DataFrame, spec: FitSpec = FitSpec(), max_iterations: int = MAX_ITERATIONS
) -> LogisticModel:
    """Train one model, raising unless the training rows contain both labels."""
    return require_model(fit_models(df, [spec], max_iterations)[spec])


def fit_final_model(labelled: DataFrame) -> LogisticModel:
    """Train the production model on all labelled rows, raising if there are too few."""
    require_enough_rows(labelled.count())
    return fit_model(labelled)


def require_model(model: LogisticModel | None) -> LogisticModel:
    """Return the model, or raise if ``fit_models`` returned None for single-class training data."""
    if model is None:
        raise UntrainableError("the training rows hold only one label")
    return model


def score(df: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Apply the model. If it is None, ``probability`` and ``prediction`` are null."""
    if model is None:
        return df.selectExpr(
            "*",
            "CAST(NULL AS DOUBLE) AS probability",
            "CAST(NULL AS INT) AS prediction",
        )
    return model.transform(df)


def evaluate_models(
    df: DataFrame, specs: Sequence[EvaluationSpec], tag_schema: Schema
) -> DataFrame:
    """Return the tags, row_count and accuracy of each evaluation spec, computed in shared passes."""
    scored = (
        _with_margins(
            df.select("*", membership_bitmask([spec.where for spec in batch])).drop(
                *tag_schema
            ),
            {index: (spec.model, spec.tags) for index, spec in enumerate(batch)},
            tag_schema,
        )
        for batch in batch_subsets(specs)
    )
    return accuracy_by(
        union_by_name(scored).selectExpr("*", "CAST(margin > 0 AS INT) AS prediction"),
        list(tag_schema),
    )


def _fit_batch(
    df: DataFrame, specs: Sequence[FitSpec], max_iterations: int
) -> dict[int, LogisticModel]:
    """Train a batch of models, keyed by spec index. Specs whose rows lack either label are omitted."""
    features = list(dict.fromkeys(name for spec in specs for name in spec.features))
    terms = [*features, "intercept"]
    # Aggregate identical rows into one weighted point, which removes most of the rows and all skew.
    points = df.groupBy(
        membership_bitmask([spec.where for spec in specs]), LABEL, *features
    ).count()

    def build_model(index: int, optimizer: NewtonOptimizer) -> LogisticModel:
        return LogisticModel(dict(zip(specs[index].terms, optimizer.weights.tolist())))

    with persisted(points):
        active, trained = _init_optimizers(points, specs, features, max_iterations), {}
        for _ in range(max_iterations):
            if not active:
                break
            models = {
                index: build_model(index, optimizer)
                for index, optimizer in active.items()
            }
            for index, loss, gradient, gradient_scale, hessian in _aggregate_loss(
                points, models, terms
            ).collect():
                term_idx = [terms.index(term) for term in specs[index].terms]
                optimizer = trained[index] = active[index]
                optimizer.advance(
                    loss,
                    np.take(gradient, term_idx),
                    np.take(gradient_scale, term_idx),
                    np.take(hessian, term_idx, 0)[:, term_idx],
                )
            active = {
                index: optimizer
                for index, optimizer in trained.items()
                if not optimizer.converged
            }
    if active:
        log.warning(
            "%d logistic model(s) did not converge in %d iterations",
            len(active),
            max_iterations,
        )
    return {
        index: build_model(index, optimizer) for index, optimizer in trained.items()
    }


def _init_optimizers(
    points: DataFrame,
    specs: Sequence[FitSpec],
    features: Sequence[str],
    max_iterations: int,
) -> dict[int, NewtonOptimizer]:
    """Warm-start each optimizer from its optimum on a log-scale histogram of the rows used by any spec."""
    bin_exprs = [
        F.expr(log_bucket(name, WARM_START_BINS_PER_LOG_UNIT)) for name in features
    ]
    centroid_exprs = [
        F.expr(f"sum({_term_sql(name)} * count) / sum(count) AS {name}")
        for name in features
    ]
    histogram = (
        points.where("subsets != 0")
        .groupBy(LABEL, *bin_exprs)
        .agg(F.expr("sum(count) AS size"), *centroid_exprs)
    )
    bins = np.array(
        histogram.selectExpr(LABEL, "size", *features)
        .orderBy(F.desc("size"))
        .take(WARM_START_BINS)
    )
    if not bins.size:
        return {}
    initial_weights = {}
    for spec in specs:
        if (spec.features, spec.c) not in initial_weights:
            centroids = bins[:, [2 + features.index(name) for name in spec.features]]
            initial_weights[spec.features, spec.c] = compute_initial_weights(
                centroids, bins[:, 0], bins[:, 1], spec.c, max_iterations
            )
    return {
        index: NewtonOptimizer(initial_weights[spec.features, spec.c], spec.c)
        for index, spec in enumerate(specs)
    }


def _aggregate_loss(
    points: DataFrame, models: Mapping[int, LogisticModel], terms: Sequence[str]
) -> DataFrame:
    """Return the index and ``NewtonOptimizer.advance`` inputs of each model whose rows contain both labels."""
    term_exprs = [_term_sql(term) for term in terms]
    gradient = ", ".join(f"sum(-side * misses * {expr})" for expr in term_exprs)
    gradient_scale = ", ".join(f"sum(misses * abs({expr}))" for expr in term_exprs)
    hessian = ", ".join(
        f"array({', '.join(f'sum(variance * {min(row, column)} * {max(row, column)})' for column in term_exprs)})"
        for row in term_exprs
    )
    # Use exp(-|margin|) throughout to avoid overflow and catastrophic cancellation on extreme feature values.
    margins = _with_margins(
        points,
        {i: (model, {"model": i}) for i, model in models.items()},
        {"model": "INT"},
    )
    return (
        margins.selectExpr(
            "*",
            f"2 * {LABEL} - 1 AS side",
            "exp(-abs(margin)) AS odds",
            "count * IF(side * margin > 0, odds, 1) / (1 + odds) AS misses",
            "count * odds / ((1 + odds) * (1 + odds)) AS variance",
        )
        .groupBy("model")
        .agg(
            F.expr("sum(count * (greatest(-side * margin, 0) + log1p(odds)))"),
            F.expr(f"array({gradient}) AS gradient"),
            F.expr(f"array({gradient_scale}) AS pull"),
            F.expr(f"array({hessian}) AS curvature"),
            F.expr("min(side) < max(side) AS sees_both"),
        )
        .where("sees_both")
        .drop("sees_both")
    )


def _with_margins(
    df: DataFrame,
    models: Mapping[int, tuple[LogisticModel, Mapping]],
    tag_schema: Schema,
) -> DataFrame:
    """Explode each row by subset membership, adding the tags and ``margin`` (log odds) of each subset's model."""
    terms = sorted(
        {term for model, _ in models.values() for term in model.coefficients}
    )
    attributes = {
        index: {
            **tags,
            **{f"weight_{term}": model.coefficients.get(term, 0.0) for term in terms},
        }
        for index, (model, tags) in models.items()
    }
    weighted = explode_by_subset(
        df, attributes, {**tag_schema, **{f"weight_{term}": "DOUBLE" for term in terms}}
    )
    return weighted.selectExpr(
        "*",
        f"{' + '.join(f'weight_{term} * {_term_sql(term)}' for term in terms)} AS margin",
    )


def _term_sql(term: str) -> str:
    return "1D" if term == "intercept" else f"CAST({term} AS DOUBLE)"
