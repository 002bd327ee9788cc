"""Evaluation studies for the logistic model.

A study declares the ``fits`` it needs and builds a report from the trained models. Separating the two steps
lets a job train the models for all its studies in shared passes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.ml.logistic import (
    FitSpec,
    LogisticModel,
    EvaluationSpec,
    fit_models,
    require_model,
    evaluate_models,
)
from ordermill.ml.splits import FEATURES, TRAIN_CONDITION, Folds
from ordermill.operators.quantiles import RankIndex
from ordermill.schemas import create_small_df

Models = Mapping[FitSpec, LogisticModel | None]

C_VALUES = (1.0, 0.1)
# The learning curve's training sizes, in thousandths of the rows outside the first fold.
LEARNING_CURVE_SIZES = (100, 325, 550, 775, 1000)
FEATURE_SETS = {"both": FEATURES, **{name: (name,) for name in FEATURES}, "none": ()}

# Maps each report column to its model term.
WEIGHT_COLUMNS = {
    "orders_weight": "total_orders",
    "revenue_weight": "total_revenue",
    "intercept": "intercept",
}
WEIGHT_SCHEMA = dict.fromkeys(WEIGHT_COLUMNS, "DOUBLE")
_ACCURACY_SCHEMA = {"train_accuracy": "DOUBLE", "validation_accuracy": "DOUBLE"}


def get_weight_columns(model: LogisticModel) -> dict[str, float | None]:
    """Return the model's coefficients keyed by ``WEIGHT_SCHEMA`` column name."""
    return {
        column: model.coefficients.get(term) for column, term in WEIGHT_COLUMNS.items()
    }


class Study:
    """Base class for studies that train ``fits`` on ``rows`` and produce a report matching ``schema``."""

    schema: dict[str, str]
    rows: DataFrame
    fits: Mapping[object, FitSpec]

    def report(self, models: Models) -> DataFrame:
        raise NotImplementedError

    def run(self) -> DataFrame:
        """Train only this study's models and return its report."""
        return self.report(fit_models(self.rows, self.fits.values()))


class RegularizationComparison(Study):
    """Training and validation accuracy by regularization strength; a smaller C means stronger regularization."""

    schema = {"c_value": "DECIMAL(2,1)"} | _ACCURACY_SCHEMA | WEIGHT_SCHEMA

    def __init__(self, split_df: DataFrame, features: tuple[str, ...] = FEATURES):
        self.rows = split_df
        self.fits = {c: FitSpec(TRAIN_CONDITION, features, c) for c in C_VALUES}

    def report(self, models: Models) -> DataFrame:
        eval_specs = []
        for c, fit_spec in self.fits.items():
            model = require_model(models[fit_spec])
            eval_specs += _build_train_validation_specs(
                model,
                fit_spec,
                "split = 'validation'",
                {"c_value": c, **get_weight_columns(model)},
            )
        return _evaluate_train_validation(
            self.rows, eval_specs, {"c_value": self.schema["c_value"]} | WEIGHT_SCHEMA
        ).select(*self.schema)


class FeatureSetComparison(Study):
    """Per-fold cross-validation accuracy for several feature sets."""

    schema = {
        "feature_set": "STRING",
        "fold": "INT",
        "row_count": "BIGINT",
        "accuracy": "DOUBLE",
    }

    def __init__(
        self, folds: Folds, feature_sets: Mapping[str, tuple[str, ...]] = FEATURE_SETS
    ):
        self.rows = folds.require_full().rows
        self.fits = {
            (name, fold): FitSpec(f"fold != {fold}", features)
            for name, features in feature_sets.items()
            for fold in folds.numbers
        }

    def report(self, models: Models) -> DataFrame:
        eval_specs = [
            EvaluationSpec(
                models[fit_spec], f"fold = {fold}", {"feature_set": name, "fold": fold}
            )
            for (name, fold), fit_spec in self.fits.items()
        ]
        return evaluate_models(
            self.rows, eval_specs, {"feature_set": "STRING", "fold": "INT"}
        )


class CrossValidation(FeatureSetComparison):
    """Per-fold accuracy for one feature set, with the unweighted mean across folds."""

    schema = {
        "fold": "INT",
        "row_count": "BIGINT",
        "accuracy": "DOUBLE",
        "mean_accuracy": "DOUBLE",
    }

    def __init__(self, folds: Folds, features: tuple[str, ...] = FEATURES):
        super().__init__(folds, {"chosen": features})

    def report(self, models: Models) -> DataFrame:
        mean_expr = "avg(accuracy) OVER (PARTITION BY feature_set) AS mean_accuracy"
        return (
            super()
            .report(models)
            .selectExpr("fold", "row_count", "accuracy", mean_expr)
        )


class LearningCurve(Study):
    """Mean training and validation accuracy across folds by training set size, using the lowest ids first.

    Both are null for a size if any fold's training set contains only one label.
    """

    schema = {"size_no": "INT", "train_size": "BIGINT"} | _ACCURACY_SCHEMA

    def __init__(
        self,
        folds: Folds,
        features: tuple[str, ...] = FEATURES,
        sizes: Sequence[int] = LEARNING_CURVE_SIZES,
    ):
        self.rows = folds.require_full().rows
        self.folds = folds.numbers
        max_train_size = folds.row_count - sum(
            fold_sizes[0] for fold_sizes in folds.sizes.values()
        )
        self.sizes = {
            size_no: max_train_size * per_mille // 1000
            for size_no, per_mille in enumerate(sizes, start=1)
        }
        train_ids = self.rows.selectExpr(
            "customer_id",
            f"explode(array_remove(sequence(1, {len(self.folds)}), fold)) AS held_out",
        )
        last_ids = RankIndex(
            train_ids, "customer_id", group="held_out"
        ).values_by_group(
            {fold: [size - 1 for size in self.sizes.values()] for fold in self.folds}
        )
        self.fits = {
            (size_no, fold): FitSpec(
                f"fold != {fold} AND customer_id <= {last_id}L", features
            )
            for fold in self.folds
            for size_no, last_id in zip(self.sizes, last_ids[fold])
        }

    def report(self, models: Models) -> DataFrame:
        eval_specs, skipped_sizes = [], []
        for size_no, train_size in self.sizes.items():
            size_tags = {"size_no": size_no, "train_size": train_size}
            fit_specs = {fold: self.fits[size_no, fold] for fold in self.folds}
            if any(models[fit_spec] is None for fit_spec in fit_specs.values()):
                skipped_sizes.append(size_tags)
                continue
            for fold, fit_spec in fit_specs.items():
                eval_specs += _build_train_validation_specs(
                    models[fit_spec],
                    fit_spec,
                    f"fold = {fold}",
                    {**size_tags, "fold": fold},
                )
        skipped_df = create_small_df(self.rows.sparkSession, skipped_sizes, self.schema)
        if not eval_specs:
            return skipped_df
        per_fold = _evaluate_train_validation(
            self.rows,
            eval_specs,
            {"size_no": "INT", "train_size": "BIGINT", "fold": "INT"},
        )
        mean_exprs = (F.expr(f"avg({name}) AS {name}") for name in _ACCURACY_SCHEMA)
        return (
            per_fold.groupBy("size_no", "train_size")
            .agg(*mean_exprs)
            .unionByName(skipped_df)
        )


def _build_train_validation_specs(
    model: LogisticModel, fit_spec: FitSpec, validation_condition: str, tags: Mapping
) -> list[EvaluationSpec]:
    return [
        EvaluationSpec(model, fit_spec.where, {**tags, "own": True}),
        EvaluationSpec(model, validation_condition, {**tags, "own": False}),
    ]


def _evaluate_train_validation(
    df: DataFrame, eval_specs: Sequence[EvaluationSpec], tag_schema: dict[str, str]
) -> DataFrame:
    """Return one row per pair of specs, with the model's training and validation accuracy."""
    return (
        evaluate_models(df, eval_specs, tag_schema | {"own": "BOOLEAN"})
        .groupBy(*tag_schema)
        .agg(
            F.expr("max(accuracy) FILTER (WHERE own) AS train_accuracy"),
            F.expr("max(accuracy) FILTER (WHERE NOT own) AS validation_accuracy"),
        )
    )
