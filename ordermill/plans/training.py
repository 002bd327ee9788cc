"""Training, evaluation and scoring for the repeat-customer models. Each report is stored as a warehouse table."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame

from ordermill import schemas
from ordermill.errors import UntrainableError
from ordermill.ml import forest, logistic, studies
from ordermill.ml.evaluation import HoldoutResult
from ordermill.ml.forest import ForestParams, ForestTrainer
from ordermill.ml.logistic import FitSpec, LogisticModel
from ordermill.ml.splits import (
    FEATURES,
    TRAIN_CONDITION,
    build_stratified_folds,
    with_split,
)
from ordermill.schemas import create_empty_df, create_small_df
from ordermill.session import run_concurrently
from ordermill.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

SPLIT_ACCURACY_SCHEMA = {
    "split": "STRING",
    "row_count": "BIGINT",
    "accuracy": "DOUBLE",
} | studies.WEIGHT_SCHEMA
FOREST_SEARCH_SCHEMA = forest.PARAMETERS | {
    "cv_accuracy": "DOUBLE",
    "is_best": "BOOLEAN",
    "validation_accuracy": "DOUBLE",
    "test_accuracy": "DOUBLE",
}
FOREST_IMPORTANCE_SCHEMA = {
    "feature": "STRING",
    "importance": "DOUBLE",
} | forest.PARAMETERS
MODEL_COMPARISON_SCHEMA = {
    "fold": "INT",
    "row_count": "BIGINT",
    "logistic_accuracy": "DOUBLE",
    "forest_accuracy": "DOUBLE",
}


class LogisticReports(NamedTuple):
    """Logistic regression reports. The test report and confusion matrix are empty if the model fails validation."""

    accuracy: DataFrame
    test_report: DataFrame
    confusion_matrix: DataFrame
    regularization: DataFrame
    cross_validation: DataFrame
    learning_curve: DataFrame


class ForestReports(NamedTuple):
    """Random forest grid search reports. The test report is empty if the best model fails validation."""

    search: DataFrame
    importance: DataFrame
    test_report: DataFrame


Reports = TypeVar("Reports", LogisticReports, ForestReports)


def predict_with_logistic(
    labelled: DataFrame, features: tuple[str, ...] = FEATURES
) -> DataFrame:
    """Split the rows, train the logistic model on the training split and predict every row."""
    split_df = with_split(labelled)
    return logistic.fit_model(split_df, FitSpec(TRAIN_CONDITION, features)).transform(
        split_df
    )


def predict_with_forest(
    labelled: DataFrame,
    params: ForestParams = ForestParams(),
    max_training_rows: int = forest.MAX_TRAINING_ROWS,
) -> DataFrame:
    """Split the rows, train a random forest on the training split and predict every row."""
    split_df = with_split(labelled)
    return (
        ForestTrainer(
            split_df.where(TRAIN_CONDITION), max_training_rows=max_training_rows
        )
        .fit(params)
        .transform(split_df)
    )


def evaluate_logistic(
    labelled: DataFrame, features: tuple[str, ...] = FEATURES
) -> LogisticReports:
    """Train the logistic model and build its evaluation reports. All 32 fits share the same passes over the data."""
    spark = labelled.sparkSession
    folds = build_stratified_folds(with_split(labelled))
    studies_by_name = {
        "regularization": studies.RegularizationComparison(folds.rows, features)
    }
    reports = {}
    try:
        studies_by_name["cross_validation"] = studies.CrossValidation(folds, features)
        studies_by_name["learning_curve"] = studies.LearningCurve(folds, features)
    except UntrainableError as error:
        log.warning("%s", error)
        reports["cross_validation"] = create_empty_df(
            spark, studies.CrossValidation.schema
        )
        reports["learning_curve"] = create_empty_df(spark, studies.LearningCurve.schema)

    main_spec = FitSpec(TRAIN_CONDITION, features)
    models = logistic.fit_models(
        folds.rows,
        [
            main_spec,
            *(
                spec
                for study in studies_by_name.values()
                for spec in study.fits.values()
            ),
        ],
    )
    model = logistic.require_model(models[main_spec])
    holdout = HoldoutResult(model.transform(folds.rows))
    accuracy_rows = [
        split_metrics | studies.get_weight_columns(model)
        for split_metrics in holdout.splits.values()
    ]
    reports |= {name: study.report(models) for name, study in studies_by_name.items()}
    return LogisticReports(
        create_small_df(spark, accuracy_rows, SPLIT_ACCURACY_SCHEMA),
        holdout.test_report(),
        holdout.test_confusion_matrix(),
        **reports,
    )


def search_forest(
    labelled: DataFrame,
    param_grid: Mapping[str, Sequence] = forest.SEARCH_GRID,
    features: tuple[str, ...] = FEATURES,
    max_training_rows: int = forest.MAX_TRAINING_ROWS,
) -> ForestReports:
    """Cross-validate every candidate on the training split, refit the best and score it on the other splits.

    Ties are broken by taking the first candidate in the grid.
    """
    split_df = with_split(labelled)
    trainer = ForestTrainer(
        build_stratified_folds(split_df.where(TRAIN_CONDITION)),
        features,
        max_training_rows=max_training_rows,
    )
    cv_results = trainer.cross_validate(forest.grid_candidates(param_grid))
    mean_scores = {
        params: sum(fold_scores.values()) / len(fold_scores)
        for params, fold_scores in cv_results.items()
    }
    best_params = max(mean_scores, key=mean_scores.get)
    log.info(
        "best forest, with a cross-validated accuracy of %.4f: %s",
        mean_scores[best_params],
        best_params,
    )

    model = trainer.fit(best_params)
    holdout = HoldoutResult(model.transform(split_df))
    holdout_accuracies = holdout.held_out_accuracies()
    search_rows = [
        asdict(params)
        | {"cv_accuracy": score, "is_best": params == best_params}
        | (holdout_accuracies if params == best_params else {})
        for params, score in mean_scores.items()
    ]
    importance_rows = [
        {"feature": name, "importance": importance} | asdict(best_params)
        for name, importance in model.importances.items()
    ]
    spark = labelled.sparkSession
    return ForestReports(
        search=create_small_df(spark, search_rows, FOREST_SEARCH_SCHEMA),
        importance=create_small_df(spark, importance_rows, FOREST_IMPORTANCE_SCHEMA),
        test_report=holdout.test_report(),
    )


def compare_models(
    labelled: DataFrame,
    params: ForestParams = ForestParams(),
    max_training_rows: int = forest.MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the per-fold accuracy of the logistic model and a random forest, using the same folds for both."""
    spark = labelled.sparkSession
    folds = build_stratified_folds(labelled).require_full()
    logistic_scores_df, forest_scores = run_concurrently(
        spark,
        studies.CrossValidation(folds).run,
        lambda: ForestTrainer(
            folds, max_training_rows=max_training_rows
        ).cross_validate([params])[params],
    )
    forest_rows = [
        {"fold": fold, "forest_accuracy": accuracy}
        for fold, accuracy in forest_scores.items()
    ]
    joined_df = logistic_scores_df.join(
        create_small_df(
            spark, forest_rows, {"fold": "INT", "forest_accuracy": "DOUBLE"}
        ),
        "fold",
    )
    return joined_df.withColumnRenamed("accuracy", "logistic_accuracy").select(
        *MODEL_COMPARISON_SCHEMA
    )


def write_reports(warehouse: Warehouse, model_name: str, reports: Reports) -> Reports:
    """Overwrite the table ``<model_name>_<report>`` for each report, and return the stored reports."""
    write_tasks = (
        partial(
            warehouse.table(f"{model_name}_{name}", dict(report_df.dtypes)).replace,
            report_df,
        )
        for name, report_df in reports._asdict().items()
    )
    return reports._make(run_concurrently(warehouse.spark, *write_tasks))


def get_model_table(warehouse: Warehouse) -> Table:
    """Return the coefficient table of the deployed logistic model. It is empty if no model is deployed."""
    return warehouse.table("repeat_model", logistic.COEFFICIENT_SCHEMA)


def save_model(
    warehouse: Warehouse, model: LogisticModel, label: str | None = None
) -> None:
    """Deploy a model by overwriting the model table with its coefficients."""
    get_model_table(warehouse).replace(
        create_small_df(warehouse.spark, model.records(), logistic.COEFFICIENT_SCHEMA),
        label,
    )


def load_model(warehouse: Warehouse) -> LogisticModel | None:
    """Load the deployed model, or return None if there is none."""
    coefficients = dict(sorted(get_model_table(warehouse).read().collect()))
    return LogisticModel(coefficients) if coefficients else None


def train_and_deploy_model(warehouse: Warehouse, labelled: DataFrame) -> None:
    """Train on all labelled rows and deploy the model. If the data is insufficient, warn and keep the current model."""
    try:
        save_model(warehouse, logistic.fit_final_model(labelled))
    except UntrainableError as error:
        log.warning("no new model: %s", error)


def score_customers(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Overwrite ``repeat_scores`` with the deployed model's scores. Scores are null if no model is deployed."""
    scores_df = logistic.score(features, load_model(warehouse))
    return warehouse.table("repeat_scores", schemas.REPEAT_SCORES_SCHEMA).replace(
        scores_df
    )
