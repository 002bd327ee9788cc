"""Queries that train, evaluate and apply the repeat-customer models."""

import logging
from collections.abc import Callable
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.errors import UntrainableError
from ordermill.ml import evaluation, logistic, splits, studies
from ordermill.ml.evaluation import HoldoutResult
from ordermill.operators.features import build_features, build_next_period_features
from ordermill.operators.filters import DateRange
from ordermill.operators.outliers import exact_fences, aggregate_customer_amounts
from ordermill.plans import training
from ordermill.plans.end_to_end import run_prediction_pipeline
from ordermill.plans.features import write_features
from ordermill.queries.inputs import (
    REPORT_YEAR,
    restore_all_export_csvs,
    read_orders_and_customers,
)
from ordermill.session import materialize, persisted
from ordermill.sources.tables import read_table
from ordermill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SPLIT_ROWS_SCHEMA = {
    "customer_id": "BIGINT",
    "repeat_customer": "INT",
    "split": "STRING",
}
PREDICTIONS_SCHEMA = SPLIT_ROWS_SCHEMA | {"probability": "DOUBLE", "prediction": "INT"}
NEXT_PERIOD_PREDICTIONS_SCHEMA = schemas.LABELLED_CUSTOMERS_SCHEMA | PREDICTIONS_SCHEMA
NEXT_HALF_YEAR = DateRange(date(2024, 1, 1), date(2024, 6, 30))
BASELINE_REVENUE = 3000

Query = Callable[..., DataFrame]


def _empty_if_untrainable(schema: schemas.Schema) -> Callable[[Query], Query]:
    """Where a job refuses to train, its query warns and returns no rows."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def guarded(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
            try:
                return query(spark, data_dir, *args, **kwargs).selectExpr(*schema)
            except UntrainableError as refusal:
                log.warning("%s has no rows: %s", query.__name__, refusal)
                return schemas.create_empty_df(spark, schema)

        return guarded

    return decorate


@_empty_if_untrainable(SPLIT_ROWS_SCHEMA)
def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled customer's repeatable place in the 70 / 15 / 15 split."""
    return splits.with_split(_read_labelled_customers(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled customer's cross-validation fold; folds are balanced by label and not shuffled."""
    return _build_folds(spark, data_dir).rows.selectExpr(
        "customer_id", "repeat_customer", "fold"
    )


@_empty_if_untrainable(training.SPLIT_ACCURACY_SCHEMA)
def logistic_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic model's weights and accuracy per split, after its whole evaluation was written."""
    reports = training.evaluate_logistic(_read_labelled_customers(spark, data_dir))
    return training.write_reports(
        Warehouse.scratch(spark), "logistic", reports
    ).accuracy


@_empty_if_untrainable(PREDICTIONS_SCHEMA)
def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction for every labelled customer by a logistic model of the training split."""
    return training.predict_with_logistic(_read_labelled_customers(spark, data_dir))


@_empty_if_untrainable(evaluation.CONFUSION_MATRIX)
def logistic_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test rows by true and predicted class, if the logistic model passes validation."""
    return HoldoutResult(
        training.predict_with_logistic(_read_labelled_customers(spark, data_dir))
    ).test_confusion_matrix()


@_empty_if_untrainable(evaluation.CLASSIFICATION_REPORT)
def logistic_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support on the test rows, if the logistic model passes validation."""
    return HoldoutResult(
        training.predict_with_logistic(_read_labelled_customers(spark, data_dir))
    ).test_report()


@_empty_if_untrainable(evaluation.THRESHOLD_OPTIONS)
def logistic_threshold_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade of precision against recall on the validation rows, for decision thresholds from 0.05 to 0.95."""
    predictions = training.predict_with_logistic(
        _read_labelled_customers(spark, data_dir)
    )
    return evaluation.threshold_options(predictions.where("split = 'validation'"))


@_empty_if_untrainable(studies.CrossValidation.schema)
def logistic_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic model's accuracy on each of five folds of all labelled rows, and their mean."""
    return studies.CrossValidation(_build_folds(spark, data_dir)).run()


@_empty_if_untrainable(studies.LearningCurve.schema)
def logistic_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic model's mean training and validation accuracy at five training sizes."""
    return studies.LearningCurve(_build_folds(spark, data_dir)).run()


@_empty_if_untrainable(studies.RegularizationComparison.schema)
def logistic_regularization_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic model at C = 1 beside the more strongly regularized one at C = 0.1."""
    return studies.RegularizationComparison(
        splits.with_split(_read_labelled_customers(spark, data_dir))
    ).run()


@_empty_if_untrainable(logistic.COEFFICIENT_SCHEMA)
def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coefficients of the final logistic model, trained to convergence on all labelled rows."""
    model = logistic.fit_final_model(_read_labelled_customers(spark, data_dir))
    return schemas.create_small_df(spark, model.records(), logistic.COEFFICIENT_SCHEMA)


@_empty_if_untrainable(studies.FeatureSetComparison.schema)
def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy per feature set, which shows how much rests on the order count."""
    return studies.FeatureSetComparison(_build_folds(spark, data_dir)).run()


def revenue_rule_report(
    spark: SparkSession, data_dir: str, threshold: float = BASELINE_REVENUE
) -> DataFrame:
    """The classification report of a plain revenue threshold: the baseline that a model must beat."""
    predictions = _read_labelled_customers(spark, data_dir).selectExpr(
        "*", f"CAST(total_revenue > {threshold} AS INT) AS prediction"
    )
    report = evaluation.classification_report(predictions)
    return report.selectExpr(
        "*", f"accuracy >= {evaluation.MIN_VALIDATION_ACCURACY}D AS passes_gate"
    )


@_empty_if_untrainable(training.FOREST_SEARCH_SCHEMA)
def forest_search_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validated accuracy of all 216 forest candidates, and the held-out accuracy of the best."""
    reports = training.search_forest(_read_labelled_customers(spark, data_dir))
    return training.write_reports(Warehouse.scratch(spark), "forest", reports).search


@_empty_if_untrainable(evaluation.CLASSIFICATION_REPORT)
def forest_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support on the test rows, if the best forest of the search passes validation."""
    return training.search_forest(_read_labelled_customers(spark, data_dir)).test_report


@_empty_if_untrainable(training.FOREST_IMPORTANCE_SCHEMA)
def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's share of the impurity that the best forest removes, with that forest's parameters."""
    return training.search_forest(_read_labelled_customers(spark, data_dir)).importance


@_empty_if_untrainable(PREDICTIONS_SCHEMA)
def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction for every labelled customer by one seeded forest of the training split."""
    return training.predict_with_forest(_read_labelled_customers(spark, data_dir))


@_empty_if_untrainable(training.MODEL_COMPARISON_SCHEMA)
def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accuracy of the logistic model and of the forest on the same five folds."""
    return training.compare_models(_read_labelled_customers(spark, data_dir))


@_empty_if_untrainable(NEXT_PERIOD_PREDICTIONS_SCHEMA)
def next_period_repeat_model(
    spark: SparkSession,
    data_dir: str,
    observed: DateRange = REPORT_YEAR,
    outcome: DateRange = NEXT_HALF_YEAR,
) -> DataFrame:
    """Who orders again in the ``outcome`` period, predicted from the orders of the ``observed`` one."""
    labelled = build_next_period_features(
        *read_orders_and_customers(spark, data_dir), observed, outcome
    )
    return training.predict_with_logistic(materialize(labelled))


@_empty_if_untrainable(training.SPLIT_ACCURACY_SCHEMA)
def stored_features_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``logistic_train_evaluate``, on the feature table prepared from the stored orders and customers.

    That table's label follows from its order count, so expect an accuracy close to 1.
    """
    warehouse = Warehouse.scratch(spark)
    write_features(
        warehouse.customer_features, *read_orders_and_customers(spark, data_dir)
    )
    reports = training.evaluate_logistic(warehouse.customer_features.read())
    return training.write_reports(warehouse, "logistic", reports).accuracy


def score_stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored customer's repeat score, by a model trained on the labelled rows, saved and loaded again."""
    warehouse = Warehouse.scratch(spark)
    orders, customers = read_orders_and_customers(spark, data_dir)
    training.train_and_deploy_model(
        warehouse, _read_labelled_customers(spark, data_dir)
    )
    with persisted(aggregate_customer_amounts(orders)) as pairs:
        return training.score_customers(
            warehouse, build_features(pairs, customers, exact_fences(pairs))
        )


def exports_to_repeat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeat prediction per customer, all the way from the raw CSV exports."""
    return run_prediction_pipeline(
        Warehouse.scratch(spark),
        *restore_all_export_csvs(spark, data_dir),
        run_id="first",
    )


def _read_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_customers")


def _build_folds(spark: SparkSession, data_dir: str) -> splits.Folds:
    return splits.build_stratified_folds(_read_labelled_customers(spark, data_dir))
