"""End-to-end pipelines from raw CSV exports to output tables.

Each stage tags its output with the run id and reads the tables written by the previous stage. Restarting an
interrupted run with the same id resumes it after the last completed stage.
"""

import logging

from pyspark.sql import DataFrame

from ordermill import schemas
from ordermill.errors import UntrainableError
from ordermill.ml import logistic
from ordermill.ml.splits import TRAIN_CONDITION, require_enough_rows, with_split
from ordermill.operators.metrics import weekly_summaries
from ordermill.plans import training
from ordermill.plans.features import feature_report, prepare_features
from ordermill.plans.importing import run_import
from ordermill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

WEEKLY_SUMMARIES_SCHEMA = {"week_end": "DATE"} | schemas.SUMMARY_SCHEMA
REPEAT_PREDICTIONS_SCHEMA = schemas.LABELLED_CUSTOMERS_SCHEMA | {
    "split": "STRING",
    "prediction": "INT",
}


def run_dashboard_pipeline(
    warehouse: Warehouse, customers_csv: str, orders_csv: str, run_id: str
) -> DataFrame:
    """Import the CSV exports, then overwrite ``weekly_summaries`` with weekly revenue, customer and order totals."""
    run_import(warehouse, customers_csv, orders_csv, run_id)
    summaries = weekly_summaries(warehouse.orders.read(), warehouse.customers.read())
    return warehouse.table("weekly_summaries", WEEKLY_SUMMARIES_SCHEMA).replace(
        summaries, run_id
    )


def run_prediction_pipeline(
    warehouse: Warehouse, customers_csv: str, orders_csv: str, run_id: str
) -> DataFrame:
    """Import the CSV exports, prepare features, train a model, and overwrite ``repeat_predictions``.

    If the training data is insufficient, every customer is still written, with a null prediction.
    """
    predictions = warehouse.table("repeat_predictions", REPEAT_PREDICTIONS_SCHEMA)
    if predictions.has(run_id):
        return predictions.read()
    run_import(warehouse, customers_csv, orders_csv, run_id)
    if not feature_report(warehouse).has(run_id):
        prepare_features(
            warehouse,
            warehouse.orders.read(),
            warehouse.customers.read(),
            run_id=run_id,
        )

    features = with_split(warehouse.customer_features.read(), min_rows=0)
    try:
        require_enough_rows(features.count())
        model = logistic.fit_model(features, logistic.FitSpec(TRAIN_CONDITION))
        training.save_model(warehouse, model, run_id)
    except UntrainableError as error:
        log.warning("no predictions: %s", error)
        model = None
    return predictions.replace(logistic.score(features, model), run_id)
