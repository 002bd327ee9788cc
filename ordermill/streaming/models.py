"""Streaming jobs for the repeat-customer model: scoring as orders arrive and retraining as labels arrive."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill import schemas
from ordermill.errors import UntrainableError
from ordermill.functions.measures import sum_revenue
from ordermill.ml import logistic, studies
from ordermill.ml.evaluation import HoldoutResult
from ordermill.ml.splits import TRAIN_CONDITION, with_split
from ordermill.plans.training import save_model
from ordermill.session import persisted
from ordermill.streaming.runner import StreamRunner

log = logging.getLogger(__name__)

RETRAINING_HISTORY_SCHEMA = {
    "batch": "STRING",
    "labelled_rows": "BIGINT",
    "validation_accuracy": "DOUBLE",
    "test_accuracy": "DOUBLE",
    "promoted": "BOOLEAN",
} | studies.WEIGHT_SCHEMA


class LiveRepeatScores:
    """Maintains customer totals and repeat scores. Amounts are deduplicated as in the features; outliers are kept."""

    def __init__(self, runner: StreamRunner, model: logistic.LogisticModel | None):
        self.runner, self.model = runner, model
        self.table = runner.warehouse.table(
            "live_repeat_scores", schemas.REPEAT_SCORES_SCHEMA, key="customer_id"
        )

    def start(self, accepted_orders: DataFrame) -> StreamingQuery:
        """Start the query on an append-only order stream (e.g. the accepted orders table).

        Deduplication state is keyed by customer *and* amount, which spreads a hot customer's state across partitions.
        """
        totals = (
            accepted_orders.select("customer_id", "total_amount")
            .dropDuplicates()
            .groupBy("customer_id")
            .agg(F.expr("count(*) AS total_orders"), sum_revenue())
        )
        return self.runner.into(
            "live_repeat_scores", logistic.score(totals, self.model), self.table
        )


class ModelRetrainer:
    """Retrains on all labelled rows after each micro-batch and promotes the model if it passes validation.

    The latest row is used for a relabelled customer; each batch must contain at most one row per customer.
    Every attempt is recorded in ``history``. If an attempt fails, the previous model remains active.
    """

    def __init__(self, runner: StreamRunner):
        self.runner = runner
        self.labelled = runner.warehouse.table(
            "labelled_customers", schemas.LABELLED_CUSTOMERS_SCHEMA, key="customer_id"
        )
        self.history = runner.warehouse.append_table(
            "retraining_history", RETRAINING_HISTORY_SCHEMA
        )

    def start(self, labelled_df: DataFrame) -> StreamingQuery:
        return self.runner.each_batch("retraining", labelled_df, self._retrain)

    def _retrain(self, batch_df: DataFrame, label: str) -> None:
        self.labelled.upsert(batch_df, label=label)
        with persisted(self.labelled.read()) as labelled_df:
            attempt = {
                "batch": label,
                "labelled_rows": labelled_df.count(),
                "promoted": False,
            }
            try:
                attempt |= self._train(labelled_df, label)
            except UntrainableError as error:
                log.warning("no new model after %s: %s", label, error)
        self.history.append(
            schemas.create_small_df(
                labelled_df.sparkSession, [attempt], RETRAINING_HISTORY_SCHEMA
            ),
            label,
        )

    def _train(self, labelled_df: DataFrame, label: str) -> dict:
        split_df = with_split(labelled_df)
        model = logistic.fit_model(split_df, logistic.FitSpec(TRAIN_CONDITION))
        holdout = HoldoutResult(model.transform(split_df))
        if holdout.passed:
            save_model(self.runner.warehouse, model, label)
        return (
            {"promoted": holdout.passed}
            | holdout.held_out_accuracies()
            | studies.get_weight_columns(model)
        )
