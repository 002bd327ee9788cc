"""Tests for streaming jobs across micro-batch boundaries and restarts. The input lines are synthetic."""

import os
from itertools import count

import pytest

from ordermill.exports import ORDER_EXPORT, Export
from ordermill.ml.logistic import LogisticModel
from ordermill.operators.filters import Filters
from ordermill.plans.training import load_model
from ordermill.schemas import CUSTOMERS_SCHEMA, LABELLED_CUSTOMERS_SCHEMA, ORDERS_SCHEMA
from ordermill.sources.csv_exports import stream_export
from ordermill.streaming.models import ModelRetrainer
from ordermill.streaming.runner import StreamRunner, await_all
from tests.datasets import labelled_rows
from tests.helpers import make_df, make_order, to_sorted_rows


class Inbox:
    """A streaming source folder for test CSV files. Order lines have the format 'id,amount,created_at,customer'."""

    def __init__(self, spark, folder, export: Export):
        self.folder = folder
        self.header = ",".join(export.line_schema)
        self.line_numbers = count(1)
        folder.mkdir()
        self.lines = stream_export(spark, str(folder), export)

    def deliver(self, *lines: str) -> None:
        """Write the lines to a new CSV file in reverse, so their order can only be recovered from line_no."""
        records = [f"{next(self.line_numbers)},{line},\n" for line in lines]
        first_line_no = records[0].split(",")[0]
        (self.folder / "_next").write_text(
            f"{self.header}\n{''.join(reversed(records))}"
        )
        (self.folder / "_next").rename(self.folder / f"{first_line_no}.csv")


@pytest.fixture
def runner(warehouse, session_settings):
    session_settings({"spark.sql.shuffle.partitions": "2"})
    return StreamRunner(warehouse)


@pytest.fixture
def orders(spark, tmp_path):
    return Inbox(spark, tmp_path / "orders", ORDER_EXPORT)


@pytest.fixture
def customers(spark):
    return make_df(
        spark,
        CUSTOMERS_SCHEMA,
        *((customer_id, "name") for customer_id in range(1, 20)),
    )


def drop_last_checkpoint_commit(tmp_path, stream_name: str) -> None:
    """Simulate a crash after the stream's last write but before its checkpoint commit."""
    commits_dir = tmp_path / "warehouse" / "_checkpoints" / stream_name / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink()


def count_io_rows(spark) -> int:
    """Return the number of rows read from or written to storage by all completed stages of the application."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    registry = (
        context.env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .metricRegistry()
    )
    return sum(
        registry.counter(name).getCount() for name in ("recordsRead", "recordsWritten")
    )


def test_model_is_promoted_only_if_it_passes_validation(spark, runner):
    source_table = runner.warehouse.append_table("arrivals", LABELLED_CUSTOMERS_SCHEMA)
    job = ModelRetrainer(runner)

    def retrain(rows: list[tuple]) -> LogisticModel | None:
        source_table.append(make_df(spark, LABELLED_CUSTOMERS_SCHEMA, *rows))
        await_all(job.start(source_table.read_stream()))
        return load_model(runner.warehouse)

    rows = labelled_rows(400)
    assert retrain(rows[:99]) is None
    promoted_model = retrain(rows[99:])
    assert promoted_model is not None
    assert retrain([(*row[:3], i % 2) for i, row in enumerate(rows)]) == promoted_model
    history = to_sorted_rows(
        job.history.read().select("batch", "labelled_rows", "promoted")
    )
    assert [attempt[1:] for attempt in history] == [
        (99, False),
        (400, True),
        (400, False),
    ]
