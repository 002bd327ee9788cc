"""Command-line interface with one subcommand per job, taking paths and filter values as arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.errors import JobError, StorageError
from ordermill.exports import CUSTOMER_EXPORT, ORDER_EXPORT
from ordermill.ml.forest import MAX_TRAINING_ROWS
from ordermill.ml.splits import FEATURES
from ordermill.operators import audits
from ordermill.operators.filters import DateRange, Filters
from ordermill.operators.outliers import (
    estimated_fences,
    exact_fences,
    aggregate_customer_amounts,
)
from ordermill.plans import databases, end_to_end, importing, incremental, training
from ordermill.plans.dashboard import refresh_dashboard
from ordermill.plans.features import prepare_features
from ordermill.queries import dashboard, features, loading, models, quality, streams
from ordermill.schemas import union_by_name
from ordermill.session import build_session
from ordermill.sources.csv_exports import LINE_SEPARATORS, read_export, stream_export
from ordermill.sources.database import Database
from ordermill.sources.folders import Arrivals
from ordermill.sources.warehouse import Table, Warehouse
from ordermill.streaming import intake
from ordermill.streaming.customers import OutlierAlerts, RepeatCustomerEvents
from ordermill.streaming.dashboard import (
    FinalizedWeeklyTotals,
    LiveSummary,
    LiveTopCustomers,
    LiveWeeklyRevenue,
)
from ordermill.streaming.models import LiveRepeatScores
from ordermill.streaming.runner import StreamRunner, await_all

log = logging.getLogger("ordermill")

# Factories for the streaming jobs that consume accepted orders. Each takes a runner and its warehouse.
STREAMING_JOBS = {
    "weekly-revenue": lambda runner, warehouse: LiveWeeklyRevenue(
        runner, _read_table(warehouse.customers)
    ),
    "closed-weeks": lambda runner, warehouse: FinalizedWeeklyTotals(runner),
    "summary": lambda runner, warehouse: LiveSummary(
        runner, _read_table(warehouse.customers)
    ),
    "top-customers": lambda runner, warehouse: LiveTopCustomers(
        runner, _read_table(warehouse.customers)
    ),
    "repeat-customers": lambda runner, warehouse: RepeatCustomerEvents(runner),
    "outliers": lambda runner, warehouse: OutlierAlerts(
        runner, exact_fences(aggregate_customer_amounts(_read_table(warehouse.orders)))
    ),
    "scores": lambda runner, warehouse: LiveRepeatScores(
        runner, training.load_model(warehouse)
    ),
}


def import_exports(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Clean both CSV exports and overwrite the customers and orders tables."""
    _show_results(
        report=importing.run_import(
            warehouse, args.customers, args.orders, args.run_id, strict=args.strict
        )
    )


def merge_exports(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge CSV exports into the warehouse tables and refresh the feature table."""
    if args.customers:
        raw_df = read_export(warehouse.spark, args.customers, CUSTOMER_EXPORT)
        _show_results(
            customers=incremental.apply_customer_export(warehouse, raw_df)
            .groupBy("action")
            .count()
        )
    if args.orders:
        raw_df = read_export(warehouse.spark, args.orders, ORDER_EXPORT)
        _show_results(
            orders=incremental.apply_order_export(warehouse, raw_df)
            .groupBy("action")
            .count()
        )


def backfill_orders(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Overwrite a date range of the orders table from a CSV export and refresh the feature table."""
    date_range = DateRange(args.start, args.end)
    raw_df = read_export(warehouse.spark, args.orders, ORDER_EXPORT)
    _show_results(
        orders=incremental.apply_backfill(warehouse, raw_df, date_range)
        .groupBy("reloaded")
        .count()
    )


def audit_tables(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Report nulls, missing or unknown customer IDs and non-positive amounts in the warehouse tables."""
    orders = _read_table(warehouse.orders)
    customers = _read_table(warehouse.customers)
    _show_results(
        nulls=union_by_name(
            [
                audits.null_profile(customers, "customers"),
                audits.null_profile(orders, "orders"),
            ]
        ),
        orders_without_customer=audits.find_null_keys(orders),
        unknown_customers=audits.find_orphan_keys(orders, "orders", customers),
        nonpositive_amounts=audits.find_nonpositive_amounts(orders),
    )


def show_dashboard(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Refresh the dashboard tables for the given filters."""
    filters = Filters(DateRange(args.start, args.end), args.min_amount, args.min_orders)
    _show_results(
        **refresh_dashboard(
            warehouse,
            _require_table(warehouse.orders),
            _read_table(warehouse.customers),
            filters,
        )._asdict()
    )


def build_feature_table(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild the per-customer feature table."""
    compute_fences = estimated_fences if args.estimate else exact_fences
    prepare_features(
        warehouse,
        _read_table(warehouse.orders),
        _read_table(warehouse.customers),
        compute_fences,
    )


def evaluate_model(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Train and evaluate the logistic model, or grid-search the random forest, and save the reports."""
    search_forest = partial(
        training.search_forest, max_training_rows=args.max_training_rows
    )
    evaluate = search_forest if args.model == "forest" else training.evaluate_logistic
    reports = evaluate(
        _read_labelled_data(warehouse, args), features=tuple(args.features)
    )
    _show_results(**training.write_reports(warehouse, args.model, reports)._asdict())


def score_customers(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Train the logistic model on all labelled rows, deploy it and score the feature table."""
    training.train_and_deploy_model(warehouse, _read_labelled_data(warehouse, args))
    _show_results(
        scores=training.score_customers(
            warehouse, _read_table(warehouse.customer_features)
        )
    )


def run_all_stages(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build weekly summaries and repeat-purchase predictions from the CSV exports. Reuse a run ID to resume."""
    _show_results(
        weeks=end_to_end.run_dashboard_pipeline(
            warehouse, args.customers, args.orders, args.run_id
        ),
        predictions=end_to_end.run_prediction_pipeline(
            warehouse, args.customers, args.orders, args.run_id
        ),
    )


def sync_database(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Push both tables, or the features, to the database that spark.ordermill.jdbc.url names, or pull them from it."""
    database = Database.of_session(warehouse.spark)
    match args.direction, args.features:
        case "push", True:
            databases.push_features(database, _read_table(warehouse.customer_features))
        case "pull", True:
            warehouse.customer_features.replace(
                databases.pull_features(warehouse.spark, database)
            )
        case "push", False:
            databases.push_tables(
                database,
                _read_table(warehouse.orders),
                _read_table(warehouse.customers),
            )
        case "pull", False:
            orders, customers = databases.pull_tables(warehouse.spark, database)
            warehouse.customers.replace(customers.distinct())
            warehouse.orders.replace(orders)


def run_streams(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stream order records from the inbox directory into the orders table and update the selected live tables."""
    runner = StreamRunner(warehouse, args.interval, args.state_partitions)
    downstream_jobs = [STREAMING_JOBS[name](runner, warehouse) for name in args.follow]
    stream_options = Arrivals(args.max_batch_bytes, args.max_age_days)
    raw_df = stream_export(
        warehouse.spark, args.inbox, ORDER_EXPORT, stream_options, args.line_end
    )
    ingest_query = intake.start_order_intake(runner, raw_df)
    if not args.interval:
        await_all(ingest_query)
    accepted_orders = intake.accepted_order_table(warehouse).read_stream()
    await_all(ingest_query, *(job.start(accepted_orders) for job in downstream_jobs))


def import_uploads(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Ingest files uploaded since the last run, named <file id>.csv, into the orders table."""
    job = intake.FileImport(StreamRunner(warehouse, args.interval))
    await_all(job.start(args.inbox, Arrivals(args.max_batch_bytes, args.max_age_days)))


def compact_tables(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rewrite the orders and customers tables to compact the small files left by streams and merges."""
    for table in (warehouse.orders, warehouse.customers):
        table.replace(_read_table(table))


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (loading, quality, dashboard, features, models, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordermill", description="Customer and order analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job(
        name: str, handler: Callable[[Warehouse, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        cmd.add_argument("warehouse", help="folder of the stored tables")
        cmd.set_defaults(run=handler)
        return cmd

    import_cmd = add_job("import", import_exports)
    merge_cmd = add_job("merge", merge_exports)
    run_cmd = add_job("run", run_all_stages)
    for cmd in (import_cmd, merge_cmd, run_cmd):
        cmd.add_argument(
            "--customers",
            required=cmd is not merge_cmd,
            help="customer CSV file or folder",
        )
        cmd.add_argument(
            "--orders", required=cmd is not merge_cmd, help="order CSV file or folder"
        )
    for cmd in (import_cmd, run_cmd):
        cmd.add_argument(
            "--run-id",
            required=cmd is run_cmd,
            help="finished stages of this id are skipped",
        )
    import_cmd.add_argument(
        "--strict",
        action="store_true",
        help="refuse the load if any field is unreadable",
    )

    backfill_cmd = add_job("backfill", backfill_orders)
    dashboard_cmd = add_job("dashboard", show_dashboard)
    for cmd in (backfill_cmd, dashboard_cmd):
        cmd.add_argument(
            "--start",
            type=date.fromisoformat,
            required=cmd is backfill_cmd,
            help="first order date",
        )
        cmd.add_argument(
            "--end",
            type=date.fromisoformat,
            required=cmd is backfill_cmd,
            help="last order date",
        )
    backfill_cmd.add_argument(
        "--orders", required=True, help="order CSV file or folder"
    )
    dashboard_cmd.add_argument(
        "--min-amount", type=Decimal, default=0, help="least amount of a single order"
    )
    dashboard_cmd.add_argument(
        "--min-orders", type=int, default=1, help="least number of orders of a customer"
    )

    add_job("audit", audit_tables)
    add_job("features", build_feature_table).add_argument(
        "--estimate", action="store_true", help="estimate the quartiles"
    )
    add_job("compact", compact_tables)
    database_cmd = add_job("database", sync_database)
    database_cmd.add_argument("direction", choices=("push", "pull"))
    database_cmd.add_argument(
        "--features", action="store_true", help="move the feature table instead"
    )

    evaluate_cmd = add_job("evaluate", evaluate_model)
    score_cmd = add_job("score", score_customers)
    for cmd in (evaluate_cmd, score_cmd):
        cmd.add_argument(
            "--labelled",
            help="Parquet table to train on, in place of the feature table",
        )
    evaluate_cmd.add_argument(
        "--model", choices=("logistic", "forest"), default="logistic"
    )
    evaluate_cmd.add_argument(
        "--features", nargs="+", choices=FEATURES, default=FEATURES
    )
    evaluate_cmd.add_argument(
        "--max-training-rows",
        type=int,
        default=MAX_TRAINING_ROWS,
        help="rows that trees grow on",
    )

    stream_cmd = add_job("stream", run_streams)
    uploads_cmd = add_job("uploads", import_uploads)
    for cmd in (stream_cmd, uploads_cmd):
        cmd.add_argument(
            "--inbox", required=True, help="folder in which the files arrive"
        )
        cmd.add_argument(
            "--interval",
            help="keep running and look for files this often, such as '1 minute'",
        )
        cmd.add_argument(
            "--max-batch-bytes",
            type=int,
            help="cut a backlog into batches, oldest files first",
        )
        cmd.add_argument(
            "--max-age-days",
            type=int,
            default=Arrivals.max_age_days,
            help="forget older files",
        )
    stream_cmd.add_argument(
        "--line-end",
        choices=LINE_SEPARATORS,
        help="how records end, if the inbox starts empty",
    )
    stream_cmd.add_argument(
        "--state-partitions", type=int, help="partitions of the live tables' state"
    )
    stream_cmd.add_argument(
        "--follow",
        nargs="+",
        choices=STREAMING_JOBS,
        default=[],
        help="live tables to keep current",
    )

    query_cmd = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of Parquet tables."
    )
    query_cmd.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_cmd.add_argument("data_dir")
    query_cmd.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Errors that the user can fix are logged and result in exit status 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        if args.command != "query":
            args.run(Warehouse(spark, args.warehouse), args)
        elif args.output:
            discover_queries()[args.name](spark, args.data_dir).write.parquet(
                args.output
            )
        else:
            _show_results(
                **{args.name: discover_queries()[args.name](spark, args.data_dir)}
            )
    except JobError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0


def _require_table(table: Table) -> Table:
    if not table.exists():
        raise StorageError(f"there is no table {table.folder.path} yet")
    return table


def _read_table(table: Table) -> DataFrame:
    return _require_table(table).read()


def _read_labelled_data(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return (
        warehouse.spark.read.parquet(args.labelled)
        if args.labelled
        else _read_table(warehouse.customer_features)
    )


def _show_results(**results: DataFrame) -> None:
    for name, df in results.items():
        print(name.replace("_", " ").capitalize())
        df.show(truncate=40)
