"""Input readers and filter values shared by multiple queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.exports import CUSTOMER_EXPORT, ORDER_EXPORT, Export
from ordermill.operators.filters import DateRange, Filters
from ordermill.session import run_concurrently, create_scratch_folder
from ordermill.sources.csv_exports import write_export
from ordermill.sources.tables import read_table, read_tables

REPORT_YEAR = DateRange(date(2023, 1, 1), date(2023, 12, 31))
# Default report filters: customers with at least two orders of 500 or more in the report year.
REPORT_FILTERS = Filters(REPORT_YEAR, min_amount=500, min_orders=2)


def read_orders_and_customers(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the stored orders and customers tables, in that order."""
    return read_tables(spark, data_dir, "stored_orders", "stored_customers")


def read_archived_exports(
    spark: SparkSession, data_dir: str
) -> dict[Export, DataFrame]:
    """Read the archived customer and order export lines, keyed by export."""
    exports = (CUSTOMER_EXPORT, ORDER_EXPORT)
    return dict(
        zip(exports, read_tables(spark, data_dir, *(export.name for export in exports)))
    )


def restore_export_csv(spark: SparkSession, data_dir: str, export: Export) -> str:
    """Restore an archived export as CSV files in the shared folder, and return their path."""
    return write_export(
        read_table(spark, data_dir, export.name),
        (create_scratch_folder(spark, export.name) / "csv").path,
    )


def restore_all_export_csvs(spark: SparkSession, data_dir: str) -> list[str]:
    """Restore the customer and order exports concurrently, and return their paths in that order."""
    return run_concurrently(
        spark,
        lambda: restore_export_csv(spark, data_dir, CUSTOMER_EXPORT),
        lambda: restore_export_csv(spark, data_dir, ORDER_EXPORT),
    )
