"""Queries that audit the raw exports and the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import audits
from ordermill.queries.inputs import read_archived_exports
from ordermill.schemas import union_by_name
from ordermill.sources.tables import read_table, read_tables

STORED_TABLES = ("stored_customers", "stored_orders", "labelled_customers")


def post_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored table, orders with a null customer id and orders with a non-positive amount."""
    return audits.run_load_checks(*read_tables(spark, data_dir, *STORED_TABLES))


def export_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and malformed values in each loaded column of both exports."""
    return union_by_name(
        audits.profile_fields(lines, export)
        for export, lines in read_archived_exports(spark, data_dir).items()
    )


def stored_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stored table's rows, columns, nulls per column and rows containing any null."""
    return union_by_name(
        map(
            audits.null_profile,
            read_tables(spark, data_dir, *STORED_TABLES),
            STORED_TABLES,
        )
    )


def missing_customer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported orders with no customer id, which the import would drop."""
    return audits.find_orders_without_customer(
        read_table(spark, data_dir, "order_export")
    )


def nonpositive_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored orders whose amount is zero or negative."""
    return audits.find_nonpositive_amounts(read_table(spark, data_dir, "stored_orders"))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the exports, with their line count, line range and distinct version count."""
    return union_by_name(
        audits.find_duplicate_keys(lines, export)
        for export, lines in read_archived_exports(spark, data_dir).items()
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer ids in the orders and training tables that are missing from the customers table."""
    customers, *child_dfs = read_tables(spark, data_dir, *STORED_TABLES)
    return union_by_name(
        audits.find_orphan_keys(df, name, customers)
        for df, name in zip(child_dfs, STORED_TABLES[1:])
    )


def repeated_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order files that exactly duplicate an earlier upload, with the original file's id."""
    return audits.find_duplicate_uploads(read_table(spark, data_dir, "order_files"))
