"""Import job: clean the CSV exports, overwrite the customers and orders tables and reconcile the row counts."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.errors import InvalidFieldsError, reporting_failure
from ordermill.exports import CUSTOMER_EXPORT, ORDER_EXPORT, Export
from ordermill.operators import audits, cleaning, order_files
from ordermill.schemas import create_small_df, union_by_name
from ordermill.session import run_concurrently, persisted
from ordermill.sources.csv_exports import read_export
from ordermill.sources.folders import Folder
from ordermill.sources.warehouse import OrderTable, Table, Warehouse

log = logging.getLogger(__name__)

IMPORT_REPORT_SCHEMA = {
    "table_name": "STRING",
    "lines_read": "BIGINT",
    "unreadable_lines": "BIGINT",
    "amount_removed": "BIGINT",
    "customer_removed": "BIGINT",
    "duplicates_removed": "BIGINT",
    "rows_stored": "BIGINT",
}
FIELD_FAILURES_SCHEMA = {
    "table_name": "STRING",
    "line_no": "BIGINT",
    "column_name": "STRING",
    "field_text": "STRING",
}
IMPORT_VALIDATION_SCHEMA = {"accepted": "BOOLEAN", "failed_fields": "BIGINT"}


class FieldValidationResult(NamedTuple):
    """Whether validation passed, and the stored field failures (``FIELD_FAILURES_SCHEMA``)."""

    accepted: bool
    failures: DataFrame


def run_import(
    warehouse: Warehouse,
    customers_csv: str,
    orders_csv: str,
    run_id: str | None = None,
    *,
    strict: bool = False,
    keep_line_numbers: bool = False,
) -> DataFrame:
    """Import both CSV exports and return the stored import report (``IMPORT_REPORT_SCHEMA``).

    The import is skipped if a run with this ``run_id`` has already finished. With ``strict``, any unparseable
    field fails the import; by default, such lines are quarantined. With ``keep_line_numbers``, the tables' data
    files also include each row's line_no.
    """
    report_table = warehouse.table("import_report", IMPORT_REPORT_SCHEMA)
    if report_table.has(run_id):
        log.info("import %s has already finished", run_id)
        return report_table.read()
    paths = {CUSTOMER_EXPORT: customers_csv, ORDER_EXPORT: orders_csv}
    raw_dfs = run_concurrently(
        warehouse.spark,
        *(
            partial(read_export, warehouse.spark, paths[export], export)
            for export in paths
        ),
    )
    lines_by_export = {
        export.with_line_numbers() if keep_line_numbers else export: df
        for export, df in zip(paths, raw_dfs)
    }
    if strict and not validate_fields(warehouse, lines_by_export).accepted:
        raise InvalidFieldsError(
            "the exports hold unreadable fields; the table import_failures lists them"
        )
    return report_table.replace(load_exports(warehouse, lines_by_export), run_id)


def load_exports(
    warehouse: Warehouse, lines_by_export: Mapping[Export, DataFrame]
) -> DataFrame:
    """Overwrite each export's table with its cleaned rows, and return one ``IMPORT_REPORT_SCHEMA`` row per table.

    All exports are cleaned and staged before any table is published, so a bad export leaves every table
    unchanged. Invalid lines are written to ``<export>_quarantine``.
    """
    with reporting_failure("cleaning the exports"):
        staged_exports = run_concurrently(
            warehouse.spark,
            *(
                partial(_stage_export, warehouse, *item)
                for item in lines_by_export.items()
            ),
        )
    for folders_by_table, _ in staged_exports:
        for table, folder in folders_by_table.items():
            table.publish(folder)
    return create_small_df(
        warehouse.spark, [report for _, report in staged_exports], IMPORT_REPORT_SCHEMA
    )


def validate_fields(
    warehouse: Warehouse, lines_by_export: Mapping[Export, DataFrame]
) -> FieldValidationResult:
    """Validate field types for a strict import, and write the invalid fields and the overall result."""
    invalid_fields_df = union_by_name(
        audits.find_invalid_fields(df, export) for export, df in lines_by_export.items()
    )
    failures_df = warehouse.table("import_failures", FIELD_FAILURES_SCHEMA).replace(
        invalid_fields_df
    )
    failure_count = failures_df.count()
    result = {"accepted": failure_count == 0, "failed_fields": failure_count}
    warehouse.table("import_verdict", IMPORT_VALIDATION_SCHEMA).replace(
        create_small_df(warehouse.spark, [result], IMPORT_VALIDATION_SCHEMA)
    )
    if failure_count:
        log.warning("load refused: %d fields are unreadable", failure_count)
    return FieldValidationResult(result["accepted"], failures_df)


def quarantine_dropped_lines(
    warehouse: Warehouse, lines_by_export: Mapping[Export, DataFrame]
) -> DataFrame:
    """Write every line that the import drops, including duplicates, to ``<export>_rejected`` with all its fields.

    Returns the table_name, line_no, reason and kept_line_no of the stored lines.
    """

    def write_rejected_lines(export: Export) -> DataFrame:
        checked_df = cleaning.with_rejection_reason(
            cleaning.parse_lines(lines_by_export[export], export), export
        )
        rejected_df = cleaning.select_rejected_lines(checked_df, export)
        stored_df = warehouse.table(
            f"{export.name}_rejected", dict(rejected_df.dtypes)
        ).replace(rejected_df)
        return stored_df.selectExpr(
            f"'{export.name}' AS table_name", "line_no", "reason", "kept_line_no"
        )

    return union_by_name(
        run_concurrently(
            warehouse.spark,
            *(partial(write_rejected_lines, export) for export in lines_by_export),
        )
    )


def scan_order_files(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    """Parse uploaded files into typed, uncleaned records. Files missing required columns go to ``skipped_files``."""
    rejected_df = order_files.check_headers(files_df).where("NOT accepted")
    skipped_table = warehouse.table("skipped_files", order_files.HEADER_CHECK)
    if skipped_count := skipped_table.replace(rejected_df).count():
        log.warning(
            "%d files lack required columns and are skipped; see %s",
            skipped_count,
            skipped_table.folder.path,
        )
    return order_files.parse_records(files_df).select(
        *order_files.RECORD_POSITION, *ORDER_EXPORT.columns, "readable"
    )


def build_quarantine_schema(export: Export) -> dict[str, str]:
    """Return the quarantine columns that follow a line's position: the rejection reason and the raw loaded fields."""
    return {"reason": "STRING"} | dict.fromkeys(export.headers, "STRING")


def get_target_table(warehouse: Warehouse, export: Export) -> Table:
    """Return the table that an export is loaded into."""
    if export.key == warehouse.orders.key:
        return OrderTable(warehouse.orders.folder, export.table_schema)
    return warehouse.table(export.table_name, export.table_schema, export.key)


def _stage_export(
    warehouse: Warehouse, export: Export, lines_df: DataFrame
) -> tuple[dict[Table, Folder], dict]:
    """Stage an export's target and quarantine tables. Parse once, caching raw text only for possibly invalid lines."""
    target_table = get_target_table(warehouse, export)
    quarantine_table = warehouse.table(
        f"{export.name}_quarantine",
        {"line_no": "BIGINT"} | build_quarantine_schema(export),
    )
    flagged_df = cleaning.with_rejection_reason(
        cleaning.parse_lines(lines_df, export), export, amount_required=True
    )
    with persisted(
        flagged_df.withColumn("raw", F.expr("IF(reason IS NULL, NULL, raw)")).drop(
            "reason"
        )
    ) as parsed_df:
        checked_df = cleaning.with_rejection_reason(parsed_df, export)
        counts, *staged_folders = run_concurrently(
            warehouse.spark,
            lambda: _count_lines(checked_df, export),
            lambda: target_table.stage(
                cleaning.select_accepted_rows(checked_df, export)
            ),
            lambda: quarantine_table.stage(
                checked_df.where("reason IS NOT NULL").select(
                    "line_no", "reason", "raw.*"
                )
            ),
        )
    rows_stored = (
        warehouse.spark.read.schema(f"{export.key} BIGINT")
        .parquet(staged_folders[0].path)
        .count()
    )
    return dict(
        zip((target_table, quarantine_table), staged_folders)
    ), _build_report_row(export, counts, rows_stored)


def _build_report_row(export: Export, counts: dict, rows_stored: int) -> dict:
    """Log the counts of missing values and removed lines, and return the export's ``IMPORT_REPORT_SCHEMA`` row."""
    for header, missing_count in zip(export.headers, counts.pop("missing")):
        if missing_count:
            log.warning(
                "%s: %s is missing on %d lines", export.name, header, missing_count
            )
    duplicate_count = counts.pop("valid_lines") - rows_stored
    report = {
        "table_name": export.table_name,
        **counts,
        "duplicates_removed": duplicate_count,
        "rows_stored": rows_stored,
    }
    log.log(
        logging.INFO if rows_stored == counts["lines_read"] else logging.WARNING,
        "import report: %s",
        report,
    )
    return report


def _count_lines(checked_df: DataFrame, export: Export) -> dict:
    counts_df = checked_df.agg(
        F.expr("count(*) AS lines_read"),
        F.expr("count_if(reason = 'unreadable') AS unreadable_lines"),
        F.expr(
            "count_if(reason IN ('negative_amount', 'missing_amount')) AS amount_removed"
        ),
        F.expr("count_if(reason = 'missing_customer') AS customer_removed"),
        F.expr("count_if(reason IS NULL) AS valid_lines"),
        F.array(
            *(F.count_if(cleaning.is_field_missing(field)) for field in export.fields)
        ).alias("missing"),
    )
    return counts_df.first().asDict()
