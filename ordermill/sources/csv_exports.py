"""Read and write CSV exports: a single file with a header, or a folder of files sharing a header and line separator."""

from math import ceil

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ordermill.errors import StorageError, reporting_failure
from ordermill.exports import Export
from ordermill.functions import csv_text
from ordermill.schemas import to_ddl, require_columns
from ordermill.sources.csv_records import read_lines, read_records
from ordermill.sources.folders import Arrivals

# RFC 4180: quotes are escaped by doubling; backslashes and whitespace have no special meaning.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = _DIALECT | {
    "multiLine": True,
    # Validate each file's header so that a file with a different column order is not read by position.
    "enforceSchema": False,
    # Defaults to NUL, which would strip NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}
LINE_SEPARATORS = {"lf": "\n", "crlf": "\r\n"}
MIN_FILE_LINES, MAX_FILE_LINES = 10_000, 1_000_000


def read_export(spark: SparkSession, path: str, export: Export) -> DataFrame:
    """Read ``line_no`` and the export's fields, selected by name. Fields are strings; empty fields become null.

    If there is no ``line_no`` column, records are numbered from 1 by file path and position. Large files are read in
    parallel. Files that have ``line_no`` and each fit in one task use Spark's CSV reader directly to avoid a shuffle.
    """
    with reporting_failure(f"reading {path}"):
        lines = spark.read.options(
            **READ_OPTIONS, **_detect_line_separator(spark, path)
        ).csv(path)
        require_columns(lines, export.headers, path)
        if "line_no" not in lines.columns or _has_large_file(spark, path):
            lines = _read_in_splits(
                spark, path, lines.columns, ["line_no", *export.headers]
            )
    return lines.selectExpr("CAST(line_no AS BIGINT) AS line_no", *export.headers)


def _detect_line_separator(spark: SparkSession, path: str, **options) -> dict[str, str]:
    """Infer the ``lineSep`` option from the header. Without it, Spark rewrites line breaks inside quoted fields."""
    header = read_lines(spark, path, **options).first()
    return (
        {"lineSep": "\r\n" if header.value.endswith("\r") else "\n"} if header else {}
    )


def _has_large_file(spark: SparkSession, path: str) -> bool:
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .where(f"length > {max_partition_bytes}")
        .isEmpty()
    )


def _read_in_splits(
    spark: SparkSession, path: str, header: list[str], columns: list[str]
) -> DataFrame:
    records = read_records(spark, path).selectExpr(
        "*", f"{csv_text.fields('record')} AS fields"
    )
    headers = records.where("is_header").selectExpr(
        f"transform(fields, field -> {csv_text.unquoted('field')})"
    )
    if headers.distinct().count() > 1:
        raise StorageError(f"the files in {path} have different headers")
    fields = {
        name: f"get(fields, {header.index(name)})" for name in columns if name in header
    }
    exprs = {"line_no": "record_no"} | {
        name: f"nullif({csv_text.unquoted(expr)}, '')" for name, expr in fields.items()
    }
    return records.where("NOT is_header").selectExpr(
        *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def stream_export(
    spark: SparkSession,
    input_dir: str,
    export: Export,
    stream_options: Arrivals = Arrivals(),
    line_ending: str | None = None,
) -> DataFrame:
    """Stream the CSV files that arrive under ``input_dir``. Files must have the export's declared columns.

    The line separator is inferred from the files present at startup. If the directory starts empty and will receive
    Windows files, set ``line_ending`` to a key of ``LINE_SEPARATORS``; otherwise Spark converts quoted CRLFs to LF.
    """
    separator = (
        {"lineSep": LINE_SEPARATORS[line_ending]}
        if line_ending
        else _detect_line_separator(spark, input_dir, recursiveFileLookup=True)
    )
    reader = spark.readStream.schema(to_ddl(export.line_schema))
    return reader.options(
        recursiveFileLookup=True, **stream_options.options, **READ_OPTIONS, **separator
    ).csv(input_dir)


def write_export(lines: DataFrame, path: str) -> str:
    """Write archived export lines, unchanged, as CSV files into a new folder, and return its path."""
    csv_writer(lines, lines.count()).save(path)
    return path


def csv_writer(lines: DataFrame, lines_per_read: int) -> DataFrameWriter:
    """Return a CSV export writer. Streaming reads cannot split these files, so they are sized to use every core."""
    lines_per_core = ceil(
        lines_per_read / lines.sparkSession.sparkContext.defaultParallelism
    )
    lines_per_file = min(max(lines_per_core, MIN_FILE_LINES), MAX_FILE_LINES)
    return lines.write.format("csv").options(
        quoteAll=True, maxRecordsPerFile=lines_per_file, **_DIALECT
    )
