"""Parquet tables with atomic, idempotent writes, so an interrupted job cannot corrupt or duplicate data.

Each write is staged in a hidden folder and becomes a numbered commit through a single rename, so readers never see
a partial write. A commit may carry a label, such as a run ID or micro-batch ID, that acts as an idempotency key: a
write whose label is already committed is skipped, which lets jobs resume. Nothing is ever deleted or overwritten.

Like Spark's streaming checkpoints, this requires a single writer per table and atomic folder renames.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.errors import StorageError, reporting_failure
from ordermill.operators.filters import DateRange
from ordermill.operators.merging import find_matching_rows, keep_latest, upsert_rows
from ordermill.schemas import Schema
from ordermill.session import default_settings, create_scratch_folder
from ordermill.sources.folders import Folder

MAX_CHANGE_COMMITS = 16
_COMMIT_NUMBER = (
    "CAST(left(substring_index(_metadata.file_path, '/', -2), 10) AS BIGINT)"
)
_MONTH_COLUMN = "order_month"
# By default, listing more than 32 folders launches a Spark job with one task per folder.
_LISTING_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "512"}


class _CommitLog:
    """A folder of commits, each named ``<prefix><number>.<kind>.<label>``."""

    prefix = ""

    def __init__(self, folder: Folder, schema: Schema):
        self.folder = folder
        self.schema = schema
        self.spark = folder.spark

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return any(self._names())

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        if label is None:
            return False
        if not re.fullmatch(r"[\w-]+", label):
            raise StorageError(
                f"a label holds only letters, digits, '_' and '-', not {label!r}"
            )
        return any(self._names(f".{label}"))

    def _names(self, suffix: str = "") -> Iterator[str]:
        return self.folder.names_descending(f"{self.prefix}[0-9]*{suffix}")

    def _live_commits(self) -> Iterator[tuple[str, Folder]]:
        """Yield each commit's kind and folder, newest first, up to and including the latest full snapshot."""
        for name in self._names():
            kind = name.split(".")[1]
            yield kind, self.folder / name
            if kind == "full":
                return

    def _write_hidden(self, writer: DataFrameWriter) -> Folder:
        staging_dir = self.folder / "_pending" / uuid.uuid4().hex
        with reporting_failure(f"writing table {self.folder.path}"):
            writer.parquet(staging_dir.path)
        return staging_dir

    def _commit(self, staging_dir: Folder, kind: str, label: str | None) -> Folder:
        version = (
            int(next(self._names(), "0").removeprefix(self.prefix).split(".")[0]) + 1
        )
        commit_dir = (
            self.folder
            / f"{self.prefix}{version:010d}.{kind}.{label or uuid.uuid4().hex}"
        )
        staging_dir.move_to(commit_dir)
        return commit_dir


class Table(_CommitLog):
    """A table that supports full overwrites and, given a unique ``key``, upserts."""

    def __init__(self, folder: Folder, schema: Schema, key: str | None = None):
        super().__init__(folder, schema)
        self.key = key

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty before the first write and unaffected by later writes."""
        commits = list(self._live_commits())
        full_paths, change_paths = (
            [folder.path for kind, folder in commits if kind == target_kind]
            for target_kind in ("full", "change")
        )
        base_df = (
            self._scan(full_paths)
            if full_paths
            else schemas.create_empty_df(self.spark, self.schema)
        )
        if not change_paths:
            return base_df
        changes_df = self._scan(change_paths)
        if len(change_paths) > 1:
            changes_df = keep_latest(changes_df, self.key, _COMMIT_NUMBER)
        return upsert_rows(base_df, changes_df, self.key)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the table read back from storage."""
        if not self.has(label):
            self.publish(self.stage(df), label)
        return self.read()

    def stage(self, df: DataFrame) -> Folder:
        """Write ``df`` to a staging folder that is invisible to readers until published."""
        return self._write_hidden(schemas.conform_to_schema(df, self.schema).write)

    def publish(self, staging_dir: Folder, label: str | None = None) -> None:
        """Commit staged data as the table's new full snapshot."""
        self._commit(staging_dir, "full", label)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert ``df`` by key, writing only its rows. The table is compacted every ``MAX_CHANGE_COMMITS`` upserts."""
        if not self.has(label):
            if (
                sum(kind == "change" for kind, _ in self._live_commits())
                >= MAX_CHANGE_COMMITS
            ):
                self.replace(self.read())
            self._commit(self.stage(df), "change", label)

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(self.schema)).parquet(*paths)


class OrderTable(Table):
    """Orders partitioned by month and sorted by ID within each file, so reads are pruned scans with no merge step.

    Upserts rewrite only the affected month partitions, and appends add new files.
    """

    # Spark can scan partitions across several folders only if those folders also use partition-style names.
    prefix = "commit="

    def __init__(self, folder: Folder, schema: Schema = schemas.ORDERS_SCHEMA):
        super().__init__(folder, schema, key="order_id")

    def read(self, date_range: DateRange | None = None) -> DataFrame:
        """Return a snapshot of the orders, optionally filtered to ``date_range``. Later writes do not affect it."""
        orders = self._with_months()
        return (
            orders.where(
                f"{_month_partition_filter(date_range)} AND {date_range.condition}"
            )
            if date_range
            else orders
        ).drop(_MONTH_COLUMN)

    def stage(self, df: DataFrame) -> Folder:
        # Adaptive query execution splits large months across several files and coalesces small ones into one task.
        by_month = _with_month(schemas.conform_to_schema(df, self.schema)).hint(
            "rebalance", F.col(_MONTH_COLUMN)
        )
        return self._write_hidden(
            by_month.sortWithinPartitions(_MONTH_COLUMN, self.key).write.partitionBy(
                _MONTH_COLUMN
            )
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append new orders. Their IDs must not already exist in the table."""
        if not self.has(label):
            self._commit(self.stage(df), "append", label)

    def upsert(
        self, df: DataFrame, label: str | None = None, clear: DateRange | None = None
    ) -> None:
        """Upsert the materialized ``df`` by order ID, first removing all existing orders in the ``clear`` range."""
        if self.has(label):
            return
        existing = self._with_months()
        affected = [_with_month(df), find_matching_rows(existing, df, self.key)]
        if clear:
            affected.append(existing.where(_month_partition_filter(clear)))
            existing = existing.where(f"({clear.condition}) IS NOT TRUE")
        months = [
            month
            for (month,) in schemas.union_by_name(affected)
            .select(_MONTH_COLUMN)
            .distinct()
            .collect()
        ]
        staging_dir = self.stage(
            upsert_rows(existing.where(F.col(_MONTH_COLUMN).isin(months)), df, self.key)
        )
        # Create the partition folder even if the month is now empty, so that it supersedes earlier versions.
        for month in months:
            (staging_dir / f"{_MONTH_COLUMN}={month}").create()
        self._commit(staging_dir, "months", label)

    def _with_months(self) -> DataFrame:
        paths, superseded = [], set()
        for kind, commit_dir in self._live_commits():
            partitions = (
                set(commit_dir.names_descending(f"{_MONTH_COLUMN}=*")) - superseded
            )
            paths += [(commit_dir / partition).path for partition in sorted(partitions)]
            if kind == "months":
                superseded |= partitions
        read_schema = {**self.schema, _MONTH_COLUMN: "INT"}
        if not paths:
            return schemas.create_empty_df(self.spark, read_schema)
        with default_settings(self.spark, _LISTING_SETTINGS):
            reader = self.spark.read.schema(schemas.to_ddl(read_schema)).option(
                "basePath", self.folder.path
            )
            return reader.parquet(*paths).select(*read_schema)


def _with_month(orders: DataFrame) -> DataFrame:
    """Add the month partition column as a YYYYMM integer, or 0 if the order date is null."""
    return orders.selectExpr(
        "*",
        f"coalesce(year(order_date) * 100 + month(order_date), 0) AS {_MONTH_COLUMN}",
    )


def _month_partition_filter(date_range: DateRange) -> str:
    bounds = ((">=", date_range.start), ("<=", date_range.end))
    return (
        " AND ".join(
            f"{_MONTH_COLUMN} {op} {day.year * 100 + day.month}"
            for op, day in bounds
            if day
        )
        or "true"
    )


class AppendTable(_CommitLog):
    """An append-only table that can also be read as a stream."""

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` unless a write with this label has already been committed."""
        if not self.has(label):
            self._commit(
                self._write_hidden(schemas.conform_to_schema(df, self.schema).write),
                "append",
                label,
            )

    def read(self) -> DataFrame:
        """Return all committed rows."""
        if not self.exists():
            return schemas.create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(schemas.to_ddl(self.schema))
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def read_stream(self) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        reader = self.spark.readStream.schema(schemas.to_ddl(self.schema))
        return reader.parquet(self.folder.create().path, recursiveFileLookup=True)


class Warehouse:
    """The root folder for the tables written by a team's jobs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.customers = self.table(
            "customers", schemas.CUSTOMERS_SCHEMA, key="customer_id"
        )
        self.orders = OrderTable(self.root / "orders")
        self.customer_features = self.table(
            "customer_features", schemas.CUSTOMER_FEATURES_SCHEMA, key="customer_id"
        )
        self.weekly_revenue = self.table(
            "weekly_revenue", schemas.WEEKLY_REVENUE_SCHEMA, key="week_end"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    def table(self, name: str, schema: Schema, key: str | None = None) -> Table:
        return Table(self.root / name, schema, key)

    def append_table(self, name: str, schema: Schema) -> AppendTable:
        return AppendTable(self.root / name, schema)

    def checkpoint(self, stream_name: str) -> str:
        """Return the stream's checkpoint location, under the same root as the tables it writes."""
        return (self.root / "_checkpoints" / stream_name).path
