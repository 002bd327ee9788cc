"""Read and write relational database tables through Spark's JDBC source."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession

from ordermill.errors import SPARK_ERRORS, StorageError, reporting_failure
from ordermill.functions.fields import MAX_NAME_LENGTH
from ordermill.schemas import Schema, conform_to_schema
from ordermill.session import is_local_mode

SETTINGS_PREFIX = "spark.ordermill.jdbc."
MAX_LOAD_ATTEMPTS = 3
DERBY_PROPERTIES = {
    # Avoid creating a log file in the working directory.
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    # Loads are twice as fast with table-level locking as with tasks contending for row locks.
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``properties`` (user, password, etc.) are passed to JDBC unchanged.

    ``connections`` limits the number of tasks that read from or write to the database concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 500

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Create a ``Database`` from the session's ``spark.ordermill.jdbc.*`` settings (url, user, etc.)."""
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            raise StorageError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        return cls(settings.pop("url"), settings)

    def replace(self, table: str, df: DataFrame, schema: Schema) -> None:
        """Recreate the table with the given schema and insert the rows in batches.

        If an executor is lost just after a task commits, the retried task inserts duplicates. The row count is
        therefore validated after the load, and the load is retried on a mismatch.
        """
        writer = conform_to_schema(df, schema).write.options(
            batchsize=self.batch_rows, numPartitions=self.connections
        )
        # Derby's VARCHAR counts UTF-16 code units and rejects Spark's null strings, so names remain a CLOB on Derby.
        if "customer_name" in schema and not self.url.startswith("jdbc:derby"):
            writer.option(
                "createTableColumnTypes", f"customer_name VARCHAR({MAX_NAME_LENGTH})"
            )
        with reporting_failure(f"replacing database table {table}"):
            expected_count = df.count()
            for _ in range(MAX_LOAD_ATTEMPTS):
                writer.jdbc(
                    self.url, table, mode="overwrite", properties=dict(self.properties)
                )
                (row_count,) = self._ask(
                    df.sparkSession, f"SELECT COUNT(*) AS stored_rows FROM {table}"
                )
                if row_count == expected_count:
                    return
        raise StorageError(
            f"database table {table} holds {row_count} rows, not the {expected_count} that were loaded"
        )

    def read(
        self,
        spark: SparkSession,
        table: str,
        columns: Sequence[str] = ("*",),
        split_on: str | None = None,
    ) -> DataFrame:
        """Read a table or a subset of its columns, optionally range-partitioned on the integer column ``split_on``.

        Column pruning and simple filters are pushed down to the database.
        """
        with reporting_failure(f"reading database table {table}"):
            partition_options = self._ranges(spark, table, split_on) if split_on else {}
            return self._load(spark, dbtable=table, **partition_options).select(
                *columns
            )

    def _ranges(self, spark: SparkSession, table: str, column: str) -> dict:
        quoted = (
            getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
            .get(self.url)
            .quoteIdentifier(column)
        )
        lower, upper = self._ask(
            spark,
            f"SELECT MIN({quoted}) AS low_end, MAX({quoted}) AS high_end FROM {table}",
        )
        if lower == upper:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": lower,
            "upperBound": upper,
            "numPartitions": self.connections,
        }

    def _ask(self, spark: SparkSession, query: str) -> Row:
        """Run a single-row query in the database and return the row."""
        return self._load(spark, query=query).first()

    def _load(self, spark: SparkSession, **options) -> DataFrame:
        return spark.read.load(
            format="jdbc",
            **{"url": self.url, "fetchsize": 10_000, **self.properties, **options},
        )


@contextmanager
def in_memory_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-process database and drop it on exit.

    Uses Spark's bundled Derby, which opens no port and so is unreachable from executors in other processes.
    """
    if not is_local_mode(spark):
        raise StorageError(
            "an in-memory database needs a local master; pass one that all executors can reach"
        )
    url = f"jdbc:derby:memory:{uuid4().hex}"
    java_system = spark._jvm.System
    unset_properties = [
        name for name in DERBY_PROPERTIES if java_system.getProperty(name) is None
    ]
    for name in unset_properties:
        java_system.setProperty(name, DERBY_PROPERTIES[name])
    try:
        yield Database(f"{url};create=true")
    finally:
        for name in unset_properties:
            java_system.clearProperty(name)
        # Derby raises an exception even when the drop succeeds.
        with suppress(*SPARK_ERRORS):
            spark.read.jdbc(f"{url};drop=true", "SYS.SYSTABLES")
