"""Run checkpointed streaming queries with idempotent micro-batch writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill.session import default_settings, persisted
from ordermill.sources.warehouse import AppendTable, Table, Warehouse

# State holds one row per order or customer ever seen, so use RocksDB to keep it on disk and off the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRunner:
    """Starts named streaming queries that store their output and checkpoints in one warehouse.

    With a trigger ``interval`` such as '1 minute', a query runs until it is stopped. Without one, it processes the
    available data and terminates, which suits scheduled runs. ``state_partitions`` sets the shuffle partition count
    if the session has not configured one; the count is fixed when a query first starts.
    """

    warehouse: Warehouse
    interval: str | None = None
    state_partitions: int | None = None

    def into(
        self, name: str, df: DataFrame, table: AppendTable | Table, mode: str = "update"
    ) -> StreamingQuery:
        """Append each micro-batch to an append-only table, or upsert it into a keyed table."""
        write = table.append if isinstance(table, AppendTable) else table.upsert

        def write_if_uncommitted(batch_df: DataFrame, label: str) -> None:
            if table.has(label):
                _consume_batch(batch_df)
            else:
                write(batch_df, label=label)

        return self._start(name, df, write_if_uncommitted, mode)

    def each_batch(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call ``handler(batch_df, label)`` for each micro-batch, persisting the batch so it can be reused.

        An interrupted batch is replayed with the same label. To stay idempotent, the handler must pass the label
        to every write, and the table it reads earlier batches' state from must be written last.
        """

        def process_persisted_batch(batch_df: DataFrame, label: str) -> None:
            with persisted(batch_df):
                _consume_batch(batch_df)
                handler(batch_df, label)

        return self._start(name, df, process_persisted_batch, "update")

    def _start(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        mode: str,
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.foreachBatch(
                lambda batch_df, batch_id: handler(batch_df, f"{name}-{batch_id}")
            )
            .option("checkpointLocation", self.warehouse.checkpoint(name))
            .outputMode(mode)
            .trigger(**trigger)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with default_settings(df.sparkSession, STATE_STORE_SETTINGS | shuffle_conf):
            return writer.start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def _consume_batch(batch_df: DataFrame) -> None:
    """Force evaluation of the whole batch. Stateful operators only commit state for partitions that are consumed."""
    batch_df.write.format("noop").mode("append").save()
