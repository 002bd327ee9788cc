"""Streaming jobs that enrich orders with customer names, detect repeat customers and flag outlier orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill import schemas
from ordermill.exports import CUSTOMER_EXPORT
from ordermill.functions.measures import count_total
from ordermill.operators.cleaning import parse_lines, with_rejection_reason
from ordermill.operators.features import REPEAT_THRESHOLD
from ordermill.operators.joins import lookup_join
from ordermill.operators.merging import find_matching_rows, anti_join
from ordermill.operators.outliers import Fences, find_outliers
from ordermill.session import persisted
from ordermill.streaming.intake import accepted_order_table
from ordermill.streaming.runner import StreamRunner

REPEAT_CUSTOMER_EVENTS_SCHEMA = {
    "customer_id": "BIGINT",
    "line_no": "BIGINT",
    "order_id": "BIGINT",
    "order_time": "TIMESTAMP_NTZ",
    "stored_order_count": "BIGINT",
}
OUTLIER_ALERTS_SCHEMA = {
    "line_no": "BIGINT",
    "order_id": "BIGINT",
    "customer_id": "BIGINT",
    "total_amount": schemas.AMOUNT_TYPE,
    "side": "STRING",
}


class OrdersWithCustomers:
    """Enriches each order with its customer's name and appends it exactly once, as soon as both have arrived.

    A stream-stream join would keep every order in state indefinitely, with all of a customer's orders in one partition.
    Instead, the state holds one row per customer: the name and the first and last batch times of their orders.
    Unmatched orders are written once to a deferred table, and a batch's deferred orders are reread only when one of
    their customers arrives.
    """

    def __init__(self, runner: StreamRunner):
        self.runner = runner
        self.deferred = runner.warehouse.append_table(
            "deferred_orders", schemas.ORDERS_SCHEMA | {"batch_time": "BIGINT"}
        )
        self.table = runner.warehouse.append_table(
            "orders_with_customers", schemas.ENRICHED_ORDERS_SCHEMA
        )

    def start(
        self, accepted_orders: DataFrame, customer_lines: DataFrame
    ) -> StreamingQuery:
        """Start the query on an append-only order stream (e.g. the accepted orders table) and customer export lines."""
        batch_time = "unix_millis(current_timestamp())"
        orders = accepted_orders.selectExpr(
            *schemas.ORDERS_SCHEMA, f"{batch_time} AS batch_time"
        )
        lines = with_rejection_reason(
            parse_lines(customer_lines, CUSTOMER_EXPORT), CUSTOMER_EXPORT
        ).where("reason IS NULL")
        lines = lines.selectExpr(
            *schemas.CUSTOMERS_SCHEMA, "line_no", f"{batch_time} AS line_time"
        )
        customers = (
            schemas.union_by_name([orders, lines])
            .groupBy("customer_id")
            .agg(
                F.expr("min_by(customer_name, line_no) AS customer_name"),
                F.expr("min(line_time) AS arrival"),
                F.expr(
                    "min(line_time) = max(coalesce(line_time, batch_time)) AS is_new"
                ),
                F.expr("min(batch_time) AS first_order"),
                F.expr("max(batch_time) AS last_order"),
            )
        )
        return self.runner.each_batch(
            "orders_with_customers",
            schemas.union_by_name([orders, customers]),
            self._match,
        )

    def waiting(self) -> DataFrame:
        """Return the deferred orders whose customer record has not arrived yet."""
        return anti_join(
            self.deferred.read().select(*schemas.ORDERS_SCHEMA),
            self.table.read(),
            "order_id",
        )

    def _match(self, batch_df: DataFrame, label: str) -> None:
        orders = batch_df.where("batch_time IS NOT NULL").select(*self.deferred.schema)
        known_customers = batch_df.where("arrival IS NOT NULL")
        late_customers = known_customers.where("is_new AND first_order < arrival")
        start, end = late_customers.selectExpr(
            "min(first_order)", "max(least(last_order, arrival - 1))"
        ).first()
        if start is not None:
            deferred_orders = self.deferred.read().where(
                F.col("batch_time").between(start, end)
            )
            orders = orders.union(
                find_matching_rows(deferred_orders, late_customers, "customer_id")
            )
        customer_lookup = known_customers.select(*schemas.CUSTOMERS_SCHEMA, "arrival")
        with persisted(
            lookup_join(orders, customer_lookup, "customer_id", "order_id", "left")
        ) as joined_df:
            self.table.append(joined_df.where("arrival IS NOT NULL"), label)
            self.deferred.append(
                joined_df.where("arrival IS NULL").sortWithinPartitions("customer_id"),
                label,
            )


class RepeatCustomerEvents:
    """Emits one event per customer, for the accepted order that makes them a repeat customer.

    Order counts are kept in the state store. On first start they are seeded from existing orders that did not come
    through streaming ingestion, so later micro-batches do not need to scan a table.
    """

    def __init__(self, runner: StreamRunner):
        self.runner = runner
        self.stored_counts = runner.warehouse.append_table(
            "stored_order_counts",
            {"customer_id": "BIGINT", "stored_order_count": "BIGINT"},
        )
        self.table = runner.warehouse.append_table(
            "repeat_announcements", REPEAT_CUSTOMER_EVENTS_SCHEMA
        )

    def start(self, accepted_orders: DataFrame) -> StreamingQuery:
        """Start the query on the accepted orders table's stream. Orders with a null ID are ignored."""
        if not self.stored_counts.exists():
            warehouse = self.runner.warehouse
            seed_orders = anti_join(
                warehouse.orders.read(),
                accepted_order_table(warehouse).read(),
                "order_id",
            )
            self.stored_counts.append(
                seed_orders.groupBy("customer_id").agg(
                    F.expr("count(*) AS stored_order_count")
                )
            )
        orders = accepted_orders.where("order_id IS NOT NULL")
        counts = (
            schemas.union_by_name([self.stored_counts.read_stream(), orders])
            .groupBy("customer_id")
            .agg(
                count_total("stored_order_count"), F.expr("count(order_id) AS streamed")
            )
        )
        orders_and_counts = schemas.union_by_name(
            [orders, counts.where("streamed > 0")]
        )
        return self.runner.each_batch(
            "repeat_announcements", orders_and_counts, self._announce
        )

    def _announce(self, batch_df: DataFrame, label: str) -> None:
        min_orders = REPEAT_THRESHOLD + 1
        orders = batch_df.where("streamed IS NULL").drop(
            "stored_order_count", "streamed"
        )
        counts = batch_df.where("streamed IS NOT NULL").select(
            "customer_id", "stored_order_count", "streamed"
        )
        # Spark applies the rank limit within each task before the shuffle, which limits skew from hot customer keys.
        earliest_orders = (
            orders.selectExpr(
                "*",
                "row_number() OVER (PARTITION BY customer_id ORDER BY line_no) AS place",
            )
            .where(f"place <= {min_orders}")
            .join(
                counts.join(orders.groupBy("customer_id").count(), "customer_id"),
                "customer_id",
            )
        )
        self.table.append(
            earliest_orders.where(
                f"stored_order_count + streamed - count + place = {min_orders}"
            ),
            label,
        )


class OutlierAlerts:
    """Emits an alert for each incoming order whose amount falls outside fixed outlier fences."""

    def __init__(self, runner: StreamRunner, fences: Fences):
        self.runner, self.fences = runner, fences
        self.table = runner.warehouse.append_table(
            "outlier_alerts", OUTLIER_ALERTS_SCHEMA
        )

    def start(self, accepted_orders: DataFrame) -> StreamingQuery:
        return self.runner.into(
            "outlier_alerts", find_outliers(accepted_orders, self.fences), self.table
        )
