"""Dashboard metrics that are updated incrementally as orders arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill import schemas
from ordermill.functions.measures import count_total, sum_revenue, week_end
from ordermill.operators.filters import Filters, filter_by_date_and_amount
from ordermill.operators.joins import filter_known_customers
from ordermill.operators.merging import upsert_rows
from ordermill.operators.metrics import customer_totals, qualifying, summarize
from ordermill.operators.ranking import top_customers
from ordermill.operators.weeks import fill_empty_weeks, week_totals
from ordermill.streaming.runner import StreamRunner

WEEKLY_TOTALS_SCHEMA = schemas.WEEKLY_REVENUE_SCHEMA | {"order_count": "BIGINT"}


class LiveWeeklyRevenue:
    """Maintains gap-filled weekly revenue for known customers. Late orders update their week, with no cutoff."""

    def __init__(self, runner: StreamRunner, customers: DataFrame):
        self.runner, self.customers = runner, customers
        self.table = runner.warehouse.table("live_weekly_revenue", WEEKLY_TOTALS_SCHEMA)

    def start(self, accepted_orders: DataFrame) -> StreamingQuery:
        return self.runner.each_batch("live_weekly_revenue", accepted_orders, self._add)

    def _add(self, orders: DataFrame, label: str) -> None:
        partial_totals = self.table.read().unionByName(
            week_totals(orders, self.customers)
        )
        weekly_totals = partial_totals.groupBy("week_end").agg(
            sum_revenue("total_revenue"), count_total("order_count")
        )
        self.table.replace(fill_empty_weeks(weekly_totals), label)


class FinalizedWeeklyTotals:
    """Emits each week's totals once an order arrives with an event time more than ``wait_days`` past the week's end.

    Orders for that week that arrive afterwards are dropped, so published totals never change.
    """

    def __init__(self, runner: StreamRunner, wait_days: int = 7):
        self.runner, self.wait_days = runner, wait_days
        self.table = runner.warehouse.append_table("closed_weeks", WEEKLY_TOTALS_SCHEMA)

    def start(self, accepted_orders: DataFrame) -> StreamingQuery:
        """Start the query on an append-only order stream (e.g. the accepted orders table)."""
        # Watermarks need post-1970 timestamps and have millisecond precision. This synthetic event time counts days
        # from Monday 0001-01-01, so it is time zone independent and its 7-day windows align with calendar weeks.
        # A 1 ms offset marks any time after midnight.
        event_time_expr = """timestamp_millis(
            datediff(order_date, DATE '0001-01-01') * 86400000L + IF(order_time > order_date, 1, 0)) AS clock"""
        weekly_totals = (
            accepted_orders.where("order_time IS NOT NULL")
            .selectExpr("*", event_time_expr)
            .withWatermark("clock", f"{self.wait_days} days 1 millisecond")
            .groupBy(F.window("clock", "7 days"), week_end())
            .agg(sum_revenue(), F.expr("count(*) AS order_count"))
        )
        return self.runner.into(
            "closed_weeks", weekly_totals, self.table, mode="append"
        )


class LiveSummary:
    """Maintains the filtered summary. Once a customer passes the order-count filter, their earlier orders count too.

    The state store provides updated totals for the customers in each micro-batch; subtracting the batch's orders gives
    their previous totals. Only the delta is applied to the summary, so other customers' totals are not read.
    """

    def __init__(
        self, runner: StreamRunner, customers: DataFrame, filters: Filters = Filters()
    ):
        self.runner = runner
        self.customers = customers
        self.filters = filters
        self.table = runner.warehouse.table("live_summary", schemas.SUMMARY_SCHEMA)

    def start(self, orders: DataFrame) -> StreamingQuery:
        """Start the query on an append-only stream of deduplicated orders. The summary is initialized to all zeros."""
        if not self.table.exists():
            self.table.replace(_sum_summaries(self.table.read()))
        filtered_df = filter_by_date_and_amount(orders, self.filters)
        return self.runner.each_batch(
            "live_summary",
            schemas.union_by_name([filtered_df, customer_totals(filtered_df)]),
            self._publish,
        )

    def _publish(self, batch_df: DataFrame, label: str) -> None:
        new_totals = batch_df.where("total_orders IS NOT NULL")
        old_totals = batch_df.groupBy("customer_id").agg(
            sum_revenue("coalesce(total_revenue, -total_amount)"),
            count_total(
                "coalesce(total_orders, -int(order_id IS NOT NULL))", "total_orders"
            ),
            count_total("coalesce(order_count, -1)", "order_count"),
        )
        new_summary, old_summary = (
            summarize(
                qualifying(df.where("order_count > 0"), self.customers, self.filters)
            )
            for df in (new_totals, old_totals)
        )
        delta = new_summary.union(
            old_summary.selectExpr(*(f"-{name}" for name in schemas.SUMMARY_SCHEMA))
        )
        self.table.replace(_sum_summaries(delta.union(self.table.read())), label)


def _sum_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.agg(*map(count_total, schemas.SUMMARY_SCHEMA))


class LiveTopCustomers:
    """Maintains the top ten known customers by cumulative revenue.

    Accepted amounts are never negative, so only customers updated in a micro-batch can enter the top ten.
    Other customers' totals stay in the state store and are not read.
    """

    def __init__(self, runner: StreamRunner, customers: DataFrame):
        self.runner, self.customers = runner, customers
        self.table = runner.warehouse.table(
            "live_top_customers", schemas.TOP_CUSTOMERS_SCHEMA
        )

    def start(self, accepted_orders: DataFrame) -> StreamingQuery:
        """Start the query on an append-only order stream (e.g. the accepted orders table)."""
        totals = accepted_orders.groupBy("customer_id").agg(sum_revenue())
        return self.runner.each_batch("live_top_customers", totals, self._publish)

    def _publish(self, updated_totals: DataFrame, label: str) -> None:
        candidates = upsert_rows(
            self.table.read(),
            filter_known_customers(updated_totals, self.customers),
            "customer_id",
        )
        self.table.replace(top_customers(candidates), label)
