"""Dashboard filters, applied in order: date range, order amount, then order count per customer."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.errors import DateRangeError
from ordermill.operators.joins import select_hot_keys, with_customer_names
from ordermill.operators.merging import find_matching_rows
from ordermill.session import materialize


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of order dates. An omitted bound leaves that side open; null dates never match."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self):
        if self.start and self.end and self.start > self.end:
            raise DateRangeError(
                f"the start date {self.start} is after the end date {self.end}"
            )

    @property
    def condition(self) -> str:
        bounds = ((">=", self.start), ("<=", self.end))
        predicates = [
            f"order_date {operator} DATE '{bound.isoformat()}'"
            for operator, bound in bounds
            if bound
        ]
        return " AND ".join(predicates) or "order_date IS NOT NULL"


@dataclass(frozen=True)
class Filters:
    """The values of the three filters. The defaults match the dashboard's initial state.

    ``min_amount`` applies to individual orders, not customer totals. ``min_orders`` applies to the number of a
    customer's orders that have a non-null order_id and pass the other two filters.
    """

    dates: DateRange = DateRange()
    min_amount: int | Decimal = 0
    min_orders: int = 1

    @property
    def order_condition(self) -> str:
        """The date and amount filters as a SQL predicate that can be pushed down to Parquet and JDBC scans."""
        return f"{self.dates.condition} AND total_amount >= {Decimal(str(self.min_amount)):f}"


def filter_by_date_and_amount(
    orders: DataFrame, filters: Filters = Filters()
) -> DataFrame:
    """Filter orders by date and amount. String and timestamp order dates are cast to dates first."""
    schemas.require_columns(orders, schemas.ORDERS_SCHEMA, "orders")
    return schemas.conform_to_schema(orders, schemas.ORDERS_SCHEMA).where(
        filters.order_condition
    )


def filter_orders(
    orders: DataFrame, customers: DataFrame, filters: Filters = Filters()
) -> DataFrame:
    """Return the orders of known customers that pass all three filters, with customer_name added."""
    schemas.require_columns(customers, schemas.CUSTOMERS_SCHEMA, "customers")
    filtered_orders = filter_by_date_and_amount(orders, filters)
    if filters.min_orders <= 1:
        # Only customers with a null order_id can fall below the minimum, so skip counting the others.
        candidate_ids = materialize(
            filtered_orders.where("order_id IS NULL").select("customer_id").distinct()
        )
        counts = _order_counts(
            find_matching_rows(filtered_orders, candidate_ids, "customer_id")
        )
        excluded = materialize(counts.where(f"total_orders < {filters.min_orders}"))
        eligible_customers = (
            customers
            if excluded.isEmpty()
            else customers.join(excluded, "customer_id", "left_anti")
        )
        return with_customer_names(filtered_orders, eligible_customers)
    eligible_counts = materialize(
        _order_counts(filtered_orders).where(f"total_orders >= {filters.min_orders}")
    )
    hot_keys = select_hot_keys(eligible_counts, "customer_id", "total_orders")
    return with_customer_names(
        filtered_orders,
        customers.join(eligible_counts, "customer_id", "left_semi"),
        hot_keys,
    )


def _order_counts(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(F.expr("count(order_id) AS total_orders"))
