"""Week and revenue definitions shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.schemas import REVENUE_TYPE


def week_end(date_col: str = "order_date") -> Column:
    """Return the Sunday that ends the Monday-to-Sunday week containing the date."""
    return F.expr(f"date_add({date_col}, 6 - weekday({date_col})) AS week_end")


def sum_revenue(
    amount_col: str = "total_amount", name: str = "total_revenue"
) -> Column:
    """Return the exact sum of an amount column, or 0 if it has no non-null values."""
    return F.expr(f"CAST(coalesce(sum({amount_col}), 0) AS {REVENUE_TYPE}) AS {name}")


def count_total(count: str, name: str | None = None) -> Column:
    """Return the sum of partial counts, or 0 if there are no non-null values."""
    return F.expr(f"coalesce(sum({count}), 0) AS {name or count}")


def order_totals() -> tuple[Column, Column, Column]:
    """Return the aggregates total_revenue, order_count (all rows) and total_orders (rows with a non-null order_id)."""
    return (
        sum_revenue(),
        F.expr("count(*) AS order_count"),
        F.expr("count(order_id) AS total_orders"),
    )
