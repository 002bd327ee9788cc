"""Customer retention analysis: monthly cohorts and time to second order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import filter_known_customers
from ordermill.operators.metrics import customer_totals, summarize


def build_monthly_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize known customers' orders by first-order month (``cohort_month``) and ``months_later``.

    ``active_share`` is the fraction of the cohort that ordered in that month. Months without orders are omitted.
    """
    monthly_totals = customer_totals(
        orders.selectExpr("*", "trunc(order_date, 'month') AS month"), per=["month"]
    )
    cohort_activity = (
        filter_known_customers(monthly_totals, customers)
        .selectExpr("*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month")
        .selectExpr(
            "*", "CAST(months_between(month, cohort_month) AS INT) AS months_later"
        )
    )
    return summarize(cohort_activity, per=["cohort_month", "months_later"]).selectExpr(
        "*",
        "unique_customers / max(unique_customers) OVER (PARTITION BY cohort_month) AS active_share",
    )


def estimate_second_order_curve(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the fraction of known customers who reorder within ``wait_days`` of their first order (Kaplan-Meier).

    Customers with one order are right-censored at the latest order date across all known customers. Orders are
    pre-aggregated by customer and day, so the date range bounds both the rows per customer and the final windows.
    """
    daily_counts = orders.groupBy("customer_id", "order_date").count()
    histories = daily_counts.groupBy("customer_id").agg(
        F.expr("sort_array(collect_list(struct(order_date, count))) AS days")
    )
    durations = filter_known_customers(histories, customers).selectExpr(
        "IF(days[0].count > 1, 0, datediff(get(days, 1).order_date, days[0].order_date)) AS repeated_after",
        "IF(repeated_after IS NULL, days[0].order_date, NULL) AS waiting_since",
        "element_at(days, -1).order_date AS last_date",
    )
    return (
        durations.groupBy("repeated_after", "waiting_since")
        .agg(F.expr("count(*) AS n"), F.expr("max(last_date) AS end"))
        .selectExpr(
            "*",
            "coalesce(repeated_after, datediff(max(end) OVER (), waiting_since)) AS wait_days",
        )
        .groupBy("wait_days")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(IF(waiting_since IS NULL, n, 0)) AS repeated_customers"),
        )
        .selectExpr(
            "wait_days",
            "sum(n) OVER (ORDER BY wait_days DESC) AS customers_at_risk",
            "repeated_customers",
            "n - repeated_customers AS waiting_customers",
        )
        .withColumn(
            "repeat_share",
            1
            - F.product(F.expr("1 - repeated_customers / customers_at_risk")).over(
                Window.orderBy("wait_days")
            ),
        )
    )
