"""Approximate distinct customer counts from mergeable sketches, and detection of high-revenue customers."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions.measures import count_total, sum_revenue
from ordermill.operators.filters import filter_by_date_and_amount
from ordermill.operators.joins import filter_known_customers
from ordermill.operators.metrics import customer_totals
from ordermill.operators.saved_settings import (
    SettingsBatch,
    compute_for_all_settings,
    explode_by_setting,
    with_summary,
)
from ordermill.operators.subsets import membership_bitmask
from ordermill.operators.weeks import customer_weeks, fill_empty_weeks

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

DAILY_SUMMARY_SCHEMA = {
    "order_date": "DATE",
    "total_revenue": schemas.REVENUE_TYPE,
    "total_orders": "BIGINT",
    "customers": "BINARY",
}
_SKETCH_SQL = f"hll_sketch_agg(customer_id, {SKETCH_BITS}) AS customers"


def build_daily_summaries(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one bounded-size row per day with exact revenue and order count, and an HLL sketch of customers."""
    daily_totals = filter_known_customers(
        customer_totals(filter_by_date_and_amount(orders), per=["order_date"]),
        customers,
    )
    return daily_totals.groupBy("order_date").agg(
        sum_revenue("total_revenue"), count_total("total_orders"), F.expr(_SKETCH_SQL)
    )


def summarize_date_ranges(daily_summaries: DataFrame, settings: DataFrame) -> DataFrame:
    """Roll up the daily summaries over each setting's date range. A reversed range includes all days."""

    def select_days_in_range(batch: SettingsBatch) -> DataFrame:
        return explode_by_setting(
            daily_summaries.select(
                "*", membership_bitmask([setting.date_condition for setting in batch])
            ),
            batch,
        )

    metrics = (
        compute_for_all_settings(settings, select_days_in_range)
        .groupBy("setting_id")
        .agg(
            sum_revenue("total_revenue"),
            F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS unique_customers"),
            count_total("total_orders"),
        )
    )
    return with_summary(settings.select("setting_id"), metrics)


def estimate_weekly_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return exact weekly order counts with estimated weekly and cumulative customers, including empty weeks."""
    weekly_sketches = (
        filter_known_customers(
            customer_weeks(filter_by_date_and_amount(orders)), customers
        )
        .groupBy("week_end")
        .agg(count_total("order_count"), F.expr(_SKETCH_SQL))
    )
    estimates = weekly_sketches.selectExpr(
        "week_end",
        "order_count",
        "hll_sketch_estimate(customers) AS unique_customers",
        "hll_sketch_estimate(hll_union_agg(customers) OVER (ORDER BY week_end)) AS customers_to_date",
    )
    forward_filled = F.expr("max(customers_to_date) OVER (ORDER BY week_end)")
    return fill_empty_weeks(estimates).withColumn("customers_to_date", forward_filled)


def find_high_revenue_customers(
    orders: DataFrame, customers: DataFrame, min_share: Decimal = Decimal("0.001")
) -> DataFrame:
    """Return known customers whose total_revenue is at least ``min_share`` of overall_revenue.

    The result is exact because a sketch would save nothing: excluding unknown customers already requires
    per-customer totals, and both uses of those totals read the same shuffle output.
    """
    totals = filter_known_customers(
        customer_totals(filter_by_date_and_amount(orders)), customers
    )
    overall_revenue = totals.agg(sum_revenue("total_revenue")).scalar()
    return totals.select(
        "customer_id", "total_revenue", overall_revenue.alias("overall_revenue")
    ).where(f"overall_revenue > 0 AND total_revenue >= overall_revenue * {min_share:f}")
