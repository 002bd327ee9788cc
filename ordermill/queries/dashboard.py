"""Dashboard queries. All of them exclude orders with no matching customer."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import (
    cohorts,
    estimates,
    filter_options,
    metrics,
    saved_settings,
    weeks,
)
from ordermill.operators.cleaning import select_mergeable_orders
from ordermill.operators.filters import (
    Filters,
    filter_orders,
    filter_by_date_and_amount,
)
from ordermill.operators.ranking import top_customers
from ordermill.plans import incremental
from ordermill.plans.dashboard import refresh_dashboard
from ordermill.plans.end_to_end import run_dashboard_pipeline
from ordermill.queries.inputs import (
    REPORT_FILTERS,
    REPORT_YEAR,
    restore_all_export_csvs,
    read_orders_and_customers,
)
from ordermill.sources.tables import read_table
from ordermill.sources.warehouse import Warehouse


def dashboard_refresh(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Write all panels, then return the union of the summary, top ten customers and weekly revenue."""
    return refresh_dashboard(
        Warehouse.scratch(spark), *read_orders_and_customers(spark, data_dir), filters
    ).stacked()


def dashboard_filtered_orders(
    spark: SparkSession, data_dir: str, filters: Filters = REPORT_FILTERS
) -> DataFrame:
    """Return the filtered orders with customer names, for the dashboard's data table."""
    return filter_orders(*read_orders_and_customers(spark, data_dir), filters)


def dashboard_summary(
    spark: SparkSession, data_dir: str, filters: Filters = REPORT_FILTERS
) -> DataFrame:
    """Return total revenue, unique customers and total orders after filtering."""
    return metrics.summarize(
        metrics.filtered_totals(*read_orders_and_customers(spark, data_dir), filters)
    )


def dashboard_top_customers(
    spark: SparkSession, data_dir: str, filters: Filters = REPORT_FILTERS
) -> DataFrame:
    """Return the top ten customers by revenue after filtering."""
    return top_customers(
        metrics.filtered_totals(*read_orders_and_customers(spark, data_dir), filters)
    )


def dashboard_weekly_revenue(
    spark: SparkSession, data_dir: str, filters: Filters = REPORT_FILTERS
) -> DataFrame:
    """Return weekly revenue after filtering, with empty weeks filled with zero."""
    return metrics.weekly_revenue(*read_orders_and_customers(spark, data_dir), filters)


def dashboard_filter_bounds(
    spark: SparkSession, data_dir: str, filters: Filters = REPORT_FILTERS
) -> DataFrame:
    """Return the bounds of the filter controls: first and last date, maximum amount and maximum order count."""
    return filter_options.filter_bounds(
        *read_orders_and_customers(spark, data_dir), filters
    )


def order_count_options(
    spark: SparkSession, data_dir: str, filters: Filters = REPORT_FILTERS
) -> DataFrame:
    """Return the summary for each selectable minimum order count."""
    return filter_options.summaries_by_min_orders(
        *read_orders_and_customers(spark, data_dir), filters
    )


def min_amount_options(
    spark: SparkSession, data_dir: str, filters: Filters = Filters(REPORT_YEAR)
) -> DataFrame:
    """Return the summary at each minimum amount threshold where it changes."""
    return filter_options.summaries_by_min_amount(
        *read_orders_and_customers(spark, data_dir), filters
    )


def settings_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary for each saved filter setting."""
    return saved_settings.summaries(
        *read_orders_and_customers(spark, data_dir),
        _read_dashboard_settings(spark, data_dir)
    )


def settings_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers for each saved filter setting."""
    return saved_settings.leaders(
        *read_orders_and_customers(spark, data_dir),
        _read_dashboard_settings(spark, data_dir)
    )


def settings_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled weekly revenue for each saved filter setting."""
    return saved_settings.weekly_series(
        *read_orders_and_customers(spark, data_dir),
        _read_dashboard_settings(spark, data_dir)
    )


def customer_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers with orders by unfiltered revenue, and include the cumulative revenue."""
    return metrics.revenue_ranking(*read_orders_and_customers(spark, data_dir))


def weekly_repeat_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly order counts and revenue, split into first orders and repeat orders."""
    orders, customers = read_orders_and_customers(spark, data_dir)
    return weeks.first_and_repeat_orders(filter_by_date_and_amount(orders), customers)


def weekly_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue for each week."""
    orders, customers = read_orders_and_customers(spark, data_dir)
    return weeks.weekly_leaders(filter_by_date_and_amount(orders), customers)


def monthly_repeat_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts grouped by first order month."""
    orders, customers = read_orders_and_customers(spark, data_dir)
    return cohorts.build_monthly_cohorts(filter_by_date_and_amount(orders), customers)


def time_to_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative repeat rate by days since the first order, accounting for right-censored customers."""
    orders, customers = read_orders_and_customers(spark, data_dir)
    return cohorts.estimate_second_order_curve(
        filter_by_date_and_amount(orders), customers
    )


def weekly_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly revenue before and after incrementally refreshing the weekly table with the order export."""
    orders, customers = read_orders_and_customers(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    before_df = incremental.write_weekly_revenue(
        warehouse.weekly_revenue, warehouse.orders.replace(orders), customers
    )
    incoming_df = select_mergeable_orders(read_table(spark, data_dir, "order_export"))
    after_df = incremental.refresh_weekly_revenue(
        warehouse.weekly_revenue, warehouse.orders, incoming_df, customers
    )
    joined_df = before_df.withColumnRenamed("total_revenue", "revenue_before").join(
        after_df, "week_end", "full"
    )
    return weeks.fill_empty_weeks(joined_df.fillna(0))


def exports_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from the raw CSV exports, and return weekly revenue, customer and order counts."""
    return run_dashboard_pipeline(
        Warehouse.scratch(spark),
        *restore_all_export_csvs(spark, data_dir),
        run_id="first"
    )


def approx_range_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored daily summaries for each saved date range, with an approximate distinct customer count."""
    table = Warehouse.scratch(spark).table(
        "daily_summaries", estimates.DAILY_SUMMARY_SCHEMA
    )
    daily_summaries_df = table.replace(
        estimates.build_daily_summaries(*read_orders_and_customers(spark, data_dir))
    )
    return estimates.summarize_date_ranges(
        daily_summaries_df, _read_dashboard_settings(spark, data_dir)
    )


def approx_weekly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct customer counts, both weekly and cumulative."""
    return estimates.estimate_weekly_customers(
        *read_orders_and_customers(spark, data_dir)
    )


def approx_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that account for at least 0.1% of total revenue."""
    high_revenue_df = estimates.find_high_revenue_customers(
        *read_orders_and_customers(spark, data_dir)
    )
    return high_revenue_df.selectExpr(
        "customer_id",
        "CAST(total_revenue AS DOUBLE) AS estimated_revenue",
        "overall_revenue",
    )


def _read_dashboard_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_settings")
