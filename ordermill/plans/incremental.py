"""Incremental updates to stored tables: merges, backfills and refreshes of derived tables.

Each job writes only the rows or months that change, as a single commit. An interrupted job therefore leaves its
table unchanged, and rerunning a job with the same input is idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.exports import CUSTOMER_EXPORT
from ordermill.functions.measures import week_end
from ordermill.operators.cleaning import clean_lines, select_mergeable_orders
from ordermill.operators.features import build_features
from ordermill.operators.filters import DateRange, filter_by_date_and_amount
from ordermill.operators.merging import (
    find_changed_rows,
    find_matching_rows,
    upsert_rows,
)
from ordermill.operators.outliers import exact_fences, aggregate_customer_amounts
from ordermill.operators.weeks import week_totals
from ordermill.schemas import WEEKLY_REVENUE_SCHEMA
from ordermill.session import materialize, persisted
from ordermill.sources.warehouse import OrderTable, Table, Warehouse


def merge_into(table: Table, incoming_df: DataFrame) -> DataFrame:
    """Upsert the incoming rows. Their values, including nulls, overwrite the stored ones; no rows are deleted.

    Returns the merged table with each row's ``action``: 'inserted', 'updated' or 'kept'.
    """
    existing_df = table.read()
    incoming_df = materialize(incoming_df)
    changes_df = materialize(
        find_changed_rows(
            find_matching_rows(existing_df, incoming_df, table.key),
            incoming_df,
            table.key,
        )
    )
    table.upsert(changes_df)
    return upsert_rows(
        existing_df.selectExpr("*", "'kept' AS action"), changes_df, table.key
    )


def reload_date_range(
    orders_table: OrderTable, incoming_df: DataFrame, date_range: DateRange
) -> DataFrame:
    """Overwrite the stored orders in a date range with the incoming orders in that range.

    A loaded order also replaces its stored version if that has a different date. Returns the resulting table,
    with ``reloaded`` true for the loaded orders.
    """
    existing_df = orders_table.read()
    loaded_df = materialize(incoming_df.where(date_range.condition))
    orders_table.upsert(loaded_df, clear=date_range)
    out_of_range_df = existing_df.where(
        f"({date_range.condition}) IS NOT TRUE"
    ).selectExpr("*", "false AS reloaded")
    return upsert_rows(
        out_of_range_df, loaded_df.selectExpr("*", "true AS reloaded"), orders_table.key
    )


def write_weekly_revenue(
    weekly_table: Table, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Overwrite the weekly table with one row per week that has an order included in the dashboard."""
    return weekly_table.replace(
        week_totals(filter_by_date_and_amount(orders), customers)
    )


def refresh_weekly_revenue(
    weekly_table: Table,
    orders_table: OrderTable,
    incoming_df: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Recompute the weeks affected by merging ``incoming_df`` into ``orders_table``, and return the weekly table.

    A week is affected if it contains an incoming order or the stored version of one. The number of weeks is
    bounded by the calendar, so they are collected into a filter that prunes the other month partitions.
    """
    incoming_df = materialize(incoming_df)
    old_and_new_df = find_matching_rows(
        orders_table.read(), incoming_df, "order_id"
    ).unionByName(incoming_df)
    week_ends_df = (
        filter_by_date_and_amount(old_and_new_df)
        .select(F.unix_date(week_end()))
        .distinct()
    )
    if affected_weeks := sorted(day for (day,) in week_ends_df.collect()):
        date_range = DateRange(
            *(
                _unix_day_to_date(day)
                for day in (affected_weeks[0] - 6, affected_weeks[-1])
            )
        )
        is_affected = f"unix_date(week_end) IN ({', '.join(map(str, affected_weeks))})"
        merged_df = filter_by_date_and_amount(
            upsert_rows(orders_table.read(date_range), incoming_df, "order_id")
        ).select("*", week_end())
        totals_df = week_totals(merged_df.where(is_affected), customers).select(
            *WEEKLY_REVENUE_SCHEMA
        )
        weekly_table.replace(
            weekly_table.read().where(f"NOT {is_affected}").union(totals_df)
        )
    return weekly_table.read()


def _unix_day_to_date(unix_day: int) -> date:
    """Convert days since the Unix epoch to a date, capped at ``date.max`` because the last week ends after it."""
    return date.fromordinal(
        min(date(1970, 1, 1).toordinal() + unix_day, date.max.toordinal())
    )


def refresh_features(
    feature_table: Table, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Recompute customer features from ``orders`` and upsert the changed rows; see ``merge_into``.

    New orders move the outlier fences, which can affect any customer. All features are therefore recomputed,
    but only the changed ones are written.
    """
    with persisted(aggregate_customer_amounts(orders)) as customer_amounts_df:
        return merge_into(
            feature_table,
            build_features(
                customer_amounts_df, customers, exact_fences(customer_amounts_df)
            ),
        )


def apply_order_export(warehouse: Warehouse, order_lines: DataFrame) -> DataFrame:
    """Merge an order export into the warehouse, and refresh the weekly and feature tables if they exist.

    Weekly revenue is refreshed first: the merge overwrites the old order dates needed to find the affected weeks.
    """
    incoming_df = materialize(select_mergeable_orders(order_lines))
    if warehouse.weekly_revenue.exists():
        refresh_weekly_revenue(
            warehouse.weekly_revenue,
            warehouse.orders,
            incoming_df,
            warehouse.customers.read(),
        )
    merged_df = merge_into(warehouse.orders, incoming_df)
    _update_features(warehouse)
    return merged_df


def apply_customer_export(warehouse: Warehouse, customer_lines: DataFrame) -> DataFrame:
    """Merge a customer export and refresh derived tables. All weeks are rebuilt, as a new customer can affect any."""
    merged_df = merge_into(
        warehouse.customers, clean_lines(customer_lines, CUSTOMER_EXPORT)
    )
    _rebuild_weekly_revenue(warehouse)
    _update_features(warehouse)
    return merged_df


def apply_backfill(
    warehouse: Warehouse, order_lines: DataFrame, date_range: DateRange
) -> DataFrame:
    """Backfill one date range of the orders and refresh derived tables; see ``reload_date_range``."""
    reloaded_df = reload_date_range(
        warehouse.orders, select_mergeable_orders(order_lines), date_range
    )
    _rebuild_weekly_revenue(warehouse)
    _update_features(warehouse)
    return reloaded_df


def _rebuild_weekly_revenue(warehouse: Warehouse) -> None:
    if warehouse.weekly_revenue.exists():
        write_weekly_revenue(
            warehouse.weekly_revenue,
            warehouse.orders.read(),
            warehouse.customers.read(),
        )


def _update_features(warehouse: Warehouse) -> None:
    if warehouse.customer_features.exists():
        refresh_features(
            warehouse.customer_features,
            warehouse.orders.read(),
            warehouse.customers.read(),
        )
