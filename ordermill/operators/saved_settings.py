"""Compute the dashboard panels for many saved filter settings at once.

Instead of being joined to the settings, orders are tagged with a bitmask of the settings they match and aggregated
by customer and bitmask; see ``subsets``. Each batch of up to 63 settings shares the same scans and shuffles.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, Row

from ordermill import schemas
from ordermill.functions.measures import count_total, sum_revenue
from ordermill.operators.filters import DateRange, Filters
from ordermill.operators.joins import filter_known_customers, split_by_hot_keys
from ordermill.operators.metrics import customer_totals, summarize
from ordermill.operators.ranking import top_customers
from ordermill.operators.subsets import (
    batch_subsets,
    is_member,
    membership_bitmask,
    explode_by_subset,
)
from ordermill.operators.weeks import customer_weeks, fill_empty_weeks
from ordermill.session import materialize, get_shuffle_partitions

SUMS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Setting:
    """A saved setting, with its filters expressed as SQL predicates on orders."""

    setting_id: int
    date_condition: str = "true"
    order_condition: str = "true"
    min_orders: int = 0

    @classmethod
    def of(cls, row: Row) -> "Setting":
        """Create a setting from a row. A reversed date range disables all filters, so every order matches."""
        if row.start_date > row.end_date:
            return cls(row.setting_id)
        filters = Filters(
            DateRange(row.start_date, row.end_date), row.min_amount, row.min_orders
        )
        return cls(
            row.setting_id,
            filters.dates.condition,
            filters.order_condition,
            filters.min_orders,
        )


SettingsBatch = Sequence[Setting]


def summaries(
    orders: DataFrame, customers: DataFrame, settings: DataFrame
) -> DataFrame:
    """Return summary metrics for each setting, flagging reversed date ranges with ``range_error``."""
    metrics = compute_for_all_settings(
        settings,
        lambda batch: summarize(
            _aggregate_customer_totals(orders, customers, batch), per=["setting_id"]
        ),
    )
    return with_summary(
        settings.selectExpr("setting_id", "start_date > end_date AS range_error"),
        metrics,
    )


def leaders(orders: DataFrame, customers: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the top ten customers by revenue for each setting."""
    return compute_for_all_settings(
        settings,
        lambda batch: top_customers(
            _aggregate_customer_totals(orders, customers, batch), per=["setting_id"]
        ),
    )


def weekly_series(
    orders: DataFrame, customers: DataFrame, settings: DataFrame
) -> DataFrame:
    """Return weekly revenue for each setting, with missing weeks filled in."""
    weeks = compute_for_all_settings(
        settings, lambda batch: _aggregate_weekly_revenue(orders, customers, batch)
    )
    return fill_empty_weeks(weeks, per=["setting_id"])


def compute_for_all_settings(
    settings: DataFrame, compute: Callable[[SettingsBatch], DataFrame]
) -> DataFrame:
    """Apply ``compute`` to the settings in batches that each fit one scan, and union the results.

    Batches after the first are materialized one at a time to keep the query plan small for any number of settings.
    """
    batches = batch_subsets(map(Setting.of, settings.toLocalIterator()))
    return schemas.union_by_name(
        [
            compute(next(batches, [])),
            *(materialize(compute(batch)) for batch in batches),
        ]
    )


def explode_by_setting(tagged: DataFrame, batch: SettingsBatch) -> DataFrame:
    """Explode tagged rows into one row per matching setting, adding its setting_id and min_orders."""
    attributes = [
        {"setting_id": setting.setting_id, "min_orders": setting.min_orders}
        for setting in batch
    ]
    return explode_by_subset(
        tagged,
        dict(enumerate(attributes)),
        {"setting_id": "BIGINT", "min_orders": "BIGINT"},
    )


def with_summary(settings: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join the summary ``metrics`` to ``settings``, filling with zeros where no orders match."""
    zero_filled = (f"coalesce({name}, 0) AS {name}" for name in schemas.SUMMARY_SCHEMA)
    return settings.join(metrics, "setting_id", "left").selectExpr(
        *settings.columns, *zero_filled
    )


def _aggregate_customer_totals(
    orders: DataFrame, customers: DataFrame, batch: SettingsBatch
) -> DataFrame:
    """Aggregate totals by setting and customer, keeping customers that meet the setting's min_orders."""
    return (
        explode_by_setting(
            _aggregate_tagged_orders(orders, customers, batch, customer_totals), batch
        )
        .groupBy("customer_id", "setting_id", "min_orders")
        .agg(sum_revenue("total_revenue"), count_total("total_orders"))
        .where("total_orders >= min_orders")
    )


def _aggregate_weekly_revenue(
    orders: DataFrame, customers: DataFrame, batch: SettingsBatch
) -> DataFrame:
    """Sum revenue by setting and non-empty week, clearing a setting's bit for customers below its min_orders."""
    eligibility_conditions = [
        f"{is_member(index)} AND sum(IF({is_member(index)}, total_orders, 0)) "
        f"OVER (PARTITION BY customer_id) >= {setting.min_orders}"
        for index, setting in enumerate(batch)
    ]
    retagged = _aggregate_tagged_orders(
        orders, customers, batch, customer_weeks
    ).withColumn("subsets", membership_bitmask(eligibility_conditions))
    tagged_weeks = (
        retagged.where("week_end IS NOT NULL")
        .groupBy("subsets", "week_end")
        .agg(sum_revenue("total_revenue"))
    )
    return (
        explode_by_setting(tagged_weeks, batch)
        .groupBy("setting_id", "week_end")
        .agg(sum_revenue("total_revenue"))
    )


def _aggregate_tagged_orders(
    orders: DataFrame,
    customers: DataFrame,
    batch: SettingsBatch,
    aggregate: Callable[..., DataFrame],
) -> DataFrame:
    """Aggregate each known customer's orders by settings bitmask. The result is partitioned by customer."""
    conditions = [setting.order_condition for setting in batch]
    tagged = orders.where(" OR ".join(["false", *conditions])).select(
        "*", membership_bitmask(conditions)
    )
    order_count = orders.count()
    totals = schemas.union_by_name(
        aggregate(part, per=["subsets"])
        for part in _split_by_customer(tagged, order_count)
    )
    # Downstream tasks hold at most one bitmask group per order, plus one group per customer and setting.
    max_groups = order_count + customers.count() * len(batch)
    # This also bounds the customers per task, so a shuffle hash join can avoid both a sort and a broadcast.
    return filter_known_customers(
        _by_customer(totals, max_groups), customers.hint("shuffle_hash")
    )


def _split_by_customer(tagged: DataFrame, order_count: int) -> list[DataFrame]:
    """Split orders into parts with disjoint customers, limiting each task to about ``SUMS_PER_TASK`` groups.

    Map-side aggregation uses memory proportional to the customers in a file split, so orders are repartitioned first.
    Orders of hot customers are left in place: they produce few groups, and repartitioning them would cause skew.
    """
    if order_count <= SUMS_PER_TASK:
        return [tagged]
    hot_orders, other_orders = split_by_hot_keys(tagged, "customer_id")
    return [hot_orders, _by_customer(other_orders, order_count)]


def _by_customer(tagged: DataFrame, max_groups: int) -> DataFrame:
    """Repartition by customer so that each task gets at most about ``SUMS_PER_TASK`` of the ``max_groups`` groups.

    By default Spark sizes partitions by shuffle bytes, which do not account for rows later being exploded per setting.
    """
    if max_groups <= SUMS_PER_TASK:
        return tagged.repartition("customer_id")
    num_partitions = max(
        ceil(max_groups / SUMS_PER_TASK), get_shuffle_partitions(tagged.sparkSession)
    )
    return tagged.repartition(num_partitions, "customer_id")
