"""Top-k rankings and running totals that avoid sorting a whole table in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import materialize, get_shuffle_partitions

TOP_COUNT = 10


def revenue_sort_order() -> list[Column]:
    """Return the sort order for all customer rankings: revenue descending, with ties broken by lowest id."""
    return [F.desc("total_revenue"), F.asc("customer_id")]


def top_customers(
    totals: DataFrame, per: Sequence[str] = (), count: int = TOP_COUNT
) -> DataFrame:
    """Return the top ``count`` customers by total_revenue, overall or per group, with their revenue_rank.

    In both cases each task keeps only its local top-k rows before the shuffle, so large groups are safe.
    """
    totals = totals.selectExpr(*per, "customer_id", "total_revenue")
    if not per:
        totals = totals.orderBy(revenue_sort_order()).limit(count)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(revenue_sort_order()))
    return totals.withColumn("revenue_rank", rank).where(f"revenue_rank <= {count}")


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], totals: Mapping[str, str]
) -> DataFrame:
    """Add a running sum for each ``name: expression`` in ``totals``. The ``order_by`` ordering must have no ties.

    Rows are range-partitioned evenly. Each partition is summed independently and offset by the totals of the
    preceding partitions, held in a table with one row per shuffle partition. Spark picks range boundaries by
    sampling, so the partitions are materialized to keep them stable across task retries.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", F.spark_partition_id())
    )
    offset_window = "ORDER BY range_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = (
        partitioned.groupBy("range_no")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items()))
        .selectExpr(
            "range_no",
            *(
                f"coalesce(sum({name}) OVER ({offset_window}), 0) AS {name}"
                for name in totals
            ),
        )
    )
    running_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(name) + F.expr(f"sum({expr})").over(running_window)
        for name, expr in totals.items()
    }
    # The window's default hash partitioning would assign several ranges to some tasks and none to others.
    repartitioned = partitioned.repartitionById(
        get_shuffle_partitions(df.sparkSession), "range_no"
    )
    return (
        repartitioned.join(F.broadcast(offsets), "range_no")
        .withColumns(running_totals)
        .drop("range_no")
    )
