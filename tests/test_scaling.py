"""Tests for scaling behaviour that small results do not reveal: scans, shuffles, key skew and scratch files."""

import re
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.errors import StorageError
from ordermill.operators import saved_settings
from ordermill.operators.joins import lookup_join, filter_known_customers
from ordermill.operators.merging import find_matching_rows
from ordermill.operators.ranking import with_running_totals
from ordermill.queries import dashboard, features, models, quality
from ordermill.session import create_scratch_folder, get_shared_root
from ordermill.sources.tables import read_table
from tests.helpers import to_sorted_rows


@pytest.fixture
def plan_of(spark, sample_dir, at_scale, session_settings, capsys):
    session_settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(query) -> str:
        query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    summary_plan = plan_of(dashboard.dashboard_summary)
    assert (
        "GreaterThanOrEqual(order_date,2023-01-01)" in summary_plan
        and "GreaterThanOrEqual(total_amount,500" in summary_plan
    )
    assert "customer_name" not in summary_plan
    assert "GreaterThan(total_amount," in plan_of(features.amount_outlier_orders)
    assert not re.search("note|address", plan_of(quality.duplicate_key_audit))


def test_each_field_is_parsed_once(plan_of):
    assert plan_of(quality.duplicate_key_audit).count("RLIKE") == 5


@pytest.mark.parametrize(
    "query", [dashboard.weekly_top_customers, dashboard.settings_top_customers]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(plan_of, query):
    assert "row_number(), 10, Partial" in plan_of(query)


@pytest.mark.parametrize(
    "query", [dashboard.weekly_top_customers, dashboard.approx_top_customers]
)
def test_shared_aggregates_reuse_the_shuffle_exchange(
    spark, sample_dir, at_scale, capsys, query
):
    result = query(spark, sample_dir)
    result.collect()
    result.explain()
    assert re.search(
        r"ReusedExchange \[customer_id#\d+L, (week_end|sum)#", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "query",
    [models.train_val_test_split, models.stratified_folds, models.logistic_predictions],
)
def test_split_assignment_and_scoring_do_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_distributes_hot_key_across_partitions(spark, at_scale, hot_key):
    df = spark.range(30_000).selectExpr(
        "id", f"IF(id % 2 = 0, {hot_key}, id % 5000) AS key"
    )
    lookup = spark.range(4000).selectExpr("nullif(id, 0) AS key", "-id AS value")
    joined = lookup_join(df, lookup, "key", "id", "left", null_safe=True)
    expected = df.join(lookup, df.key.eqNullSafe(lookup.key), "left").drop(lookup.key)
    assert to_sorted_rows(joined) == to_sorted_rows(expected)
    assert max_partition_fraction(joined.where("value IS NOT NULL")) < 0.25


def test_small_batch_uses_broadcast_join_with_large_customers_table(spark, capsys):
    batch = spark.range(10).toDF("customer_id")
    customers = spark.range(10**10).toDF("customer_id")
    for joined in (
        filter_known_customers(batch, customers),
        find_matching_rows(customers, batch, "customer_id"),
    ):
        joined.explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out


def test_ranking_with_many_ties_avoids_partition_skew(spark, at_scale):
    df = spark.range(30_000).selectExpr("id", "IF(id % 2 = 0, 500, id) AS amount")
    ranked = with_running_totals(df, [F.desc("amount"), F.asc("id")], {"rank": "1"})
    assert max_partition_fraction(ranked.where("rank > 0")) < 0.2


@pytest.fixture
def many_sums(spark, session_settings, monkeypatch):
    """Return orders, customers and settings that produce 60,000 aggregation groups, with a limit of 2,000 per task."""
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(saved_settings, "SUMS_PER_TASK", 2000, raising=False)
    date_sql = "DATE '2024-01-01'"
    orders = spark.range(3000).selectExpr(
        "id AS order_id",
        "id AS total_amount",
        f"{date_sql} AS order_date",
        "id AS customer_id",
    )
    settings = spark.range(20).selectExpr(
        "id AS setting_id",
        f"{date_sql} AS start_date",
        f"{date_sql} AS end_date",
        "0L AS min_amount",
        "1L AS min_orders",
    )
    return orders, spark.range(3000).toDF("customer_id"), settings


def test_top_customers_for_many_settings_use_bounded_partitions(many_sums):
    with patch.object(
        saved_settings, "top_customers", wraps=saved_settings.top_customers
    ) as top_customers_spy:
        result = saved_settings.leaders(*many_sums)
    assert to_sorted_rows(result) == [
        (setting_id, n, n, 3000 - n)
        for setting_id in range(20)
        for n in range(2990, 3000)
    ]
    assert max_partition_fraction(top_customers_spy.call_args.args[0]) < 0.05


def test_summaries_for_many_settings_use_bounded_partitions(many_sums):
    with patch.object(
        saved_settings, "summarize", wraps=saved_settings.summarize
    ) as summarize_spy:
        summaries = saved_settings.summaries(*many_sums)
    assert to_sorted_rows(summaries) == [
        (setting_id, False, sum(range(3000)), 3000, 3000) for setting_id in range(20)
    ]
    assert max_partition_fraction(summarize_spy.call_args.args[0]) < 0.05


@pytest.fixture
def one_large_split(spark, many_sums):
    """Like ``many_sums``, but with 30,000 orders in a single partition.

    A third of the orders belong to one customer; every other order has a distinct customer.
    """
    orders = spark.range(30_000, numPartitions=1).selectExpr(
        "id AS order_id",
        "1 AS total_amount",
        "DATE '2024-01-01' AS order_date",
        "IF(id % 3 = 0, 0, id) AS customer_id",
    )
    *_, settings = many_sums
    return (
        orders,
        spark.range(30_000).toDF("customer_id"),
        settings.where("setting_id = 0"),
    )


@pytest.mark.parametrize(
    ("panel", "sum_up"),
    [
        ("summaries", "customer_totals"),
        ("leaders", "customer_totals"),
        ("weekly_series", "customer_weeks"),
    ],
)
def test_large_input_split_is_aggregated_in_bounded_partitions(
    one_large_split, panel, sum_up
):
    with patch.object(
        saved_settings, sum_up, wraps=getattr(saved_settings, sum_up)
    ) as aggregate_spy:
        getattr(saved_settings, panel)(*one_large_split)
    count_exprs = F.expr("count(*) AS orders"), F.expr(
        "count(DISTINCT customer_id) AS sums"
    )
    stats_by_call = [
        call.args[0].groupBy(F.spark_partition_id()).agg(*count_exprs)
        for call in aggregate_spy.call_args_list
    ]
    partition_stats = [row for df in stats_by_call for row in df.collect()]
    assert sum(row.orders for row in partition_stats) == 30_000
    assert max(row.sums for row in partition_stats) <= saved_settings.SUMS_PER_TASK


def test_saved_settings_preaggregate_hot_customer_before_repartitioning(
    one_large_split,
):
    with patch.object(
        saved_settings, "_by_customer", wraps=saved_settings._by_customer
    ) as repartition_spy:
        summaries = saved_settings.summaries(*one_large_split)
    assert to_sorted_rows(summaries) == [(0, False, 30_000, 20_001, 30_000)]
    assert (
        max(
            call.args[0].where("customer_id = 0").count()
            for call in repartition_spy.call_args_list
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboard.settings_summaries,
        dashboard.settings_top_customers,
        dashboard.settings_weekly_revenue,
    ],
)
def test_saved_settings_results_are_unchanged_when_orders_exceed_task_limit(
    spark, filled_dir, monkeypatch, query
):
    expected = to_sorted_rows(query(spark, filled_dir))
    monkeypatch.setattr(
        saved_settings,
        "SUMS_PER_TASK",
        read_table(spark, filled_dir, "stored_orders").count() // 2,
    )
    assert to_sorted_rows(query(spark, filled_dir)) == expected


def test_scratch_folder_is_created_under_shared_root(spark):
    assert create_scratch_folder(spark, "trial").path.startswith(get_shared_root(spark))


def test_cluster_never_falls_back_to_local_storage():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
