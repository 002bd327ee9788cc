"""Compare every query that has a SQL equivalent against DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermill.queries import (
    dashboard,
    dashboard_sql,
    features,
    features_sql,
    models,
    models_sql,
    quality,
    quality_sql,
)
from tests.helpers import assert_rows_equal, run_sql

EQUIVALENT_SQL = {
    quality.post_load_audit: quality_sql.LOAD_CHECKS,
    quality.export_null_profile: quality_sql.EXPORT_FIELD_PROFILE,
    quality.stored_null_profile: quality_sql.STORED_NULL_PROFILE,
    quality.missing_customer_audit: quality_sql.ORDERS_WITHOUT_CUSTOMER,
    quality.nonpositive_amount_audit: quality_sql.NONPOSITIVE_ORDERS,
    quality.duplicate_key_audit: quality_sql.DUPLICATE_KEYS,
    quality.orphan_key_audit: quality_sql.ORPHAN_KEYS,
    quality.repeated_upload_audit: quality_sql.DUPLICATE_UPLOADS,
    dashboard.dashboard_refresh: dashboard_sql.DASHBOARD_PANELS,
    dashboard.dashboard_filtered_orders: dashboard_sql.FILTERED_ORDERS,
    dashboard.dashboard_summary: dashboard_sql.FILTERED_SUMMARY,
    dashboard.dashboard_top_customers: dashboard_sql.FILTERED_TOP_CUSTOMERS,
    dashboard.dashboard_weekly_revenue: dashboard_sql.FILTERED_WEEKLY_REVENUE,
    dashboard.dashboard_filter_bounds: dashboard_sql.FILTER_BOUNDS,
    dashboard.order_count_options: dashboard_sql.SUMMARIES_BY_MIN_ORDERS,
    dashboard.min_amount_options: dashboard_sql.SUMMARIES_BY_MIN_AMOUNT,
    dashboard.settings_summaries: dashboard_sql.SETTING_SUMMARIES,
    dashboard.settings_top_customers: dashboard_sql.SETTING_TOP_CUSTOMERS,
    dashboard.settings_weekly_revenue: dashboard_sql.SETTING_WEEKLY_REVENUE,
    dashboard.customer_revenue_ranking: dashboard_sql.REVENUE_RANKING,
    dashboard.weekly_repeat_revenue: dashboard_sql.FIRST_AND_REPEAT_ORDERS,
    dashboard.weekly_top_customers: dashboard_sql.WEEKLY_TOP_CUSTOMERS,
    dashboard.monthly_repeat_cohorts: dashboard_sql.MONTHLY_COHORTS,
    dashboard.weekly_revenue_refresh: dashboard_sql.WEEKS_BEFORE_AND_AFTER_MERGE,
    dashboard.exports_to_dashboard: dashboard_sql.IMPORTED_WEEKLY_SUMMARIES,
    features.amount_outlier_bounds: features_sql.OUTLIER_BOUNDS,
    features.amount_outlier_orders: features_sql.OUTLIER_ORDERS,
    features.customer_features: features_sql.CUSTOMER_FEATURES,
    features.customer_features_all_orders: features_sql.FEATURES_OF_ALL_ORDERS,
    features.customer_features_report: features_sql.FEATURE_AUDIT,
    features.customer_features_refresh: features_sql.REFRESHED_FEATURES,
    features.revenue_reconciliation: features_sql.REVENUE_RECONCILIATION,
    models.stratified_folds: models_sql.STRATIFIED_FOLDS,
    dashboard.time_to_second_order: dashboard_sql.SECOND_ORDER_CURVE,
    features.training_outlier_filter: features_sql.TRAINING_ROWS_WITHIN_BOUNDS,
    features.feature_drift_report: features_sql.FEATURE_DRIFT,
    models.revenue_rule_report: models_sql.REVENUE_RULE_REPORT,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Map each selected query to a future. Queries run concurrently because small jobs leave most cores idle."""
    selected_queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    )

    def run_query(query):
        return query(spark.newSession(), data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EQUIVALENT_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(data_dir, results, query):
    actual = results[query].result()
    expected = run_sql(data_dir, EQUIVALENT_SQL[query])
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)
