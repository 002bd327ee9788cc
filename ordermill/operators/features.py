"""Per-customer features and the repeat customer label.

The standard features are built from distinct (customer_id, total_amount) pairs, so two orders by a customer for
the same amount count as one. Unknown customers affect the outlier fences but are excluded from the output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions.measures import count_total, sum_revenue
from ordermill.operators.filters import DateRange, Filters
from ordermill.operators.joins import filter_known_customers
from ordermill.operators.outliers import (
    Fences,
    exact_fences,
    aggregate_customer_amounts,
)
from ordermill.session import materialize, persisted

# A customer with more counted orders than this is a repeat customer.
REPEAT_THRESHOLD = 1

FEATURE_AUDIT_SCHEMA = dict.fromkeys(
    (
        "order_rows",
        "distinct_pairs",
        "kept_pairs",
        "removed_pairs",
        "customer_rows",
        "zero_order_customers",
        "repeat_customers",
        "null_name_customers",
    ),
    "BIGINT",
)


def build_features(
    amounts: DataFrame,
    customers: DataFrame,
    fences: Fences,
    repeat_threshold: int = REPEAT_THRESHOLD,
) -> DataFrame:
    """Return one row per customer with the count and sum of its ``amounts`` within the fences, and the label."""
    return _build_labelled_totals(amounts, customers, fences, repeat_threshold)


def build_features_from_all_orders(
    orders: DataFrame, customers: DataFrame, fences: Fences
) -> DataFrame:
    """Build features without deduplicating amounts, and flag repeat customers with only one distinct amount."""
    single_price_repeat = F.expr(
        "count(*) > 1 AND min(total_amount) = max(total_amount) AS single_price_repeat"
    )
    features = _build_labelled_totals(
        orders, customers, fences, REPEAT_THRESHOLD, single_price_repeat
    )
    return features.fillna({"single_price_repeat": False})


def _build_labelled_totals(
    amounts: DataFrame,
    customers: DataFrame,
    fences: Fences,
    repeat_threshold: int,
    *extra_aggregates: Column,
) -> DataFrame:
    totals = (
        amounts.where(fences.inside)
        .groupBy("customer_id")
        .agg(F.expr("count(*) AS total_orders"), sum_revenue(), *extra_aggregates)
    )
    return (
        _deduplicate_customers(customers)
        .join(totals, "customer_id", "left")
        .selectExpr(
            *schemas.CUSTOMERS_SCHEMA,
            "coalesce(total_orders, 0) AS total_orders",
            "coalesce(total_revenue, 0) AS total_revenue",
            f"IF(coalesce(total_orders, 0) > {repeat_threshold}, 1, 0) AS repeat_customer",
            *(
                name
                for name in totals.columns
                if name not in schemas.CUSTOMER_FEATURES_SCHEMA
            ),
        )
    )


def _deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Drop duplicate customer rows, using only the shuffle that a join on customer_id already requires."""
    return (
        customers.select(*schemas.CUSTOMERS_SCHEMA)
        .repartition("customer_id")
        .distinct()
    )


def audit_features(
    pairs: DataFrame,
    customers: DataFrame,
    fences: Fences,
    repeat_threshold: int = REPEAT_THRESHOLD,
) -> DataFrame:
    """Return one ``FEATURE_AUDIT_SCHEMA`` row with deduplication, filtering and customer counts."""
    per_customer = pairs.groupBy("customer_id").agg(
        count_total("order_count"),
        F.expr("count(*) AS pairs"),
        F.expr(f"count_if({fences.inside}) AS kept"),
    )
    known_customers = _deduplicate_customers(customers).selectExpr(
        "customer_id", "true AS known", "customer_name IS NULL AS nameless"
    )
    return per_customer.join(known_customers, "customer_id", "full").agg(
        count_total("order_count", "order_rows"),
        count_total("pairs", "distinct_pairs"),
        count_total("kept", "kept_pairs"),
        count_total("pairs - kept", "removed_pairs"),
        F.expr("count(known) AS customer_rows"),
        F.expr("count_if(known AND coalesce(kept, 0) = 0) AS zero_order_customers"),
        F.expr(f"count_if(known AND kept > {repeat_threshold}) AS repeat_customers"),
        F.expr("count_if(nameless) AS null_name_customers"),
    )


def reconcile_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Reconcile stored, dashboard and feature revenue for each customer with orders.

    feature_revenue, repeated_amount_loss, outlier_loss and orphan_loss (unknown customer) sum to stored_revenue.
    """
    dashboard_order_count = F.expr(
        f"count_if({Filters().order_condition}) AS shown_count"
    )
    with persisted(aggregate_customer_amounts(orders, dashboard_order_count)) as pairs:
        is_inlier = exact_fences(pairs).inside
        totals = materialize(
            pairs.groupBy("customer_id").agg(
                sum_revenue("total_amount * order_count", "stored_revenue"),
                sum_revenue("total_amount * shown_count", "shown"),
                sum_revenue(f"IF({is_inlier}, total_amount, NULL)", "kept"),
                sum_revenue("total_amount * (order_count - 1)", "repeated_amount_loss"),
                sum_revenue(f"IF({is_inlier}, NULL, total_amount)", "outlier_loss"),
            )
        )
    return totals.join(
        customers.selectExpr("customer_id", "true AS found"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "found IS NOT NULL AS known",
        "stored_revenue",
        "IF(found, shown, 0) AS dashboard_revenue",
        "IF(found, kept, 0) AS feature_revenue",
        "repeated_amount_loss",
        "outlier_loss",
        "IF(found, 0, kept) AS orphan_loss",
    )


def build_next_period_features(
    orders: DataFrame,
    customers: DataFrame,
    feature_period: DateRange,
    label_period: DateRange,
) -> DataFrame:
    """Build features from ``feature_period``, labelled by whether the customer orders in ``label_period``.

    Unlike the standard label, this one cannot be derived from the features. All orders in ``feature_period`` count.
    """
    per_customer = (
        orders.where(f"({feature_period.condition}) OR ({label_period.condition})")
        .groupBy("customer_id")
        .agg(
            F.expr(f"count_if({feature_period.condition}) AS total_orders"),
            sum_revenue(f"IF({feature_period.condition}, total_amount, NULL)"),
            F.expr(f"bool_or({label_period.condition}) AS repeat_customer"),
        )
        .where("total_orders > 0")
    )
    return schemas.conform_to_schema(
        filter_known_customers(per_customer, customers),
        schemas.LABELLED_CUSTOMERS_SCHEMA,
    )
