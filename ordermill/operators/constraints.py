"""Checks for primary key, foreign key and range constraints, which Spark tables may declare but do not enforce."""

from pyspark.sql import DataFrame

from ordermill.functions.fields import MAX_NAME_LENGTH
from ordermill.operators.joins import select_hot_keys, lookup_join, sample_hot_keys
from ordermill.session import materialize

# Exclusive upper bound of the declared DECIMAL(10,2) amount type.
AMOUNT_LIMIT = 100_000_000


def check_customers(customers: DataFrame) -> DataFrame:
    """Add a ``violation`` column naming the customers table constraint that a row fails, or null if valid."""
    return _check_primary_key(
        customers, "customer_id", spread_by="customer_name"
    ).selectExpr(
        *customers.columns,
        f"coalesce(violation, IF(char_length(customer_name) > {MAX_NAME_LENGTH}, 'name_too_long', NULL)) "
        "AS violation",
    )


def check_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a ``violation`` column naming the orders table constraint that a row fails, or null if valid.

    As in SQL, a null customer_id does not violate the foreign key.
    """
    pk_checked = _check_primary_key(
        orders, "order_id", spread_by=", ".join(orders.columns)
    )
    parent_keys = customers.selectExpr("customer_id", "true AS has_parent")
    hot_keys = sample_hot_keys(orders, "customer_id")
    return lookup_join(
        pk_checked, parent_keys, "customer_id", "order_id", "left", hot=hot_keys
    ).selectExpr(
        *orders.columns,
        f"""CASE WHEN violation IS NOT NULL THEN violation
                 WHEN customer_id IS NOT NULL AND has_parent IS NULL THEN 'unknown_customer'
                 WHEN abs(total_amount) >= {AMOUNT_LIMIT} THEN 'amount_out_of_range' END AS violation""",
    )


def _check_primary_key(df: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Flag null and duplicate keys. Tables are unordered, so every row that shares a key is flagged."""
    duplicate_keys = materialize(df.groupBy(key).count().where("count > 1"))
    return lookup_join(
        df,
        duplicate_keys,
        key,
        spread_by,
        "left",
        hot=select_hot_keys(duplicate_keys, key),
    ).selectExpr(
        *df.columns,
        f"CASE WHEN {key} IS NULL THEN 'null_key' WHEN count > 1 THEN 'repeated_key' END AS violation",
    )
