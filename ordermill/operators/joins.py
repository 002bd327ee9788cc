"""Join helpers that handle skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 2000
MAX_SALTED_KEYS = 128
SALTS_PER_PARTITION = 4


def filter_known_customers(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the rows whose customer_id exists in ``customers``.

    Intended for data already aggregated to a few rows per customer; use ``lookup_join`` for individual orders.
    Customer ids are unique, so an inner join is equivalent to a semi join, but also lets Spark broadcast
    the totals of a small batch instead of shuffling all customers.
    """
    return totals.join(customers.select("customer_id"), "customer_id")


def filter_unknown_customers(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the aggregated rows that ``filter_known_customers`` excludes."""
    return totals.join(customers.select("customer_id"), "customer_id", "left_anti")


def with_customer_names(
    orders: DataFrame, customers: DataFrame, hot: list | None = None, how: str = "inner"
) -> DataFrame:
    """Add customer_name to each order. Orders of unknown customers are dropped unless ``how`` is 'left'."""
    names = customers.select("customer_id", "customer_name")
    return lookup_join(orders, names, "customer_id", "order_id", how, hot=hot)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    *,
    null_safe: bool = False,
    hot: list | None = None,
) -> DataFrame:
    """Join ``df`` many-to-one to ``lookup``, salting the ``hot`` keys (detected by sampling by default).

    Rows with a hot key are distributed across all shuffle partitions by a hash of ``spread_by``, and only the
    lookup rows for those keys are replicated. The result matches an unsalted join for any choice of hot keys.
    """
    if hot is None:
        hot = sample_hot_keys(df, key)
    lookup = lookup.withColumnRenamed(key, "lookup_key")
    condition = F.expr(f"{key} {'<=>' if null_safe else '='} lookup_key")
    if hot:
        num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        salt = F.expr(f"pmod(hash({spread_by}), {num_salts})")
        df = df.withColumn("salt", F.when(_null_safe_isin(key, hot), salt).otherwise(0))
        max_salt = F.when(_null_safe_isin("lookup_key", hot), num_salts - 1).otherwise(
            0
        )
        lookup = lookup.withColumn(
            "lookup_salt", F.explode(F.sequence(F.lit(0), max_salt))
        )
        condition &= F.expr("salt = lookup_salt")
    return df.join(lookup, condition, how).drop("lookup_key", "salt", "lookup_salt")


def split_by_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with hot keys, detected by sampling, and all other rows."""
    is_hot = _null_safe_isin(key, sample_hot_keys(df, key))
    return df.where(is_hot), df.where(~is_hot)


def sample_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys to salt, based on row counts estimated from a sample."""
    sample = df.select(key).sample(SAMPLE_FRACTION, seed=0)
    return select_hot_keys(
        sample.groupBy(key).agg(F.expr(f"count(*) / {SAMPLE_FRACTION} AS count")), key
    )


def select_hot_keys(counts: DataFrame, key: str, count_col: str = "count") -> list:
    """Return the keys to salt, given per-key counts. Any omitted key has under 1% of the rows or a low row count."""
    frequent_keys = counts.where(f"{count_col} >= {MIN_HOT_ROWS}").orderBy(
        F.desc(count_col)
    )
    return [row[key] for row in frequent_keys.take(MAX_SALTED_KEYS)]


def _null_safe_isin(key: str, values: list) -> Column:
    column = F.col(key)
    return F.when(column.isNull(), None in values).otherwise(
        column.isin(set(values) - {None})
    )
