"""DuckDB reference SQL for the exact outlier and feature queries."""

from ordermill.queries.shared_sql import (
    MERGED_ORDERS_CTE,
    STORED_BOUNDS_CTE,
    fences,
    sum_amount_sql,
)


def _customer_totals_sql(source_table: str, bounds_cte: str = "fences") -> str:
    return f"""
    SELECT customer_id, customer_name, count(total_amount) AS total_orders, {sum_amount_sql("total_amount")} AS revenue,
           CAST(revenue AS DOUBLE) AS total_revenue, CAST(total_orders > 1 AS INTEGER) AS repeat_customer,
           total_orders > 1 AND count(DISTINCT total_amount) = 1 AS single_price_repeat
    FROM stored_customers
    LEFT JOIN (FROM {source_table} JOIN {bounds_cte} ON total_amount BETWEEN lower_bound AND upper_bound) USING (customer_id)
    GROUP BY customer_id, customer_name"""


OUTLIER_BOUNDS = f"""
WITH {STORED_BOUNDS_CTE}
SELECT n AS pair_count, CAST(q1 AS DOUBLE) AS q1, CAST(q3 AS DOUBLE) AS q3, CAST(q3 - q1 AS DOUBLE) AS iqr,
       CAST(lower_bound AS DOUBLE) AS lower_bound, CAST(upper_bound AS DOUBLE) AS upper_bound
FROM fences"""

OUTLIER_ORDERS = f"""
WITH {STORED_BOUNDS_CTE}
SELECT order_id, total_amount, order_date, customer_id, if(total_amount < lower_bound, 'low', 'high') AS side
FROM stored_orders JOIN fences ON total_amount NOT BETWEEN lower_bound AND upper_bound"""

CUSTOMER_FEATURES = f"WITH {STORED_BOUNDS_CTE} SELECT * EXCLUDE (revenue, single_price_repeat) FROM ({_customer_totals_sql('pairs')})"

FEATURES_OF_ALL_ORDERS = f"""
WITH {fences("stored_orders")} SELECT * EXCLUDE (revenue) FROM ({_customer_totals_sql("stored_orders")})"""

FEATURE_AUDIT = f"""
WITH {STORED_BOUNDS_CTE}
SELECT (SELECT count(*) FROM stored_orders) AS order_rows, (SELECT count(*) FROM pairs) AS distinct_pairs,
       (SELECT count(*) FROM pairs JOIN fences ON total_amount BETWEEN lower_bound AND upper_bound) AS kept_pairs,
       (SELECT count(*) FROM pairs ANTI JOIN fences ON total_amount BETWEEN lower_bound AND upper_bound)
           AS removed_pairs,
       count(*) AS customer_rows, count(*) FILTER (total_orders = 0) AS zero_order_customers,
       count(*) FILTER (total_orders > 1) AS repeat_customers, count(*) - count(customer_name) AS null_name_customers
FROM ({_customer_totals_sql("pairs")})"""

REFRESHED_FEATURES = f"""
WITH {STORED_BOUNDS_CTE}, {MERGED_ORDERS_CTE},
merged_pairs AS (SELECT DISTINCT customer_id, total_amount FROM merged_orders),
{fences("merged_pairs", "merged_fences")}
SELECT customer_id, new.total_orders, new.total_revenue, new.repeat_customer,
       new.total_orders != old.total_orders OR new.revenue != old.revenue AS changed
FROM ({_customer_totals_sql("merged_pairs", "merged_fences")}) new JOIN ({_customer_totals_sql("pairs")}) old USING (customer_id)"""

REVENUE_RECONCILIATION = f"""
WITH {STORED_BOUNDS_CTE},
marked AS (
    SELECT *, customer_id IN (SELECT customer_id FROM stored_customers) AS known,
           row_number() OVER (PARTITION BY customer_id, total_amount) > 1 AS repeated,
           total_amount BETWEEN (SELECT lower_bound FROM fences) AND (SELECT upper_bound FROM fences) AS inside
    FROM stored_orders)
SELECT customer_id, known, {sum_amount_sql("total_amount")} AS stored_revenue,
       {sum_amount_sql("if(known AND order_date IS NOT NULL AND total_amount >= 0, total_amount, 0)")} AS dashboard_revenue,
       {sum_amount_sql("if(NOT repeated AND inside AND known, total_amount, 0)")} AS feature_revenue,
       {sum_amount_sql("if(repeated, total_amount, 0)")} AS repeated_amount_loss,
       {sum_amount_sql("if(NOT repeated AND NOT inside, total_amount, 0)")} AS outlier_loss,
       {sum_amount_sql("if(NOT repeated AND inside AND NOT known, total_amount, 0)")} AS orphan_loss
FROM marked GROUP BY customer_id, known"""

TRAINING_ROWS_WITHIN_BOUNDS = """
SELECT * EXCLUDE (o, r)
FROM (SELECT *, quantile_cont(total_orders, [0.25, 0.75]) OVER () AS o,
             quantile_cont(total_revenue, [0.25, 0.75]) OVER () AS r FROM labelled_customers)
WHERE total_orders BETWEEN o[1] - 1.5 * (o[2] - o[1]) AND o[2] + 1.5 * (o[2] - o[1])
  AND total_revenue BETWEEN r[1] - 1.5 * (r[2] - r[1]) AND r[2] + 1.5 * (r[2] - r[1])"""

FEATURE_DRIFT = f"""
WITH {STORED_BOUNDS_CTE},
sides AS (
    SELECT true AS trains, total_orders, total_revenue FROM labelled_customers
    UNION ALL SELECT false, total_orders, total_revenue FROM ({_customer_totals_sql("pairs")})),
shares AS (
    SELECT *, count(*) FILTER (trains) OVER up_to / nullif(count(*) FILTER (trains) OVER whole, 0)
              - count(*) FILTER (NOT trains) OVER up_to / nullif(count(*) FILTER (NOT trains) OVER whole, 0) AS gap
    FROM (SELECT trains, unnest(['total_orders', 'total_revenue']) AS feature,
                 unnest([total_orders, total_revenue]) AS value FROM sides)
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value))
SELECT feature, count(*) FILTER (trains) AS training_rows, count(*) FILTER (NOT trains) AS scoring_rows,
       avg(value) FILTER (trains) AS training_mean, avg(value) FILTER (NOT trains) AS scoring_mean,
       max(abs(gap)) AS distance
FROM (VALUES ('total_orders'), ('total_revenue')) names (feature) LEFT JOIN shares USING (feature) GROUP BY feature"""
