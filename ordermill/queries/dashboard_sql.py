"""DuckDB SQL reference implementations of the exact dashboard queries."""

from ordermill.queries.shared_sql import (
    CUSTOMER_LINES_CTE,
    MERGED_ORDERS_CTE,
    ORDER_LINES_CTE,
    calendar_cte,
    week_end_sql,
    sum_amount_sql,
)

_REVENUE_EXPR = f"{sum_amount_sql('total_amount')} AS total_revenue"
_SUMMARY_EXPRS = f"{_REVENUE_EXPR}, count(DISTINCT customer_id) AS unique_customers, count(DISTINCT order_id) AS total_orders"
_ORDER_BY_REVENUE = "ORDER BY total_revenue DESC, customer_id"
_YEAR_2023_FILTER = "order_date BETWEEN '2023-01-01' AND '2023-12-31'"
_VALID_ORDER_FILTER = "order_date IS NOT NULL AND total_amount >= 0"

_JOINED_CTE = f"""
joined AS (
    SELECT *, {week_end_sql("order_date")} AS week_end FROM stored_orders JOIN stored_customers USING (customer_id))"""

_FILTERED_CTE = f"""{_JOINED_CTE},
filtered AS (
    FROM joined WHERE {_YEAR_2023_FILTER} AND total_amount >= 500
    QUALIFY count(order_id) OVER (PARTITION BY customer_id) >= 2)"""

_SETTING_ROWS_CTE = f"""{_JOINED_CTE},
setting_rows AS (
    SELECT * FROM dashboard_settings JOIN joined
        ON start_date > end_date OR order_date BETWEEN start_date AND end_date AND total_amount >= min_amount
    QUALIFY start_date > end_date OR count(order_id) OVER (PARTITION BY setting_id, customer_id) >= min_orders)"""

DASHBOARD_PANELS = f"""
WITH {_JOINED_CTE},
shown AS (FROM joined WHERE {_VALID_ORDER_FILTER} QUALIFY count(order_id) OVER (PARTITION BY customer_id) >= 1),
{calendar_cte("shown")}
SELECT panel, CAST(item_no AS INTEGER) AS item_no, customer_id, week_end, total_revenue, unique_customers, total_orders
FROM (
    SELECT 'summary' AS panel, 1 AS item_no, {_SUMMARY_EXPRS} FROM shown
    UNION ALL BY NAME
    SELECT 'top_customer' AS panel, customer_id, {_REVENUE_EXPR}, row_number() OVER ({_ORDER_BY_REVENUE}) AS item_no
    FROM shown GROUP BY customer_id QUALIFY item_no <= 10
    UNION ALL BY NAME
    SELECT 'week' AS panel, week_end, {_REVENUE_EXPR}, row_number() OVER (ORDER BY week_end) AS item_no
    FROM calendar LEFT JOIN shown USING (week_end) GROUP BY week_end)"""

FILTERED_ORDERS = f"""
WITH {_FILTERED_CTE} SELECT order_id, total_amount, order_date, customer_id, customer_name FROM filtered"""

FILTERED_SUMMARY = f"WITH {_FILTERED_CTE} SELECT {_SUMMARY_EXPRS} FROM filtered"

FILTERED_TOP_CUSTOMERS = f"""
WITH {_FILTERED_CTE}
SELECT customer_id, {_REVENUE_EXPR}, CAST(row_number() OVER ({_ORDER_BY_REVENUE}) AS INTEGER) AS revenue_rank
FROM filtered GROUP BY customer_id QUALIFY revenue_rank <= 10"""

FILTERED_WEEKLY_REVENUE = f"""
WITH {_FILTERED_CTE}, {calendar_cte("filtered")}
SELECT week_end, {_REVENUE_EXPR} FROM calendar LEFT JOIN filtered USING (week_end) GROUP BY week_end"""

FILTER_BOUNDS = f"""
WITH {_JOINED_CTE},
order_counts AS (SELECT count(*) AS n FROM joined WHERE {_YEAR_2023_FILTER} AND total_amount >= 500 GROUP BY customer_id)
SELECT min(order_date) AS first_date, max(order_date) AS last_date,
       CAST(coalesce(trunc(max(total_amount) FILTER ({_YEAR_2023_FILTER})), 0) AS BIGINT) AS max_amount,
       (SELECT coalesce(max(n), 0) FROM order_counts) AS max_order_count
FROM joined"""

SUMMARIES_BY_MIN_ORDERS = f"""
WITH {_JOINED_CTE},
totals AS (
    SELECT count(*) AS row_count, count(order_id) AS ids, sum(total_amount) AS amount
    FROM joined WHERE {_YEAR_2023_FILTER} AND total_amount >= 500 GROUP BY customer_id),
options AS (SELECT unnest(generate_series(1, max(row_count))) AS min_orders FROM totals)
SELECT min_orders, {sum_amount_sql("amount")} AS total_revenue, count(ids) AS unique_customers,
       CAST(coalesce(sum(ids), 0) AS BIGINT) AS total_orders
FROM options LEFT JOIN totals ON ids >= min_orders GROUP BY min_orders"""

SUMMARIES_BY_MIN_AMOUNT = f"""
WITH {_JOINED_CTE},
kept AS (SELECT *, CAST(floor(total_amount) AS BIGINT) AS min_amount FROM joined WHERE {_YEAR_2023_FILTER} AND {_VALID_ORDER_FILTER})
SELECT DISTINCT min_amount, CAST(sum(total_amount) OVER upward AS DECIMAL(28,2)) AS total_revenue,
       count(DISTINCT customer_id) OVER upward AS unique_customers, count(DISTINCT order_id) OVER upward AS total_orders
FROM kept WINDOW upward AS (ORDER BY min_amount DESC)"""

SETTING_SUMMARIES = f"""
WITH {_SETTING_ROWS_CTE}
SELECT setting_id, s.start_date > s.end_date AS range_error, {_SUMMARY_EXPRS}
FROM dashboard_settings s LEFT JOIN setting_rows USING (setting_id) GROUP BY ALL"""

SETTING_TOP_CUSTOMERS = f"""
WITH {_SETTING_ROWS_CTE}
SELECT setting_id, customer_id, {_REVENUE_EXPR},
       CAST(row_number() OVER (PARTITION BY setting_id {_ORDER_BY_REVENUE}) AS INTEGER) AS revenue_rank
FROM setting_rows GROUP BY setting_id, customer_id QUALIFY revenue_rank <= 10"""

SETTING_WEEKLY_REVENUE = f"""
WITH {_SETTING_ROWS_CTE},
calendars AS (
    SELECT setting_id, CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
    FROM setting_rows GROUP BY setting_id)
SELECT setting_id, week_end, {_REVENUE_EXPR}
FROM calendars LEFT JOIN setting_rows USING (setting_id, week_end) GROUP BY setting_id, week_end"""

REVENUE_RANKING = f"""
WITH {_JOINED_CTE},
totals AS (SELECT customer_id, count(*) AS total_orders, {_REVENUE_EXPR} FROM joined GROUP BY customer_id)
SELECT *, row_number() OVER ranking AS revenue_rank,
       CAST(sum(total_revenue) OVER ranking AS DECIMAL(28,2)) AS cumulative_revenue
FROM totals WINDOW ranking AS ({_ORDER_BY_REVENUE})"""

FIRST_AND_REPEAT_ORDERS = f"""
WITH {_JOINED_CTE},
kept AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id NULLS LAST) = 1 AS opens
    FROM joined WHERE {_VALID_ORDER_FILTER}),
{calendar_cte("kept")}
SELECT week_end, count(*) FILTER (opens) AS first_orders, {sum_amount_sql("if(opens, total_amount, 0)")} AS first_revenue,
       count(*) FILTER (NOT opens) AS repeat_orders, {sum_amount_sql("if(opens, 0, total_amount)")} AS repeat_revenue,
       count(DISTINCT customer_id) FILTER (NOT opens) AS repeat_customers
FROM calendar LEFT JOIN kept USING (week_end) GROUP BY week_end"""

WEEKLY_TOP_CUSTOMERS = f"""
WITH {_JOINED_CTE},
totals AS (SELECT week_end, customer_id, {_REVENUE_EXPR} FROM joined WHERE {_VALID_ORDER_FILTER} GROUP BY week_end, customer_id)
SELECT *, CAST(row_number() OVER (PARTITION BY week_end {_ORDER_BY_REVENUE}) AS INTEGER) AS revenue_rank,
       CAST(sum(total_revenue) OVER (PARTITION BY week_end) AS DECIMAL(28,2)) AS week_revenue
FROM totals QUALIFY revenue_rank <= 10"""

MONTHLY_COHORTS = f"""
WITH {_JOINED_CTE},
kept AS (
    SELECT *, CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
    FROM joined WHERE {_VALID_ORDER_FILTER}),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM kept GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_later, {_SUMMARY_EXPRS},
       unique_customers / size AS active_share
FROM kept JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_later, size"""

WEEKS_BEFORE_AND_AFTER_MERGE = f"""
WITH {MERGED_ORDERS_CTE},
counted AS (
    SELECT *, {week_end_sql("order_date")} AS week_end
    FROM (SELECT *, false AS merged FROM stored_orders UNION ALL BY NAME SELECT *, true AS merged FROM merged_orders)
    SEMI JOIN stored_customers USING (customer_id) WHERE {_VALID_ORDER_FILTER}),
{calendar_cte("counted")}
SELECT week_end, {sum_amount_sql("if(merged, 0, total_amount)")} AS revenue_before,
       {sum_amount_sql("if(merged, total_amount, 0)")} AS total_revenue
FROM calendar LEFT JOIN counted USING (week_end) GROUP BY week_end"""

IMPORTED_WEEKLY_SUMMARIES = f"""
WITH {CUSTOMER_LINES_CTE}, {ORDER_LINES_CTE},
shown AS (
    SELECT *, {week_end_sql("order_date")} AS week_end FROM imported_orders JOIN imported_customers USING (customer_id)
    WHERE {_VALID_ORDER_FILTER} QUALIFY count(order_id) OVER (PARTITION BY customer_id) >= 1),
{calendar_cte("shown")}
SELECT week_end, {_SUMMARY_EXPRS} FROM calendar LEFT JOIN shown USING (week_end) GROUP BY week_end"""

SECOND_ORDER_CURVE = """
WITH kept AS (
    FROM stored_orders SEMI JOIN stored_customers USING (customer_id)
    WHERE order_date IS NOT NULL AND total_amount >= 0),
waits AS (
    SELECT CAST(coalesce(days[2], (SELECT max(order_date) FROM kept)) - days[1] AS INTEGER) AS wait_days,
           count(days[2]) AS repeated_customers, count(*) AS customers
    FROM (SELECT list(order_date ORDER BY order_date) AS days FROM kept GROUP BY customer_id) GROUP BY wait_days)
SELECT wait_days, customers_at_risk, repeated_customers, customers - repeated_customers AS waiting_customers,
       1 - product(1 - repeated_customers / customers_at_risk) OVER (ORDER BY wait_days) AS repeat_share
FROM (SELECT *, CAST(sum(customers) OVER (ORDER BY wait_days DESC) AS BIGINT) AS customers_at_risk FROM waits)"""
