"""DuckDB reference SQL for the final results of the streaming queries."""

from ordermill.queries.shared_sql import (
    CUSTOMER_LINES_CTE,
    ORDER_LINES_CTE,
    STORED_BOUNDS_CTE,
    calendar_cte,
    week_end_sql,
    sum_amount_sql,
)

_ACCEPTED_CTE = f"""{ORDER_LINES_CTE},
accepted AS (
    SELECT *, {week_end_sql("order_date")} AS week_end FROM order_lines
    WHERE readable AND customer_id IS NOT NULL AND total_amount >= 0
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1)"""

ACCEPTED_LINES = f"""
WITH {_ACCEPTED_CTE} SELECT line_no, order_id, customer_id, total_amount, order_time, week_end FROM accepted"""

ACCEPTED_ORDERS = f"WITH {_ACCEPTED_CTE} SELECT order_id, total_amount, order_date, customer_id FROM accepted"

CURRENT_CUSTOMERS = f"""
WITH {CUSTOMER_LINES_CTE}
SELECT customer_id, if(line_no IS NULL, s.customer_name, i.customer_name) AS customer_name, line_no AS source_line_no
FROM stored_customers s FULL JOIN imported_customers i USING (customer_id)"""

ORDERS_WITH_CUSTOMERS = f"""
WITH {_ACCEPTED_CTE}, {CUSTOMER_LINES_CTE}
SELECT order_id, total_amount, order_date, customer_id, customer_name
FROM accepted JOIN imported_customers USING (customer_id)"""

WEEKLY_REVENUE = f"""
WITH {_ACCEPTED_CTE},
counted AS (FROM accepted SEMI JOIN stored_customers USING (customer_id)), {calendar_cte("counted")}
SELECT week_end, {sum_amount_sql("total_amount")} AS total_revenue, count(line_no) AS order_count
FROM calendar LEFT JOIN counted USING (week_end) GROUP BY week_end"""

TOP_CUSTOMERS = f"""
WITH {_ACCEPTED_CTE}
SELECT customer_id, {sum_amount_sql("total_amount")} AS total_revenue,
       CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS INTEGER) AS revenue_rank
FROM accepted SEMI JOIN stored_customers USING (customer_id) GROUP BY customer_id QUALIFY revenue_rank <= 10"""

NEW_REPEAT_CUSTOMERS = f"""
WITH {_ACCEPTED_CTE}
SELECT customer_id, line_no, order_id, order_time, coalesce(stored, 0) AS stored_order_count
FROM accepted ANTI JOIN stored_orders USING (order_id)
LEFT JOIN (SELECT customer_id, count(*) AS stored FROM stored_orders GROUP BY customer_id) USING (customer_id)
WHERE order_id IS NOT NULL
QUALIFY stored_order_count + row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 2"""

OUTLIER_ALERTS = f"""
WITH {_ACCEPTED_CTE}, {STORED_BOUNDS_CTE}
SELECT line_no, order_id, customer_id, total_amount, if(total_amount < lower_bound, 'low', 'high') AS side
FROM accepted JOIN fences ON total_amount NOT BETWEEN lower_bound AND upper_bound"""
