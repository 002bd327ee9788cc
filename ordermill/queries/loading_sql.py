"""DuckDB reference SQL for the loading queries."""

from ordermill.queries.shared_sql import (
    CUSTOMER_LINES_CTE,
    EXPORT_FIELDS_CTE,
    MERGED_ORDERS_CTE,
    ORDER_LINES_CTE,
)

_VALIDATED_LINES_CTE = f"""{CUSTOMER_LINES_CTE}, {ORDER_LINES_CTE},
keyed_lines AS (
    SELECT 'customer_export' AS export, line_no, customer_id AS key_value, reason FROM customer_lines
    UNION ALL SELECT 'order_export', line_no, order_id, reason FROM order_lines),
checked_lines AS (
    SELECT export, line_no, first_line_no,
           coalesce(reason, CASE WHEN line_no > first_line_no THEN 'duplicate' ELSE 'kept' END) AS outcome
    FROM (SELECT *, min(line_no) OVER (PARTITION BY export, key_value, reason) AS first_line_no FROM keyed_lines))"""

IMPORTED_CUSTOMERS = f"WITH {CUSTOMER_LINES_CTE} SELECT customer_id, customer_name FROM imported_customers"

IMPORTED_ORDERS = f"WITH {ORDER_LINES_CTE} FROM imported_orders"

IMPORT_AUDIT = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT table_name, count(line_no) AS lines_read,
       count(*) FILTER (outcome = 'unreadable') AS unreadable_lines,
       count(*) FILTER (outcome IN ('negative_amount', 'missing_amount')) AS amount_removed,
       count(*) FILTER (outcome = 'missing_customer') AS customer_removed,
       count(*) FILTER (outcome = 'duplicate') AS duplicates_removed,
       count(*) FILTER (outcome = 'kept') AS rows_stored
FROM (VALUES ('customers', 'customer_export'), ('orders', 'order_export')) t (table_name, export)
LEFT JOIN checked_lines USING (export)
GROUP BY table_name"""

MALFORMED_FIELDS = f"""
WITH {EXPORT_FIELDS_CTE} SELECT table_name, line_no, column_name, field_text FROM export_fields WHERE bad"""

REJECTED_LINES = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT export AS table_name, line_no, outcome AS reason,
       CASE WHEN outcome = 'duplicate' THEN first_line_no END AS kept_line_no
FROM checked_lines WHERE outcome != 'kept'"""

UPSERTED_ORDERS = f"""
WITH {MERGED_ORDERS_CTE}
SELECT m.*, CASE WHEN s.found IS NULL THEN 'inserted'
                 WHEN m.total_amount IS DISTINCT FROM s.total_amount OR m.order_date IS DISTINCT FROM s.order_date
                      OR m.customer_id != s.customer_id THEN 'updated'
                 ELSE 'kept' END AS action
FROM merged_orders m
LEFT JOIN (SELECT *, true AS found FROM stored_orders) s ON m.order_id IS NOT DISTINCT FROM s.order_id"""

UPSERTED_CUSTOMERS = f"""
WITH {CUSTOMER_LINES_CTE}
SELECT customer_id, CASE WHEN i.customer_id IS NULL THEN s.customer_name ELSE i.customer_name END AS customer_name,
       CASE WHEN s.customer_id IS NULL THEN 'inserted'
            WHEN i.customer_id IS NOT NULL AND i.customer_name IS DISTINCT FROM s.customer_name THEN 'updated'
            ELSE 'kept' END AS action
FROM stored_customers s FULL JOIN imported_customers i USING (customer_id)"""

RELOADED_ORDERS = f"""
WITH {MERGED_ORDERS_CTE},
loaded AS (FROM incoming WHERE order_date BETWEEN '2024-06-01' AND '2024-07-31')
SELECT *, true AS reloaded FROM loaded
UNION ALL BY NAME
SELECT o.*, false AS reloaded FROM stored_orders o ANTI JOIN loaded USING (order_id)
WHERE order_date IS NULL OR order_date NOT BETWEEN '2024-06-01' AND '2024-07-31'"""

CUSTOMER_DIFFERENCES = f"""
WITH {CUSTOMER_LINES_CTE},
differences AS (
    SELECT customer_id, s.customer_name AS old_name, i.customer_name AS new_name,
           CASE WHEN s.customer_id IS NULL THEN 'added' WHEN i.customer_id IS NULL THEN 'removed'
                WHEN s.customer_name IS DISTINCT FROM i.customer_name THEN 'renamed' END AS change_type
    FROM stored_customers s FULL JOIN imported_customers i USING (customer_id))
SELECT customer_id, change_type, old_name, new_name,
       (SELECT count(*) FROM stored_orders o WHERE o.customer_id = d.customer_id) AS stored_order_count
FROM differences d WHERE change_type IS NOT NULL"""

TYPED_ORDERS = """
SELECT order_id, customer_id, CAST(total_amount AS DECIMAL(10,2)) AS total_amount,
       CAST(order_date AS TIMESTAMP) AS order_date
FROM stored_orders o SEMI JOIN stored_customers USING (customer_id)
WHERE order_id IS NOT NULL AND coalesce(abs(o.total_amount), 0) < 100000000"""

ENRICHED_ORDERS = """
SELECT order_id, total_amount, order_date, customer_id, customer_name
FROM stored_orders JOIN stored_customers USING (customer_id)"""
