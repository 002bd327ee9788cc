"""DuckDB reference SQL for the audit queries."""

from ordermill.queries.shared_sql import (
    CUSTOMER_LINES_CTE,
    EXPORT_FIELDS_CTE,
    ORDER_LINES_CTE,
    is_missing_sql,
)


def _null_counts_sql(table: str, *columns: str) -> str:
    any_null = " OR ".join(f"{column} IS NULL" for column in columns)
    return " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS null_count,
       count(*) AS row_count, {len(columns)} AS column_count, count(*) FILTER ({any_null}) AS rows_with_null
FROM {table}""" for column in columns)


LOAD_CHECKS = """
SELECT (SELECT count(*) FROM stored_customers) AS customer_rows, count(*) AS order_rows,
       (SELECT count(*) FROM labelled_customers) AS labelled_rows,
       count(*) FILTER (customer_id IS NULL) AS null_customer_orders,
       count(*) FILTER (total_amount <= 0) AS nonpositive_orders
FROM stored_orders"""

EXPORT_FIELD_PROFILE = f"""
WITH {EXPORT_FIELDS_CTE},
loaded_columns (table_name, column_name) AS (
    SELECT 'customer_export', unnest(['customer_id', 'name'])
    UNION ALL SELECT 'order_export', unnest(['id', 'total_amount', 'created_at', 'customer_id']))
SELECT table_name, column_name, count(line_no) AS line_count,
       count(line_no) FILTER ({is_missing_sql("field_text")}) AS missing_count, count(*) FILTER (bad) AS unreadable_count
FROM loaded_columns LEFT JOIN export_fields USING (table_name, column_name)
GROUP BY table_name, column_name"""

STORED_NULL_PROFILE = f"""
{_null_counts_sql("stored_customers", "customer_id", "customer_name")}
UNION ALL {_null_counts_sql("stored_orders", "order_id", "total_amount", "order_date", "customer_id")}
UNION ALL {_null_counts_sql("labelled_customers", "customer_id", "total_orders", "total_revenue", "repeat_customer")}"""

ORDERS_WITHOUT_CUSTOMER = f"""
WITH {ORDER_LINES_CTE}
SELECT line_no, order_id, total_amount, order_time FROM order_lines WHERE {is_missing_sql("customer_id_text")}"""

NONPOSITIVE_ORDERS = "SELECT order_id, total_amount, order_date, customer_id FROM stored_orders WHERE total_amount <= 0"

DUPLICATE_KEYS = f"""
WITH {CUSTOMER_LINES_CTE}, {ORDER_LINES_CTE},
versions (table_name, key_value, line_no, version) AS (
    SELECT 'customer_export', customer_id, line_no, dense_rank() OVER (ORDER BY customer_name)
    FROM customer_lines WHERE reason IS NULL
    UNION ALL
    SELECT 'order_export', order_id, line_no, dense_rank() OVER (ORDER BY total_amount, order_time, customer_id)
    FROM order_lines WHERE readable AND order_id IS NOT NULL)
SELECT table_name, key_value, count(*) AS line_count, count(DISTINCT version) AS version_count,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM versions GROUP BY table_name, key_value HAVING count(*) > 1"""

ORPHAN_KEYS = """
SELECT table_name, customer_id, count(*) AS row_count
FROM (SELECT 'stored_orders' AS table_name, customer_id FROM stored_orders
      UNION ALL SELECT 'labelled_customers', customer_id FROM labelled_customers)
WHERE customer_id NOT IN (SELECT customer_id FROM stored_customers)
GROUP BY table_name, customer_id"""

DUPLICATE_UPLOADS = """
SELECT file_id, file_name, min(file_id) OVER (PARTITION BY csv_text) AS first_file_id
FROM order_files QUALIFY file_id > first_file_id"""
