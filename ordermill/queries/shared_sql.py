"""DuckDB common table expressions (CTEs) shared by multiple reference queries."""

from ordermill.functions.fields import MISSING_MARKERS


def is_missing_sql(column: str) -> str:
    return f"({column} IS NULL OR {column} IN {MISSING_MARKERS})"


def sum_amount_sql(amount_expr: str) -> str:
    return f"CAST(coalesce(sum({amount_expr}), 0) AS DECIMAL(28,2))"


def week_end_sql(date_expr: str) -> str:
    return f"CAST(date_trunc('week', {date_expr}) + INTERVAL 6 DAY AS DATE)"


def calendar_cte(source_table: str) -> str:
    """Build a ``calendar`` CTE with every week_end from the earliest to the latest in ``source_table``."""
    return f"""
calendar AS (
    SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
    FROM {source_table})"""


def fences(source_table: str, cte_name: str = "fences") -> str:
    """Build a single-row CTE with n, q1, q3 and the IQR outlier bounds of total_amount, using exact decimals."""

    def quartile_sql(quantile: str) -> str:
        return f"sum(amount * CAST(greatest(0, 1 - abs(place - {quantile} * (n - 1))) AS DECIMAL(3,2)))"

    return f"""
{cte_name} AS (
    SELECT count(*) AS n, {quartile_sql("0.25")} AS q1, {quartile_sql("0.75")} AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM (SELECT CAST(total_amount AS DECIMAL(28,2)) AS amount, count(*) OVER () AS n,
                 row_number() OVER (ORDER BY total_amount) - 1 AS place
          FROM {source_table} WHERE total_amount IS NOT NULL))"""


def _parse_id_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+([.]0+)? *')
                THEN TRY_CAST(split_part(trim({column}), '.', 1) AS BIGINT) END"""


CUSTOMER_LINES_CTE = f"""
customer_lines AS (
    SELECT line_no, e.customer_id AS customer_id_text, name, {_parse_id_sql("e.customer_id")} AS customer_id,
           CASE WHEN NOT {is_missing_sql("name")} AND length(name) <= 255 THEN name END AS customer_name,
           {_parse_id_sql("e.customer_id")} IS NULL AND NOT {is_missing_sql("e.customer_id")} AS bad_customer_id,
           coalesce(length(name) > 255, false) AS bad_name,
           CASE WHEN bad_customer_id OR bad_name THEN 'unreadable'
                WHEN {is_missing_sql("e.customer_id")} THEN 'missing_customer' END AS reason
    FROM customer_export e),
imported_customers AS (
    SELECT customer_id, customer_name, line_no FROM customer_lines WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1)"""

ORDER_LINES_CTE = f"""
order_values AS (
    SELECT line_no, id, total_amount AS amount_text, created_at, customer_id AS customer_id_text,
           {_parse_id_sql("id")} AS order_id, {_parse_id_sql("customer_id")} AS customer_id,
           CASE WHEN regexp_full_match(total_amount, ' *[+-]?[0-9]+([.][0-9]+)? *')
                THEN TRY_CAST(TRY_CAST(trim(total_amount) AS DECIMAL(38,2)) AS DECIMAL(18,2)) END AS total_amount,
           CASE WHEN regexp_full_match(created_at, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'
                         || '([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{{1,6}})?)? *')
                     AND trim(created_at) NOT LIKE '0000%'
                THEN TRY_CAST(trim(created_at) AS TIMESTAMP) END AS order_time
    FROM order_export),
order_fields AS (
    SELECT *, CAST(order_time AS DATE) AS order_date,
           order_id IS NULL AND NOT {is_missing_sql("id")} AS bad_id,
           customer_id IS NULL AND NOT {is_missing_sql("customer_id_text")} AS bad_customer_id,
           total_amount IS NULL AND NOT {is_missing_sql("amount_text")} AS bad_amount,
           order_time IS NULL AND NOT {is_missing_sql("created_at")} AS bad_time,
           NOT (bad_id OR bad_customer_id OR bad_amount OR bad_time) AS readable
    FROM order_values),
order_lines AS (
    SELECT *, CASE WHEN NOT readable THEN 'unreadable'
                   WHEN total_amount < 0 THEN 'negative_amount'
                   WHEN total_amount IS NULL AND EXISTS (FROM order_fields WHERE readable AND total_amount < 0)
                       THEN 'missing_amount'
                   WHEN customer_id IS NULL THEN 'missing_customer' END AS reason
    FROM order_fields),
imported_orders AS (
    SELECT order_id, total_amount, order_date, customer_id FROM order_lines WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1)"""

EXPORT_FIELDS_CTE = f"""{CUSTOMER_LINES_CTE}, {ORDER_LINES_CTE},
export_fields (table_name, line_no, column_name, field_text, bad) AS (
    SELECT 'customer_export', line_no, 'customer_id', customer_id_text, bad_customer_id FROM customer_lines
    UNION ALL SELECT 'customer_export', line_no, 'name', name, bad_name FROM customer_lines
    UNION ALL SELECT 'order_export', line_no, 'id', id, bad_id FROM order_lines
    UNION ALL SELECT 'order_export', line_no, 'total_amount', amount_text, bad_amount FROM order_lines
    UNION ALL SELECT 'order_export', line_no, 'created_at', created_at, bad_time FROM order_lines
    UNION ALL SELECT 'order_export', line_no, 'customer_id', customer_id_text, bad_customer_id FROM order_lines)"""

MERGED_ORDERS_CTE = f"""{ORDER_LINES_CTE},
incoming AS (FROM imported_orders WHERE order_id IS NOT NULL),
merged_orders AS (
    FROM incoming UNION ALL BY NAME SELECT o.* FROM stored_orders o ANTI JOIN incoming USING (order_id))"""

STORED_BOUNDS_CTE = f"""
pairs AS (SELECT DISTINCT customer_id, total_amount FROM stored_orders), {fences("pairs")}"""
