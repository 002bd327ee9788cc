"""DuckDB reference SQL for the model queries that require no training."""

STRATIFIED_FOLDS = """
SELECT customer_id, repeat_customer,
       CAST(ntile(5) OVER (PARTITION BY repeat_customer ORDER BY customer_id) AS INTEGER) AS fold
FROM labelled_customers"""

REVENUE_RULE_REPORT = """
WITH scored AS (
    SELECT repeat_customer AS truth, CAST(total_revenue > 3000 AS INTEGER) AS guess FROM labelled_customers),
counts AS (
    SELECT label, (SELECT count(*) FROM scored WHERE truth = label) AS support,
           (SELECT count(*) FROM scored WHERE guess = label) AS guesses,
           (SELECT count(*) FROM scored WHERE truth = label AND guess = label) AS hits
    FROM (VALUES (0), (1)) t (label)),
classes AS (
    SELECT *, coalesce(hits / nullif(guesses, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           coalesce(support / nullif(sum(support) OVER (), 0), 0) AS weight
    FROM counts),
report (report_row, support, precision_score, recall_score, f1_score) AS (
    SELECT CAST(label AS VARCHAR), support, p, r, f FROM classes
    UNION ALL SELECT 'macro avg', CAST(sum(support) AS BIGINT), avg(p), avg(r), avg(f) FROM classes
    UNION ALL
    SELECT 'weighted avg', CAST(sum(support) AS BIGINT), sum(p * weight), sum(r * weight), sum(f * weight) FROM classes)
SELECT *, accuracy >= 0.7 AS passes_gate
FROM (SELECT *, (SELECT coalesce(sum(hits) / nullif(sum(support), 0), 0) FROM counts) AS accuracy FROM report)"""
