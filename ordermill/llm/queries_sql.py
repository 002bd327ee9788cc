"""DuckDB reference implementations of the document queries that can be expressed in SQL."""

EXACT_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best = 1 AS kept, text_sha256
FROM texts
WINDOW best AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM words
), judged AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), kept AS (
    SELECT row_no, place, word FROM judged
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING)
), left_over AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text FROM kept GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN left_over USING (row_no)
"""
