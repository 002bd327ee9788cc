"""Small test corpora. All texts defined here are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = {"doc_id": "BIGINT", "text": "STRING", "source": "STRING"}
# Column names the operators also use, included to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "base",
    "block",
    "chance",
    "cluster",
    "copies",
    "copy",
    "count",
    "digest",
    "fingerprint",
    "group",
    "kept",
    "key",
    "label",
    "n_chars",
    "node",
    "quality",
    "row",
    "row_key",
    "row_no",
    "score",
    "shard",
    "size",
    "words",
)


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding columns with edge-case names and types."""
    extra_cols = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES} | {
        "a.b c": F.create_map(F.lit("k"), F.lit(1))
    }
    return make_df(spark, DOCUMENTS_SCHEMA, *rows).select(
        "*", *(col.alias(name) for name, col in extra_cols.items())
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def make_random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_rows(long_words: int = 30_000) -> list[tuple]:
    """Return rows covering nulls in each column, blank and very long texts, duplicate rows and IDs, and extreme IDs."""
    rng = random.Random(1)
    duplicate_text = make_random_text(rng, 60)
    shared_text = make_random_text(rng, 45)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\v\f", "b"),
        (4, duplicate_text, "a"),
        (4, duplicate_text, "a"),
        (5, make_random_text(rng, 40), None),
        (5, make_random_text(rng, 40), "b"),
        (None, shared_text, "b"),
        (None, make_random_text(rng, 30), None),
        (None, None, None),
        (6, shared_text.replace(" ", "\n"), "c"),
        (7, f"  {shared_text} ", "c"),
        (8, "Zoë 🌵 no\u00a0break nul\0byte\x1c É", "é"),
        (9, "Two words", "a"),
        (10, "two  WORDS", ""),
        (-(2**63), make_random_text(rng, long_words), "a"),
        (2**63 - 1, "x" * 5000, "b"),
    ]


def read_sample_rows(sample_dir: str) -> list[tuple]:
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=list(DOCUMENTS_SCHEMA)
    )
    return list(zip(*table.to_pydict().values()))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    """Return the final physical plan of a DataFrame that has already been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
