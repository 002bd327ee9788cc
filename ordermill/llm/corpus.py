"""Column expressions and DataFrame helpers shared by the document operators."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import require_columns
from ordermill.session import default_settings, create_scratch_folder

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
COPIES_PER_CHUNK = 10_000


def documents(docs_df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select doc_id, text (with nulls replaced by empty strings) and any ``extra_columns`` computed from the input."""
    require_columns(docs_df, ["doc_id", "text"], "the documents table")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    columns = {"doc_id": F.col("doc_id").cast("long"), "text": text, **extra_columns}
    return docs_df.select(*(column.alias(name) for name, column in columns.items()))


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Splitting on one character is much faster than matching ``WORD_PATTERN``."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.array_size(split_words(text)), F.lit(0)).cast("long")


def content_key(value: Column | str) -> Column:
    """Hash a string to a 16-byte key. The key is non-nullable, so joins do not recompute it to filter out nulls."""
    return F.coalesce(F.unhex(F.substring(F.sha2(value, 256), 1, 32)), F.lit(b""))


def row_key() -> Column:
    """Hash the whole row, so two documents share a key only if all their columns are equal."""
    return content_key(
        F.to_json(
            F.struct("*").withField("text", F.sha2(F.col("text").cast("string"), 256))
        )
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each action's shuffle files are deleted as soon as it finishes."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch folder and read it back, so executor loss cannot change its rows.

    The upstream shuffle files are not needed after the write, so they are deleted immediately.
    """
    spark = df.sparkSession
    path = (create_scratch_folder(spark, "table") / "rows").path
    with shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def explode_copies(counts_df: DataFrame, spread_by: str | None = None) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index.

    Copies are generated in chunks of bounded size. If ``spread_by`` is set, the chunks are repartitioned by that
    column and their offset to distribute them across tasks.
    """
    chunks_df = counts_df.where("copies > 0").selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {COPIES_PER_CHUNK})) AS first_copy"
    )
    if spread_by:
        chunks_df = chunks_df.repartition(spread_by, "first_copy")
    indices_expr = (
        f"sequence(first_copy, least(first_copy + {COPIES_PER_CHUNK}, copies) - 1)"
    )
    return chunks_df.selectExpr("*", f"explode({indices_expr}) AS copy").drop(
        "copies", "first_copy"
    )


def number_duplicates(df: DataFrame) -> DataFrame:
    """Number duplicate rows with a ``copy`` index that is independent of partitioning. Intended for narrow rows."""
    return explode_copies(
        df.groupBy(*df.columns).agg(F.count("*").alias("copies")), spread_by="row_key"
    )


def join_documents(decisions_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Join ``decisions_df`` to the documents on row_key, adding each document as the struct column ``row``.

    The texts are shuffled once, after map-side deduplication of identical rows.
    """
    keyed_df = docs_df.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    distinct_df = keyed_df.groupBy("row_key").agg(F.first("row").alias("row"))
    return distinct_df.join(decisions_df, "row_key")


def select_kept_documents(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the distinct documents marked as kept in ``decisions_df``, with all their columns."""
    return join_documents(
        decisions_df.where("kept").select("row_key").distinct(), docs_df
    ).select("row.*")
