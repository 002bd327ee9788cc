"""Predefined queries built on the document operators. Each takes ``(spark, data_dir)`` and reads full tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.exact_dedup import find_exact_duplicates
from ordermill.llm.jaccard import JaccardJoin
from ordermill.llm.mixing import plan_mix
from ordermill.llm.packing import pack_documents
from ordermill.llm.pii import BASE_FORMATS, detect_pii
from ordermill.llm.quality import QualityClassifier, fit_quality_classifier
from ordermill.llm.substrings import remove_duplicate_substrings
from ordermill.llm.token_files import read_token_files, write_token_files
from ordermill.session import create_scratch_folder

# Default mix weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (1, 2, 3)
END_OF_DOCUMENT = 2
# Hold out a quarter of the documents for evaluation.
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS STRING)) % 4 <=> 2"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``: doc_id, text, source and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def trained_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit the quality classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(
        f"NOT ({HOLDOUT_CONDITION})"
    )
    return fit_quality_classifier(read_documents(spark, data_dir), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix, which targets the corpus size."""
    plan = plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts by kind, a hash of those spans, and a list of all its spans."""
    doc_spans = detect_pii(read_documents(spark, data_dir)).documents
    doc_spans = doc_spans.withColumn(
        "base", F.expr("filter(spans, span -> NOT span.learned)")
    )
    count_exprs = (
        f"CAST(size(filter(base, span -> span.kind = '{kind}')) AS BIGINT) AS n_{kind}"
        for kind in BASE_FORMATS
    )
    digest = F.sha2(_format_spans("base"), 256).alias("base_sha256")
    return doc_spans.select(
        "doc_id",
        *map(F.expr, count_exprs),
        digest,
        _format_spans("spans").alias("spans"),
    )


def _format_spans(spans_col: str) -> Column:
    return F.expr(
        f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word windows and return each document's word counts and a hash of the remaining text."""
    cleaned = remove_duplicate_substrings(read_documents(spark, data_dir), window=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def token_export(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's start offset, length and checksum."""
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    path = (create_scratch_folder(spark, "tokens") / "dataset").path
    write_token_files(
        read_documents(spark, data_dir), path, vocab_path, END_OF_DOCUMENT
    )
    return read_token_files(spark, path, with_ids=False)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("row_key")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles and a Jaccard threshold of 0.85."""
    join = JaccardJoin(
        read_documents(spark, data_dir).select("doc_id", "text"),
        shingle_words=4,
        threshold=0.85,
    )
    return join.components().select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's placement in sequences of up to 2,048 words, with no duplicate texts within a sequence."""
    return pack_documents(read_documents(spark, data_dir)).drop("row_key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out from training."""
    scores = trained_classifier(spark, data_dir).score(read_documents(spark, data_dir))
    return scores.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )
