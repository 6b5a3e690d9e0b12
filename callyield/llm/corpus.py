"""Helpers for reading corpus tables and building document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, struct, xxhash64

from callyield.operators.joins import estimate_size_in_bytes, join_skewed

# Limit on the lookup table's compressed file size. Set high because the fallback shuffles all text.
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_key() -> Column:
    """Build `doc`, a compact join key of ID and text hash. The struct makes `doc_id` null-safe."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc")


def nest_with_document_key(documents: DataFrame) -> DataFrame:
    """Return (doc, row), nesting all input columns in `row` to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))


def join_texts(
    texts: DataFrame, lookup: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Join full-text rows to a narrow, materialized lookup table, broadcasting it if it is small."""
    if estimate_size_in_bytes(lookup) <= BROADCAST_LIMIT_BYTES:
        return texts.join(broadcast(lookup), on, how)
    return join_skewed(texts, lookup, on, how)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`. False for null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)
