"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir`
contains the `documents`, `labels` and `benchmark` tables. All stages but the last return documents.

Extra columns pass through unchanged regardless of name, and empty input yields empty output. Null
text is treated as empty: only the quality stage can drop it, and it is packed as just the end
token. Null IDs get no special handling. Rows with the same ID and text are kept or dropped together
until near-duplicate removal keeps one of them. Ties are broken by the smallest ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from callyield.llm.corpus import read_corpus_table
from callyield.llm.decontamination import drop_contaminated
from callyield.llm.line_dedup import drop_duplicate_lines
from callyield.llm.near_duplicates import drop_near_duplicates
from callyield.llm.packing import pack_documents
from callyield.llm.quality import drop_low_quality
from callyield.llm.queries import END_ID, quality_model, vocabulary_path
from callyield.llm.scratch import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, drop documents that become empty, and recompute `n_chars`."""
    deduped = drop_duplicate_lines(docs, sql_only=True)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 4,096 tokens."""
    return pack_documents(docs, vocabulary_path(), END_ID)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(stage(spark, docs, sf_dir))
    return docs
