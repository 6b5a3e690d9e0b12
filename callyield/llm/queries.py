"""Named queries over the corpus tables. Each takes a Spark session and the data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from callyield.llm.corpus import in_fold, read_corpus_table
from callyield.llm.decontamination import compute_benchmark_overlap
from callyield.llm.embedding_duplicates import find_embedding_duplicates
from callyield.llm.language_model import score_documents, train_language_model
from callyield.llm.line_dedup import line_dedup_report
from callyield.llm.near_duplicates import find_near_duplicates
from callyield.llm.packing import pack_documents
from callyield.llm.personal_data import find_personal_data
from callyield.llm.personal_data_kinds import BASE_KINDS
from callyield.llm.quality import fit_quality_rules, score_quality
from callyield.llm.rule_ensemble import RuleEnsemble
from callyield.llm.url_filter import classify_urls

VOCABULARY_FILE, END_ID = "word_bpe_49k.json", 2

# Rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Documents held out from training, as (fold, number of folds).
QUALITY_HELD_OUT = (0, 5)
LANGUAGE_MODEL_HELD_OUT = (2, 7)


def vocabulary_path() -> str:
    """Return the packing vocabulary's path, based on the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality model on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*QUALITY_HELD_OUT)
    )
    return fit_quality_rules(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*QUALITY_HELD_OUT).alias("held_out")
    scores = score_quality(documents, quality_model(spark, data_dir))
    return scores.select("doc_id", held_out, "score", "predicted")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(documents, vocabulary_path(), END_ID)
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and an 80% similarity threshold."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, shingle_words=4, percent=80)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule from `URL_RULES`."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and near-duplicate cluster at cosine similarity >= 0.9."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_embedding_duplicates(embeddings, threshold=0.9)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the rule-based ones."""

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("bigint")

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name).alias(f"n_{kind.name}") for kind in BASE_KINDS),
        sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on each document after removing exact and near duplicates of earlier lines."""
    return line_dedup_report(
        read_corpus_table(spark, data_dir, "documents"), sql_only=True
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and summarize the matches."""
    documents = read_corpus_table(spark, data_dir, "documents")
    overlap = compute_benchmark_overlap(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained without the held-out fold."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_HELD_OUT)
    model = train_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
