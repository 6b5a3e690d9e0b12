"""An interpretable quality classifier: a weighted rule ensemble that uses only text statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from callyield.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from callyield.llm.text_statistics import STATISTICS, text_statistics

DEFAULT_QUALITY_THRESHOLD = 0.3


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    lasso: float = 1e-3,
) -> RuleEnsemble:
    """Train a model to predict `labels.quality` (1 for good, 0 for bad) from document text.

    At most `max_examples` labelled documents are sampled by a hash of their ids. Null ids and
    other labels are ignored, and a document with both labels is treated as bad. A larger `lasso`
    penalty keeps fewer rules. With no training examples, every text scores 0.5.
    """
    sample_order = xxhash64("doc_id"), "doc_id"
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", text_statistics(col("text")).alias("statistics"))
        .orderBy(*sample_order, "statistics")
        .limit(max_examples)
        .select("quality", "statistics.*")
        .toArrow()
    )
    statistics = {name: examples[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(statistics, examples["quality"].to_numpy(), lasso)


def _with_quality_score(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    with_statistics = documents.select(
        struct("*").alias("row"), text_statistics(col("text")).alias("statistics")
    )
    return with_statistics.withColumn("score", model.probability(col("statistics")))


def score_quality(
    documents: DataFrame,
    model: RuleEnsemble,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Return (doc_id, score, predicted) for each input row, without a shuffle.

    `score` is the probability of label 1, and `predicted` is 1 when `score >= threshold`. Null and
    empty texts are scored normally, with all statistics equal to zero.
    """
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return _with_quality_score(documents.select("doc_id", "text"), model).select(
        "row.doc_id", "score", predicted
    )


def drop_low_quality(
    documents: DataFrame,
    model: RuleEnsemble,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all input columns."""
    return (
        _with_quality_score(documents, model)
        .filter(col("score") >= threshold)
        .select("row.*")
    )
