"""Detect personal data (PII) with weak supervision. No Python code runs on the executors.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each. Spark
counts the vote combinations across the whole corpus. From that small table,
expectation-maximisation estimates each labeler's reliability for each kind. The resulting soft
labels train a logistic span classifier, which is compiled into a column expression.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from callyield.llm.corpus import document_key
from callyield.llm.label_model import estimate_reliabilities
from callyield.llm.logistic import fit_logistic, sigmoid
from callyield.llm.personal_data_kinds import (
    BASE_KINDS,
    KINDS,
    TRIGGERS,
    PersonalDataKind,
    by_kind,
    labeler_votes,
    span_features,
)
from callyield.llm.scratch import ScratchDirectory, materialize_result
from callyield.operators.joins import join_dimension

_CONTEXT_CHARS = 40
_MIN_CANDIDATE_LENGTH = 5
# A candidate with no supporting votes is more likely not to be personal data.
_PRIOR_LOG_ODDS = math.log(0.3 / 0.7)
_RIDGE = 1e-4
_SEGMENT_SCHEMA = "struct<gap: string, value: string, next: string>"


def _extract_candidates(documents: DataFrame) -> DataFrame:
    """Return (doc, kind_no, start, end, before, value, after) for each kind's leftmost matches."""
    text = col("text")
    with_triggers = documents.select(
        document_key(),
        text,
        *(predicate(text).alias(name) for name, predicate in TRIGGERS.items()),
    )
    match_exprs = (
        when(col(kind.trigger), regexp_extract_all(text, lit(kind.pattern), 0))
        for kind in KINDS
    )
    segments = arrays_zip("gaps", "values", F.slice("gaps", 2, size("values")))
    matches = (
        with_triggers.select(
            "doc", text, posexplode(array(*match_exprs)).alias("kind_no", "values")
        )
        .filter(array_size("values") > 0)
        .withColumn("gaps", by_kind(lambda kind: split(text, kind.pattern)))
        .select("doc", "kind_no", posexplode(segments).alias("match_no", "piece"))
        .withColumn("piece", col("piece").cast(_SEGMENT_SCHEMA))
        .filter(col("piece.value").isNotNull())
        .select(
            *("doc", "kind_no", "match_no", "piece.value"),
            (length("piece.gap") + length("piece.value")).alias("advance"),
            right("piece.gap", lit(_CONTEXT_CHARS)).alias("before"),
            left("piece.next", lit(2)).alias("after"),
        )
    )
    match_window = Window.partitionBy("doc", "kind_no").orderBy("match_no")
    return (
        matches.distinct()
        .withColumn("end", F.sum("advance").over(match_window))
        .withColumn("start", col("end") - length("value"))
        .filter(length("value") >= _MIN_CANDIDATE_LENGTH)
    )


def _fit_classifier(
    candidates: DataFrame, vote_cols: list[str], feature_cols: list[str]
) -> Column:
    """Fit one classifier per kind and return the log-odds that a candidate is personal data."""
    input_cols = vote_cols + feature_cols
    # Safe to collect: at most one row per kind and input combination, regardless of corpus size.
    count_table = np.array(
        sorted(candidates.groupBy("kind_no", *input_cols).count().collect()), float
    )
    count_table = count_table.reshape(-1, len(input_cols) + 2)

    def fit_kind(kind: PersonalDataKind) -> Column:
        kind_rows = count_table[count_table[:, 0] == KINDS.index(kind)]
        if not len(kind_rows):
            return lit(_PRIOR_LOG_ODDS)
        values = kind_rows[:, 1:-1]
        counts = kind_rows[:, -1]
        votes = values[:, : len(vote_cols)]
        soft_labels = sigmoid(
            _PRIOR_LOG_ODDS + votes @ estimate_reliabilities(votes, counts)
        )
        # Weight by sqrt(count) so frequent combinations do not dominate rare, informative ones.
        intercept, weights = fit_logistic(
            values, soft_labels, np.sqrt(counts), ridge=_RIDGE
        )
        return sum(
            (col(name) * w for name, w in zip(input_cols, weights.tolist())),
            lit(intercept),
        )

    return by_kind(fit_kind)


def _select_accepted_spans(candidates: DataFrame, log_odds: Column) -> DataFrame:
    """Return valid base spans, plus other spans with confidence >= 0.5 that do not overlap them."""
    is_base = col("kind_no") < len(BASE_KINDS)
    spans = candidates.withColumns(
        {"base": is_base, "confidence": 1 / (1 + exp(-log_odds))}
    ).filter(when(is_base, col("validity") > 0).otherwise(col("confidence") >= 0.5))
    doc_window = Window.partitionBy("doc")
    max_base_end = F.max(when(is_base, col("end"))).over(doc_window.orderBy("start"))
    next_base_start = F.min(when(is_base, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = (
        (max_base_end > col("start")) | (next_base_start < col("end"))
    ).eqNullSafe(True)
    return spans.withColumn("overlaps", overlaps).filter("base OR NOT overlaps")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return (doc_id, spans) for each input row. A span is (kind, start, end, base, confidence).

    Positions are zero-based code point offsets with an exclusive end. Spans are sorted by kind, in
    `KINDS` order, and then by start. `base` spans are valid emails, IPv4 addresses, card numbers and
    international phone numbers; they are kept regardless of confidence and may overlap across kinds.
    The classifier adds spans of the other kinds.

    Null and empty texts have no spans. Null ids are passed through. Duplicate rows get the same
    result but are counted once in training.
    """
    votes, features = labeler_votes(), span_features()
    with ScratchDirectory(documents.sparkSession) as scratch:
        candidates = _extract_candidates(documents).withColumns(votes | features)
        candidates = scratch.store(
            candidates.select("doc", "kind_no", "start", "end", *votes, *features)
        )
        accepted = _select_accepted_spans(
            candidates, _fit_classifier(candidates, list(votes), list(features))
        )
        kind = by_kind(lambda kind: lit(kind.name)).alias("kind")
        span = struct("kind_no", kind, "start", "end", "base", "confidence")
        sorted_spans = transform(
            sort_array(collect_list(span)), lambda s: s.dropFields("kind_no")
        )
        spans_by_doc = materialize_result(
            accepted.groupBy("doc").agg(sorted_spans.alias("spans"))
        )
    with_spans = join_dimension(documents.select(document_key()), spans_by_doc, "doc")
    return with_spans.select("doc.doc_id", coalesce("spans", array()).alias("spans"))
