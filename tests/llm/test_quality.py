"""Tests for rule ensemble training and parity between the fitted rules and their Spark expressions."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import struct

from callyield.llm import queries
from callyield.llm.logistic import sigmoid
from callyield.llm.quality import drop_low_quality, fit_quality_rules, score_quality
from callyield.llm.rule_ensemble import fit_rule_ensemble, evaluate_rule
from callyield.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import make_corpus_df, generate_text, read_table_rows
from tests.support.builders import make_df
from tests.support.compare import (
    assert_rows_equal,
    evaluate_column_function,
    collect_rows,
)


def make_labels_df(spark, labels):
    return make_df(spark, "doc_id bigint, quality int", labels)


def test_predicts_held_out_labels_accurately(spark, sample_dir):
    true_labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    scored_rows = collect_rows(queries.quality_scores(spark, sample_dir))
    assert len(scored_rows) == len(read_table_rows(sample_dir, "documents", "doc_id"))
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    predictions = [
        (doc_id, predicted)
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in true_labels
    ]
    is_correct = [predicted == true_labels[doc_id] for doc_id, predicted in predictions]
    assert np.mean(is_correct) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    flipped_labels = [
        (doc_id, label if zlib.crc32(str(doc_id).encode()) % 5 else 1 - label)
        for doc_id, label in labels
    ]
    make_labels_df(spark, flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert queries.quality_model(spark, str(tmp_path)) == queries.quality_model(
        spark, sample_dir
    )


def test_learns_conjunction_with_few_rules_and_spark_scores_match_numpy(spark):
    x, y, noise = np.random.default_rng(1).random((3, 3_000))
    features = {"x": x, "y": y, "noise": noise}
    labels = (x > 0.6) & (y <= 0.3)
    model = fit_rule_ensemble(features, labels.astype(int), lasso=5e-3)
    terms = (
        weight * evaluate_rule(rule, features) for rule, weight in model.weights.items()
    )
    scores = sigmoid(model.intercept + sum(terms))
    assert len(model.weights) <= 10 and np.mean((scores > 0.5) == labels) > 0.99
    features_df = make_df(
        spark, "x double, y double, noise double", list(zip(x, y, noise))
    )
    scores_df = features_df.select(model.probability(struct("*")).alias("score"))
    assert [score for (score,) in collect_rows(scores_df)] == pytest.approx(scores)


def test_text_statistics_match_hand_computed_values(spark):
    stats, *empty_stats = evaluate_column_function(
        spark, text_statistics, ["Go go go go\n1234#", None, ""]
    )
    assert stats | {"byte_entropy": 0} == pytest.approx(
        {
            "n_words": 5,
            "mean_word_length": 13 / 5,
            "short_word_share": 4 / 5,
            "long_word_share": 0,
            "distinct_word_share": 2 / 5,
            "top_word_share": 4 / 5,
            "repeated_trigram_share": 1 / 3,
            "byte_entropy": 0,
            "upper_share": 1 / 17,
            "digit_share": 4 / 17,
            "punctuation_share": 0,
            "symbol_share": 1 / 17,
            "line_break_share": 1 / 17,
            "letter_share": 8 / 17,
        }
    )
    assert empty_stats == [dict.fromkeys(STATISTICS, 0)] * 2


def test_edge_case_rows_are_scored_and_filtering_preserves_columns(spark):
    good_rows = [(n, generate_text(n, 40 + n)) for n in range(30)]
    spam_rows = [(n, "buy!! " * (10 + n)) for n in range(30, 60)]
    labels = [
        *((n, int(n < 30)) for n in range(60)),
        (0, 1),
        (None, 0),
        (1, None),
        (2, 7),
    ]
    train_df = make_corpus_df(spark, [*good_rows, *spam_rows])
    model = fit_quality_rules(train_df, make_labels_df(spark, labels), max_examples=50)
    expected_rows = [good_rows[0], good_rows[0], (None, generate_text("new", 60))]
    spam_with_clean_prefix = (70, generate_text("start", 100) + " buy!!" * 200_000)
    filtered_df = drop_low_quality(
        make_corpus_df(spark, [*expected_rows, spam_rows[0], spam_with_clean_prefix]),
        model,
    )
    assert_rows_equal(filtered_df, make_corpus_df(spark, expected_rows))
    null_row, empty_row = collect_rows(
        score_quality(make_corpus_df(spark, [(1, None), (1, "")]), model)
    )
    assert null_row == empty_row and 0 <= null_row[1] <= 1


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([(1, 1)], 2 / 3), ([(1, 0), (2, 1)], 1 / 2)]
)
def test_scores_fall_back_to_smoothed_prior_without_informative_features(
    spark, labels, score
):
    documents_df = make_corpus_df(spark, [(1, "same"), (2, "same")])
    model = fit_quality_rules(documents_df, make_labels_df(spark, labels))
    assert_rows_equal(
        score_quality(documents_df, model), [(1, score, 1), (2, score, 1)]
    )
    assert score_quality(make_corpus_df(spark, []), model).isEmpty()
