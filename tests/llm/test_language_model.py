"""Test the unigram baseline against reference counts, and the network for normalisation and held-out fit."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from callyield.llm import queries
from callyield.llm.language_model import score_documents, train_language_model
from callyield.llm.log_bilinear import LogBilinear, build_context_windows
from tests.llm.support import (
    make_corpus_df,
    generate_text,
    read_table_rows,
    tokenize_words,
)
from tests.support.compare import assert_rows_equal, collect_rows


def compute_reference_scores(
    train_rows: list[tuple], documents: list[tuple]
) -> list[tuple]:
    """Return (doc_id, n_tokens, n_known, base_score) for each document. None is the end-of-text token."""
    counts = Counter(
        token for _, text in train_rows for token in (*tokenize_words(text), None)
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in documents:
        token_counts = [counts[token] for token in (*tokenize_words(text), None)]
        score = sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), score)
        )
    return expected


def test_query_matches_reference_counts_and_beats_baseline_on_held_out_texts(
    spark, sample_dir
):
    documents = read_table_rows(sample_dir, "documents", "doc_id", "text")
    train_rows = [row for row in documents if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scores_df = queries.language_model_scores(spark, sample_dir)
    baseline_df = scores_df.select("doc_id", "n_tokens", "n_known", "base_score")
    assert_rows_equal(baseline_df, compute_reference_scores(train_rows, documents))
    n_train_tokens = sum(len(tokenize_words(text)) + 1 for _, text in train_rows)
    train_df = scores_df.filter("NOT held_out").select("doc_id", "train_tokens")
    assert_rows_equal(train_df, [(doc_id, n_train_tokens) for doc_id, _ in train_rows])
    gain_df = scores_df.filter("held_out").selectExpr(
        "sum(score - base_score) / sum(n_tokens)"
    )
    assert gain_df.first()[0] > 0.05


def test_scores_edge_case_rows_when_most_counts_come_from_join(without_broadcasts):
    train_rows = [(n, generate_text(n % 7, 30)) for n in range(20)] + [
        (None, None),
        (3, "End  </s>\x0bÉ"),
    ]
    documents = [
        *train_rows,
        (3, ""),
        (3, ""),
        (None, "end é"),
        (9, generate_text(1, 100_000)),
    ]
    model = train_language_model(
        make_corpus_df(without_broadcasts, train_rows), 8, counts_in_tasks=20
    )
    scores_df = score_documents(make_corpus_df(without_broadcasts, documents), model)
    expected = compute_reference_scores(train_rows, documents)
    assert_rows_equal(scores_df.drop("score"), expected)
    assert all(-math.inf < score < 0 for (score,) in collect_rows(scores_df, "score"))


def test_word_order_is_learned_across_partitions(spark):
    cycle = generate_text("cycle", 100).split()
    model = train_language_model(
        make_corpus_df(spark, ((n, " ".join(cycle * n)) for n in range(90)))
    )
    documents = [(1, " ".join(cycle)), (2, " ".join(reversed(cycle)))]
    forward, backward = (
        score_documents(make_corpus_df(spark, documents), model)
        .orderBy("doc_id")
        .collect()
    )
    assert forward.base_score == pytest.approx(backward.base_score)
    assert (
        forward.score > forward.base_score / 2 and backward.score < backward.base_score
    )


def test_probabilities_sum_to_one_in_every_context():
    rng = np.random.default_rng(5)
    counts = rng.integers(1, 1_000, 150)
    network = LogBilinear(counts, context=2, dimensions=8)
    token_ids = np.arange(150)
    weights = rng.standard_normal(network.initial_weights().shape, np.float32)
    for context in ([0, 149], [network.start_id] * 2):
        log_gains = network.log_gains(weights, np.tile(context, (150, 1)), token_ids)
        assert np.exp(log_gains) @ counts / counts.sum() == pytest.approx(1, abs=1e-4)


def test_context_windows_do_not_cross_document_boundaries():
    contexts = build_context_windows(
        np.array([1, 2, 3, 4, 5]), np.array([0, 3, 5]), context=2, start_id=9
    )
    assert contexts.tolist() == [[9, 9], [1, 9], [2, 1], [9, 9], [4, 9]]


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_language_model(make_corpus_df(spark, []))
    assert_rows_equal(
        score_documents(make_corpus_df(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert score_documents(make_corpus_df(spark, []), model).isEmpty()
