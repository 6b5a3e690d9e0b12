"""Tests for personal data (PII) detection. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from callyield.llm import queries
from callyield.llm.label_model import estimate_reliabilities
from callyield.llm.logistic import sigmoid
from callyield.llm.personal_data import find_personal_data
from tests.llm.support import make_corpus_df, read_table_rows
from tests.support.compare import assert_rows_equal, collect_rows


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_detected_spans(spark, texts: list, base: bool) -> list[list[tuple]]:
    spans_by_doc = dict(
        collect_rows(find_personal_data(make_corpus_df(spark, enumerate(texts))))
    )
    return [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans_by_doc[doc_id]
            if span["base"] == base
        ]
        for doc_id in range(len(texts))
    ]


def test_query_returns_all_base_spans_without_python_udfs(
    spark, sample_dir, stored_plans
):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    rows = collect_rows(queries.personal_data_spans(spark, sample_dir))
    extra_kinds = set()
    assert sorted(row[0] for row in rows) == sorted(texts)
    for doc_id, *counts, checksum, spans in rows:
        expected = plain_spans(texts[doc_id])
        expected_prefix = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_RULES
        ]
        assert checksum == hashlib.sha256(
            expected_prefix.encode()
        ).hexdigest() and spans.startswith(expected_prefix)
        extra_kinds.update(re.findall("[a-z_]+", spans.removeprefix(expected_prefix)))
    assert extra_kinds == {"secret"}
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(stored_plans)
    )


def test_base_spans_match_reference_rules_on_random_texts(without_broadcasts):
    rng = random.Random(6)
    fragments = [
        *"a@.+- (😀\n1",
        "a@b.c",
        "_x@y.z",
        "1.2.3.4",
        "256",
        "0007",
        "+44 20 7946 0958",
    ]
    fragments += ["4111 1111 1111 1111", "4111111111111112", "378282246310005"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1_500)]
    assert collect_detected_spans(without_broadcasts, texts, base=True) == list(
        map(plain_spans, texts)
    )


def test_long_inputs_avoid_stack_overflow_and_quadratic_backtracking(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "1.1.1.1, " * 20_000,
    ]
    ip_spans = [("ip", 9 * n, 9 * n + 7) for n in range(20_000)]
    assert collect_detected_spans(spark, texts, base=True) == [
        [],
        [],
        [("email", 0, 200_003)],
        ip_spans,
    ]


def test_classifier_adds_spans_supported_by_labeling_functions(spark):
    cases = [
        ('set token = "{}" first', "9b0b3c6a43eb78aa99cbd7049c572391", "secret"),
        ("see commit {} there", "9b0b3c6a43eb78aa99cbd7049c572391", None),
        ("please call {} today", "(212) 555-0148", "local_phone"),
        ("your order {} left", "212-555-0148", None),
        ("it is +1 {} now", "(212) 555-0148", None),
        ("my ssn is {}.", "219-09-9999", "national_id"),
        ("iban {} please", "GB82 WEST 1234 5698 7654 32", "bank_account"),
        ("see {} please", "GB83 WEST 1234 5698 7654 32", None),
        ("write to {} soon", "kim [at] gmail [dot] com", "spelled_email"),
        ("we met Dr. {} there", "Maria Quillfeather", "name"),
        ("we met in {} there", "Lower Saxony", None),
    ]
    texts = [template.format(value) for template, value, _ in cases]
    assert collect_detected_spans(spark, texts, base=False) == [
        [(kind, template.index("{"), template.index("{") + len(value))] if kind else []
        for template, value, kind in cases
    ]


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    documents = [
        (1, "a@b.c d@e.f"),
        (1, "a@b.c d@e.f"),
        (1, None),
        (None, "x a@b.c"),
        (2, ""),
    ]
    span_ends_df = find_personal_data(make_corpus_df(spark, documents)).select(
        "doc_id", "spans.end"
    )
    assert_rows_equal(
        span_ends_df, [(1, [5, 11]), (1, [5, 11]), (1, []), (None, [7]), (2, [])]
    )
    assert find_personal_data(make_corpus_df(spark, [])).isEmpty()


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(4)
    accuracies = np.array([0.95, 0.8, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = true_labels * np.where(rng.random((50_000, 4)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    reliabilities = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert sigmoid(reliabilities) == pytest.approx(accuracies, abs=0.02)
