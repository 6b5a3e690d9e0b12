"""Test winnowing-based decontamination against a brute-force lookup of every document n-gram."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from callyield.llm import bloom, queries
from callyield.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from callyield.llm.statements import BENCHMARK_CONTAMINATION_SQL
from tests.llm.support import (
    make_corpus_df,
    lower_ascii,
    generate_text,
    read_table_rows,
)
from tests.support.compare import (
    assert_rows_equal,
    assert_tables_equal,
    collect_rows,
    run_duckdb_sql,
)


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def make_benchmark_df(spark, items):
    return make_corpus_df(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(
    documents: list[tuple], items: list[tuple]
) -> list[tuple]:
    """Return (doc_id, n_words, matched word positions, matched item ids) for each document."""
    ngram_index, expected = defaultdict(set), []
    for item_id, item_words in (
        (n, tokenize_words(text)) for n, text in items if tokenize_words(text)
    ):
        for start in range(max(len(item_words) - 13, 0) + 1):
            ngram_index[item_words[start : start + 13]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, words in ((n, tokenize_words(text)) for n, text in documents):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        expected.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_ids - {None}),
            )
        )
    return expected


def test_query_matches_brute_force(spark, sample_dir):
    documents = read_table_rows(sample_dir, "documents", "doc_id", "text")
    items = read_table_rows(sample_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, matched_positions, matched_ids in brute_force_contamination(
        documents, items
    ):
        checksum = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        contaminated = (
            bool(matched_positions) and 20 * len(matched_positions) >= n_words
        )
        expected.append(
            (
                doc_id,
                n_words,
                len(matched_positions),
                len(matched_ids),
                checksum,
                contaminated,
            )
        )
    assert any(row[-1] for row in expected)
    result = queries.benchmark_contamination(spark, sample_dir).toArrow()
    assert_rows_equal(collect_rows(result), expected)
    assert_tables_equal(result, run_duckdb_sql(BENCHMARK_CONTAMINATION_SQL, sample_dir))


def test_handles_hash_ties_and_near_matches_in_two_word_vocabulary(without_broadcasts):
    rng = random.Random(8)

    def make_random_text(n_words: int) -> str:
        return "".join(rng.choice(["a ", "A_", "é, ", "é\n"]) for _ in range(n_words))

    items = [
        *enumerate(make_random_text(n) for n in range(6, 30)),
        (40, "a " * 30),
        (41, "Solo!"),
        (42, "x y"),
    ]
    items += [(41, "solo"), (None, "no id"), (43, None), (44, "...")]
    documents = [
        *enumerate(make_random_text(rng.randrange(90)) for _ in range(300)),
        (400, "a " * 5_000),
    ]
    documents += [
        (None, "so SOLO"),
        (1, "no id"),
        (1, "no id"),
        (2, None),
        (3, "x"),
        (4, "y"),
    ]
    spark = without_broadcasts
    overlap_rows = collect_rows(
        compute_benchmark_overlap(
            make_corpus_df(spark, documents), make_benchmark_df(spark, items)
        )
    )
    assert_rows_equal(
        [
            (
                doc_id,
                n_words,
                [pos for span in spans for pos in range(*span.values())],
                item_ids,
            )
            for doc_id, n_words, _, item_ids, spans, _ in overlap_rows
        ],
        brute_force_contamination(documents, items),
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = generate_text("item", 13)
    clean_rows = [(1, f"{item} {generate_text(1, 248)}"), (2, None), (None, "")]
    contaminated_rows = [
        (1, f"{generate_text(1, 247)} {item}"),
        (None, item),
        (None, item),
    ]
    filtered_df = drop_contaminated(
        make_corpus_df(spark, clean_rows + contaminated_rows),
        make_benchmark_df(spark, [(0, item)]),
    )
    assert_rows_equal(filtered_df, make_corpus_df(spark, clean_rows))


@pytest.mark.parametrize(("documents", "items"), [([], [(1, "a")]), ([(1, "a b")], [])])
def test_empty_tables(spark, documents, items):
    overlap_df = compute_benchmark_overlap(
        make_corpus_df(spark, documents), make_benchmark_df(spark, items)
    )
    assert_rows_equal(overlap_df, [(1, 2, 0, [], [], False)] * len(documents))


def test_bloom_filter_size_is_capped():
    assert len(bloom.BloomFilter(10**12, 1e-4).bits) == bloom.MAX_FILTER_BYTES
