"""Test near-duplicate document detection against a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql.functions import arrays_overlap, col

from callyield.llm import near_duplicates, queries
from callyield.llm.near_duplicates import CHUNK_SYMBOLS, CHUNKS, SYMBOL_BITS
from tests.llm.support import (
    make_corpus_df,
    apply_random_edits,
    generate_text,
    build_shingles,
    similar,
    brute_force_components,
    read_table_rows,
    tokenize_words,
)
from tests.support.builders import make_df
from tests.support.compare import assert_rows_equal, collect_rows


def brute_force_duplicates(documents: list[tuple], size: int) -> list[tuple]:
    shingle_sets = {
        doc_id: build_shingles(tokenize_words(text), size) for doc_id, text in documents
    }
    roots = brute_force_components(shingle_sets, similar)
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in documents
    ]


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_duplicates(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), size=4
    )
    assert not all(is_canonical for *_, is_canonical in expected)
    assert_rows_equal(queries.near_duplicate_documents(spark, sample_dir), expected)


def test_finds_all_links_near_threshold_with_small_tiles(without_broadcasts):
    original = generate_text("original", 120)
    long_text = generate_text("long", 60_000)
    cluster = [apply_random_edits(original, n, n % 5) for n in range(120)]
    chain = [generate_text("chain", 200)]
    for n in range(25):
        chain.append(apply_random_edits(chain[-1], n, 3))
    # The first text has 100 shingles; the other two share 80% and 79% of them.
    words = generate_text("edge", 104).split()
    boundary_texts = [" ".join(part) for part in (words, words[:84], words[21:])]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "a B",
        "A\tb ",
        "b a",
        "É",
        "é",
        long_text,
        long_text + " more",
        "x " * 9,
    ]
    documents = list(enumerate([*cluster, *chain, *boundary_texts, *edge_cases]))
    result_df = near_duplicates.find_near_duplicates(
        make_corpus_df(without_broadcasts, documents), tile_shingles=4_000
    )
    assert_rows_equal(result_df, brute_force_duplicates(documents, size=5))


@pytest.mark.parametrize("limit", [23, 47, 71])
def test_signatures_within_distance_limit_share_an_index_key(spark, limit):
    rng, pairs = random.Random(limit), []
    for distance in [limit, limit + 1] * 20:
        signature_a = [
            rng.getrandbits(CHUNK_SYMBOLS * SYMBOL_BITS) for _ in range(CHUNKS)
        ]
        signature_b = list(signature_a)
        # Mismatches spread evenly across the chunks are the worst case.
        for position, chunk in enumerate(rng.sample(range(CHUNKS), CHUNKS)):
            for symbol in rng.sample(
                range(CHUNK_SYMBOLS), len(range(position, distance, CHUNKS))
            ):
                signature_b[chunk] ^= (
                    rng.randrange(1, 2**SYMBOL_BITS) << symbol * SYMBOL_BITS
                )
        pairs.append((signature_a, signature_b))
    a, b = col("a"), col("b")
    shares_key = arrays_overlap(
        *(near_duplicates.index_keys(signature, limit) for signature in (a, b))
    )
    pairs_df = make_df(spark, "a array<bigint>, b array<bigint>", pairs)
    result_df = pairs_df.select(
        near_duplicates.signature_distance(a, b).alias("d"), shares_key.alias("meet")
    )
    assert set(collect_rows(result_df)) == {(limit, True), (limit + 1, False)}


def test_handles_null_and_duplicate_ids(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    documents = [
        (None, text),
        (4, text),
        (4, text),
        (5, text),
        (4, "x"),
        (None, other_text),
    ]
    documents_df = make_corpus_df(spark, documents)
    assert_rows_equal(
        near_duplicates.find_near_duplicates(documents_df).drop("n_shingles"),
        [(None, 4, False), *[(4, 4, True)] * 3, (5, 4, False), (None, None, True)],
    )
    deduped_df = near_duplicates.drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert_rows_equal(
        deduped_df, make_corpus_df(spark, [(4, text), (4, "x"), (None, other_text)])
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates.find_near_duplicates(make_corpus_df(spark, [])).isEmpty()
