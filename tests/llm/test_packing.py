"""Tests for sequence packing: exact token id round trips and cutting-stock solution quality."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from callyield.llm import queries
from callyield.llm.cutting_stock import solve_cutting_stock, solve_lp_relaxation
from callyield.llm.packing import pack_documents, padded_sequences
from tests.llm.support import make_corpus_df, generate_text, read_table_rows
from tests.support.compare import assert_rows_equal, collect_rows


def compute_expected_pieces(
    documents: list[tuple], tokenizer_path: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in documents:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(token_ids), capacity):
            piece = token_ids[start : start + capacity]
            pieces.append((doc_id, start, len(piece), piece.tobytes(), len(token_ids)))
    return pieces


def get_validated_sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(pieces, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def test_query_packs_every_token_once_with_low_padding(spark, sample_dir):
    documents = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = compute_expected_pieces(documents, queries.vocabulary_path(), 4096)
    pieces = queries.packed_pieces(spark, sample_dir).toArrow()
    assert_rows_equal(
        collect_rows(pieces, "doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        [
            (*span, zlib.crc32(token_ids), doc_tokens)
            for *span, token_ids, doc_tokens in expected
        ],
    )
    lengths = get_validated_sequence_lengths(pieces)
    assert max(lengths) <= 4096 and sum(lengths) / (4096 * len(lengths)) > 0.985


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_for_edge_case_texts(without_broadcasts, vocabulary):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    rng = random.Random(2)
    fragments = [
        *"aΣé'st1 \n\t\x0b\x1c\x85\xa0\u0301\u2028😀\x00",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(200)]
    edge_cases = [
        None,
        "",
        " ",
        "a " * 63,
        "a " * 64,
        generate_text(1, 5_000),
        "x" * 20_000,
    ]
    documents = [
        *enumerate(texts + edge_cases),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    pieces_df = pack_documents(
        make_corpus_df(without_broadcasts, documents),
        tokenizer_path,
        2,
        64,
        size_classes=24,
    )
    assert_rows_equal(
        pieces_df.drop("sequence_id", "offset"),
        compute_expected_pieces(documents, tokenizer_path, 64),
    )
    assert max(get_validated_sequence_lengths(pieces_df)) <= 64

    sequence_bytes = defaultdict(bytes)
    for sequence_id, _, token_ids in sorted(
        collect_rows(pieces_df, "sequence_id", "offset", "ids")
    ):
        sequence_bytes[sequence_id] += token_ids
    for sequence_id, token_ids, n_tokens, *_ in collect_rows(
        padded_sequences(pieces_df, pad_id=9, capacity=64)
    ):
        assert token_ids == sequence_bytes[sequence_id] + b"\x09\0\0\0" * (
            0 if n_tokens.bit_count() == 1 else 64 - n_tokens
        )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        make_corpus_df(spark, []), queries.vocabulary_path(), 2
    ).isEmpty()


def test_lp_relaxation_reaches_known_optimum():
    _, pattern_counts = solve_lp_relaxation(
        np.array([14, 31, 36, 45]), np.array([211, 395, 610, 97]), 100
    )
    assert pattern_counts.sum() == pytest.approx(452.25)


def test_cutting_stock_beats_first_fit_decreasing_worst_case():
    # First-fit decreasing would need 11 bins for every 9 in the optimal solution.
    histogram = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert sum(solve_cutting_stock(histogram, 100).values()) <= 9 * 10**9 + 1


@pytest.mark.parametrize("seed", range(12))
def test_patterns_fit_capacity_and_match_histogram(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 150)
    histogram = {rng.randint(1, capacity): rng.randint(1, 10**seed) for _ in range(60)}
    packed_counts = Counter()
    for pattern, n_bins in solve_cutting_stock(histogram, capacity).items():
        assert 0 < sum(size * n_pieces for size, n_pieces in pattern) <= capacity
        packed_counts.update({size: n_pieces * n_bins for size, n_pieces in pattern})
    assert packed_counts == histogram
