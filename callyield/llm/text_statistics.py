"""Document-level statistics for detecting low-quality text in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from callyield.llm.words import TokenizedTexts, ngram_hashes, iter_chunk_slices
from callyield.session import distribute_package

_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": b".,;:'\"()-",
    "symbol_share": b"!#$%&*+/<=>?@[\\]^_`{|}~",
    "line_break_share": b"\n",
    "letter_share": string.ascii_letters.encode() + bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [[n in members for members in _BYTE_CLASSES.values()] for n in range(256)]
)
_HASH_BITS = 40

STATISTICS = (
    "n_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "byte_entropy",
    *_BYTE_CLASSES,
)


def _compute_repetition_counts(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's total hash count, distinct hash count and maximum hash frequency."""
    keys = text_indices.astype(np.uint64) << _HASH_BITS | hashes >> 64 - _HASH_BITS
    keys, counts = np.unique(keys, return_counts=True)
    key_text_indices = (keys >> _HASH_BITS).astype(np.int64)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, key_text_indices, counts)
    return np.stack(
        [
            np.bincount(key_text_indices, counts, n_texts),
            np.bincount(key_text_indices, None, n_texts),
            max_counts,
        ]
    )


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    words = TokenizedTexts(texts)
    text_indices = words.owners()
    hashes = words.hashes()
    n_texts = len(texts)
    _, n_distinct, max_counts = _compute_repetition_counts(
        text_indices, hashes, n_texts
    )
    same_text = text_indices[:-2] == text_indices[2:]
    trigram_counts = _compute_repetition_counts(
        text_indices[2:][same_text], ngram_hashes(hashes, 3)[same_text], n_texts
    )
    length_features = (words.lengths, words.lengths <= 3, words.lengths > 20)
    word_totals = [
        *(np.bincount(text_indices, feature, n_texts) for feature in length_features),
        n_distinct,
        max_counts,
    ]

    bytes_per_text = np.split(np.frombuffer(words.raw, np.uint8), words.text_starts)[
        1:-1
    ]
    histograms = np.stack(
        [np.bincount(text_bytes[1:], minlength=256) for text_bytes in bytes_per_text]
    )
    byte_probs = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    return np.column_stack(
        [
            words.counts,
            *(total / np.maximum(words.counts, 1) for total in word_totals),
            (trigram_counts[0] - trigram_counts[1]) / np.maximum(trigram_counts[0], 1),
            -(byte_probs * np.log2(np.where(byte_probs > 0, byte_probs, 1))).sum(
                axis=1
            ),
            byte_probs @ _BYTE_CLASS_MASKS,
        ]
    )


def text_statistics(text: Column) -> Column:
    """Return `STATISTICS` as a struct of doubles. Lengths are in bytes. Null counts as empty."""
    distribute_package(SparkSession.active())

    @arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        statistics = np.vstack(
            [_compute_statistics(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )
        return pa.StructArray.from_arrays(list(statistics.T), STATISTICS)

    # Mark the UDF nondeterministic so the optimizer won't inline it in every filter on its result.
    return statistics_udf.asNondeterministic()(text)
