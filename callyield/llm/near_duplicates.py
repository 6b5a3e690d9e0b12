"""Find near-duplicate documents with a multi-index Hamming join of b-bit MinHash signatures.

A signature stores 10 bits (one symbol) from each of 144 MinHash values. The distance between two
signatures is the number of symbols that differ. Signatures are split into 24 chunks of 6 symbols.
By the pigeonhole principle, a distance below 24 * (e + 1) leaves some chunk with at most e
mismatches. Each chunk is therefore indexed once per combination of e masked symbols, so all pairs
below that distance are guaranteed to share a bucket. They are then verified on their full shingle sets.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    bit_count,
    coalesce,
    col,
    flatten,
    lit,
    transform,
    xxhash64,
    zip_with,
)

from callyield.llm.corpus import document_key, join_texts, nest_with_document_key
from callyield.llm.linking import TILE_SHINGLES, Similarity, link_similar
from callyield.llm.scratch import ScratchDirectory, materialize_result
from callyield.llm.union_find import assign_component_ids
from callyield.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    list_column,
    map_texts,
    mix64,
    sizes_to_offsets,
)
from callyield.operators.joins import join_skewed

CHUNKS, CHUNK_SYMBOLS, SYMBOL_BITS = 24, 6, 10
_SYMBOLS = CHUNKS * CHUNK_SYMBOLS
_SYMBOL_MASK = 2**SYMBOL_BITS - 1
_SHIFTS = range(0, CHUNK_SYMBOLS * SYMBOL_BITS, SYMBOL_BITS)
_MULTIPLIERS = mix64(np.arange(_SYMBOLS, dtype=np.uint64)).astype(np.uint32) | 1
_MAX_FALSE_NEGATIVE_RATE = 1e-3


def distance_threshold(percent: int) -> int:
    """Return the maximum signature distance to search for a similarity threshold of `percent`.

    This is the largest distance covered by the fewest mismatches per chunk that give an acceptable
    false negative rate. For 80% it is 47, which is exceeded by one pair in 8,000 at exactly 80%
    similarity and by one in 30 million at 85%.
    """
    mismatch_prob = 1 - percent / 100
    distance_probs = [
        math.comb(_SYMBOLS, n)
        * mismatch_prob**n
        * (1 - mismatch_prob) ** (_SYMBOLS - n)
        for n in range(_SYMBOLS + 1)
    ]
    for threshold in range(CHUNKS - 1, _SYMBOLS, CHUNKS):
        if sum(distance_probs[threshold + 1 :]) <= _MAX_FALSE_NEGATIVE_RATE:
            return threshold
    raise ValueError(f"Signatures cannot tell a similarity of {percent}% from none")


def index_keys(signature: Column, max_distance: int) -> Column:
    """Return bucket keys such that any two signatures within `max_distance` share at least one."""
    masked_shifts = combinations(_SHIFTS, max_distance // CHUNKS)
    masks = [
        lit(sum(_SYMBOL_MASK << shift for shift in shifts)) for shifts in masked_shifts
    ]

    def build_chunk_keys(chunk: Column, chunk_index: Column) -> Column:
        return array(
            *(xxhash64(chunk_index, mask, chunk.bitwiseOR(mask)) for mask in masks)
        )

    return flatten(transform(signature, build_chunk_keys))


def signature_distance(first: Column, second: Column) -> Column:
    """Return the Hamming distance between two signatures, counted in symbols."""
    top_bits = sum(1 << shift + SYMBOL_BITS - 1 for shift in _SHIFTS)
    low_bits = sum(_SYMBOL_MASK << shift for shift in _SHIFTS) - top_bits

    def add_chunk_distance(acc: Column, diff_bits: Column) -> Column:
        # The sum carries into a symbol's top bit if any of its lower bits is set.
        mismatch_flags = (diff_bits.bitwiseAND(low_bits) + low_bits).bitwiseOR(
            diff_bits
        )
        return acc + bit_count(mismatch_flags.bitwiseAND(top_bits))

    return aggregate(
        zip_with(first, second, lambda a, b: a.bitwiseXOR(b)),
        lit(0),
        add_chunk_distance,
    )


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    words = TokenizedTexts(texts)
    word_hashes = words.hashes()
    shingle_hashes = ngram_hashes(word_hashes, size)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < size:
            yield ngram_hashes(word_hashes[start:end], max(end - start, 1))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - size + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]


def _compute_signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one row of signature chunks for each of the sets concatenated in `shingles`."""
    non_empty = sizes > 0
    values = shingles.astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1][non_empty]
    minima = np.zeros((len(sizes), _SYMBOLS), np.uint64)
    for symbol_index, multiplier in enumerate(_MULTIPLIERS):
        minima[non_empty, symbol_index] = np.minimum.reduceat(
            values * multiplier, starts
        )
    symbols = (mix64(minima) & _SYMBOL_MASK).reshape(-1, CHUNKS, CHUNK_SYMBOLS)
    return (symbols << np.array(_SHIFTS, np.uint64)).sum(axis=2)


def _compute_sketches(texts: pa.Array, size: int) -> list:
    sets = list(_shingle_sets(texts, size))
    sizes = np.array([len(shingles) for shingles in sets])
    chunks = _compute_signatures(np.concatenate(sets), sizes)
    digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
    return [
        sizes,
        digests,
        list_column(np.arange(len(sets) + 1) * CHUNKS, chunks.ravel()),
    ]


def _build_shingle_column(texts: pa.Array, size: int) -> list:
    sets = list(_shingle_sets(texts, size))
    return [
        list_column(
            sizes_to_offsets([len(shingles) for shingles in sets]), np.concatenate(sets)
        )
    ]


def _find_components(
    documents: DataFrame, shingle_words: int, percent: int, tile_shingles: int
) -> DataFrame:
    """Return (doc, n_shingles, component_id, kept) for each input row."""
    texts = documents.select(document_key(), "text")
    max_distance = distance_threshold(percent)
    similarity = Similarity(
        percent, lambda a, b: signature_distance(a, b) <= max_distance
    )

    def fetch_contents(candidates: DataFrame) -> DataFrame:
        candidate_texts = join_texts(
            texts, scratch.store(candidates.select("doc")), "doc", "left_semi"
        )
        deduplicated = candidate_texts.dropDuplicates(["doc"]).join(candidates, "doc")
        return map_texts(
            deduplicated,
            partial(_build_shingle_column, size=shingle_words),
            "content array<bigint>",
        )

    with ScratchDirectory(documents.sparkSession) as scratch:
        sketch_schema = "size bigint, digest binary, sketch array<bigint>"
        sketches = scratch.store(
            map_texts(
                texts, partial(_compute_sketches, size=shingle_words), sketch_schema
            )
        )
        distinct_sets = scratch.store_items(
            sketches.filter("size > 0")
            .groupBy("digest", "size")
            .agg(
                F.min("doc").alias("doc"),
                F.min("doc.doc_id").alias("first_id"),
                any_value("sketch").alias("sketch"),
            )
        )
        bucket_keys = index_keys(col("sketch"), max_distance)
        # Repartition: each small row explodes into over 100 keys, too many for one task per file split.
        n_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned = distinct_sets.repartition(n_partitions, "item")
        roots = link_similar(
            repartitioned,
            bucket_keys,
            fetch_contents,
            similarity,
            scratch,
            tile_shingles,
        )
        labels = assign_component_ids(
            distinct_sets.select("item", "digest", "first_id"), roots, "first_id"
        )
        component_id = coalesce("component_id", "doc.doc_id")
        return materialize_result(
            join_skewed(sketches, labels, "digest", "left").select(
                "doc",
                col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc.doc_id")).alias("kept"),
            )
        )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Group near-duplicates and return (doc_id, n_shingles, component_id, kept) for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set
    of `shingle_words`-word shingles; a shorter document forms a single shingle. Documents with a
    Jaccard similarity of at least `percent` are linked, and `component_id` is the smallest id in the
    connected component. The document with that id is marked `kept`.

    Texts that are null or have no words are never linked. Duplicate rows get the same result. A
    null id is kept only if its component has no non-null id.
    """
    components = _find_components(documents, shingle_words, percent, tile_shingles)
    return components.select("doc.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns.

    Kept rows are also deduplicated by id and text.
    """
    components = _find_components(documents, shingle_words, percent, TILE_SHINGLES)
    duplicate_keys = (
        components.groupBy("doc", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicate_keys = materialize_result(duplicate_keys.drop("count"))
    keyed_rows = nest_with_document_key(documents)
    deduplicated = join_texts(keyed_rows, duplicate_keys, "doc", "left_anti")
    if not (exact_duplicate_keys := duplicate_keys.filter("kept")).isEmpty():
        exact_duplicates = join_texts(
            keyed_rows, exact_duplicate_keys, "doc", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["doc"])
        )
    return deduplicated.select("row.*")
