"""Detect benchmark contamination in training documents with winnowing (Schleimer et al., 2003).

The k-gram with the minimum hash in each sliding window of words is selected as a fingerprint, so
two texts that share a full window select the same fingerprint at the same offset within it.
Documents and benchmark items are joined on fingerprint, and each match is extended word by word in
both directions to check whether it covers a window. There are no false negatives.

A Bloom filter of the benchmark fingerprints drops almost all non-matching ones before the join.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    inline,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from callyield.llm.bloom import BloomFilter
from callyield.llm.corpus import document_key, join_texts, nest_with_document_key
from callyield.llm.scratch import ScratchDirectory, materialize_result
from callyield.llm.words import (
    ALPHANUMERIC_UNCASED_TABLE,
    TokenizedTexts,
    ngram_hashes,
    list_column,
    map_texts,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from callyield.operators.joins import join_dimension

_FILTER_ERROR_RATE = 1e-4
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_SEED_FIELDS = {
    "fingerprint": "bigint",
    "window": "bigint",
    "start": "bigint",
    "end": "bigint",
    "before": "array<bigint>",
    "after": "array<bigint>",
}
_SEED_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in _SEED_FIELDS.items()
)
_WINNOWED_SCHEMA = f"n_words bigint, seeds array<struct<{_SEED_SCHEMA}>>"


def _kgram_size(window: int | np.ndarray) -> int | np.ndarray:
    """Return 3/5 of the window: long enough to be selective, short enough for several to fit."""
    return (3 * window + 4) // 5


def _winnow(
    words: TokenizedTexts, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and fingerprint of each window's min-hash k-gram (leftmost on ties)."""
    k = _kgram_size(window)
    kgrams = ngram_hashes(hashes, k)
    sort_keys = kgrams & ~_LOW_32_BITS_MASK | np.arange(len(kgrams), dtype=np.uint64)
    for _ in range(window - k):
        sort_keys = np.minimum(sort_keys[:-1], sort_keys[1:])
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
    )
    positions = (sort_keys[window_starts] & _LOW_32_BITS_MASK).view(np.int64)
    positions = positions[np.diff(positions, prepend=-1) > 0]
    return positions, mix64(kgrams[positions] + window)


def _extract_seeds(
    texts: pa.Array, windows: list[int], bloom: BloomFilter | None = None
) -> list:
    """Return each text's word count and seeds (fingerprints plus context for match extension).

    Benchmark items use the largest of `windows` that fits their length. Documents use every window
    size and keep only the fingerprints that pass the `bloom` filter.
    """
    words = TokenizedTexts(texts, ALPHANUMERIC_UNCASED_TABLE)
    hashes, text_ids = words.hashes(), words.owners()
    selected = [np.empty((3, 0), np.int64)]
    for window in windows:
        positions, fingerprints = _winnow(words, hashes, window)
        if bloom is None:
            mask = np.minimum(words.counts[text_ids[positions]], max(windows)) == window
        else:
            mask = bloom.matches(fingerprints)
        positions = positions[mask]
        fingerprints = fingerprints[mask].view(np.int64)
        selected.append(
            np.stack([positions, fingerprints, np.full(len(positions), window)])
        )
    selected = np.hstack(selected)
    starts, fingerprints, window = selected[:, selected[0].argsort(kind="stable")]
    ends = starts + _kgram_size(window)
    text_starts = words.offsets[text_ids[starts]]
    text_ends = words.offsets[text_ids[starts] + 1]

    def slice_hashes(low: np.ndarray, high: np.ndarray) -> pa.Array:
        return list_column(
            sizes_to_offsets(high - low), hashes[concat_ranges(low, high - low)]
        )

    before = slice_hashes(np.maximum(ends - window, text_starts), starts)
    after = slice_hashes(ends, np.minimum(starts + window, text_ends))
    fields = [
        fingerprints,
        window,
        starts - text_starts,
        ends - text_starts,
        before,
        after,
    ]
    seeds = pa.StructArray.from_arrays(fields, list(_SEED_FIELDS))
    return [words.counts, list_column(starts.searchsorted(words.offsets), seeds)]


def _build_fingerprint_filter(seeds: DataFrame, n_seeds: int) -> BloomFilter:
    def build_partial_filter(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bloom = BloomFilter(n_seeds, _FILTER_ERROR_RATE)
        for batch in batches:
            bloom.add(batch["fingerprint"].to_numpy().view(np.uint64))
        cells = np.flatnonzero(bloom.bits).astype(np.int32)
        yield pa.record_batch({"cell": cells, "bits": bloom.bits[cells].view(np.int8)})

    partials = seeds.select("fingerprint").mapInArrow(
        build_partial_filter, "cell int, bits tinyint"
    )
    cells, bits = partials.groupBy("cell").agg(bit_or("bits")).toArrow().columns
    merged = BloomFilter(n_seeds, _FILTER_ERROR_RATE)
    merged.bits[cells.to_numpy()] = bits.to_numpy().view(np.uint8)
    return merged


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return array_position(array_append(is_equal, False), False) - 1


def _find_matching_spans(winnowed: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Return (doc, item_id, span) for each fingerprint match that extends to at least a window."""
    lookup = item_seeds.selectExpr(
        "fingerprint", "item_id", "before AS item_before", "after AS item_after"
    )
    hits = join_dimension(
        winnowed.select("doc", inline("seeds")), lookup, "fingerprint", "inner"
    )
    start = col("start") - _common_prefix_length(
        reverse("before"), reverse("item_before")
    )
    end = col("end") + _common_prefix_length(col("after"), col("item_after"))
    span = struct(start.alias("start"), end.alias("end")).alias("span")
    return hits.filter(end - start >= col("window")).select("doc", "item_id", span)


def _aggregate_overlaps(spans: DataFrame) -> DataFrame:
    """Collect the matched item ids and merge the spans for each document."""
    covered = transform(
        collect_set("span"), lambda span: sequence(span.start, span.end - 1)
    )
    aggregated = spans.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        sort_array(array_distinct(flatten(covered))).alias("hit"),
    )
    next_positions = transform("hit", lambda position: position + 1)
    merged = zip_with(
        array_except("hit", next_positions),
        array_except(next_positions, "hit"),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    n_hit = size("hit").cast("bigint").alias("n_hit")
    return aggregated.select("doc", n_hit, "item_ids", merged.alias("spans"))


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int, percent: int
) -> DataFrame:
    with ScratchDirectory(documents.sparkSession) as scratch:
        window_sizes = list(range(1, window + 1))
        items = benchmark.select("item_id", "text")
        items = map_texts(
            items, lambda chunk: _extract_seeds(chunk, window_sizes), _WINNOWED_SCHEMA
        )
        item_seeds = scratch.store(
            items.select("item_id", inline("seeds")).drop("start", "end").distinct()
        )
        n_seeds, windows = item_seeds.agg(count("*"), collect_set("window")).first()
        bloom = documents.sparkSession.sparkContext.broadcast(
            _build_fingerprint_filter(item_seeds, n_seeds)
        )
        texts = documents.select(document_key(), "text")
        winnowed = scratch.store(
            map_texts(
                texts,
                lambda chunk: _extract_seeds(chunk, windows, bloom.value),
                _WINNOWED_SCHEMA,
            )
        )
        overlaps = scratch.store(
            _aggregate_overlaps(_find_matching_spans(winnowed, item_seeds))
        )
        n_hit = zeroifnull("n_hit")
        return materialize_result(
            join_dimension(winnowed, overlaps, "doc").select(
                "doc",
                "n_words",
                n_hit.alias("n_hit"),
                *(
                    coalesce(name, array()).alias(name)
                    for name in ("item_ids", "spans")
                ),
                ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias(
                    "contaminated"
                ),
            )
        )


def compute_benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, item_ids, spans, contaminated) for each input row.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is
    `window` consecutive words of a `benchmark` item (item_id, text), or the whole item if shorter.
    A document word is a hit if it falls within any occurrence of a window. `spans` holds the hits
    as zero-based, end-exclusive ranges of word positions. A document is `contaminated` if it has
    at least one hit and at least `percent` percent of its words are hits.

    Null texts have no words. Items with a null id produce hits but are omitted from `item_ids`.
    Duplicate documents get the same result, and duplicate items count once.
    """
    overlaps = _compute_contamination(documents, benchmark, window, percent)
    return overlaps.select("doc.doc_id", *overlaps.columns[1:])


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Drop rows that `compute_benchmark_overlap` flags as contaminated, preserving all columns."""
    overlaps = _compute_contamination(documents, benchmark, window, percent)
    contaminated = materialize_result(
        overlaps.filter("contaminated").select("doc").distinct()
    )
    return join_texts(
        nest_with_document_key(documents), contaminated, "doc", "left_anti"
    ).select("row.*")
