"""Line sketching and comparison, implemented both in native Spark SQL and in NumPy on the executors.

These are the only line deduplication steps that process every shingle, so they dominate its cost.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    encode,
    explode,
    expr,
    greatest,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from callyield.llm.line_hashes import are_similar, band_keys, find_similar_indices
from callyield.llm.linking import TILE_COLUMNS, Similarity
from callyield.llm.words import map_texts

DIGEST_COLUMNS = ["digest_high", "digest_low"]
_BINS_PER_ROW = 8
_BITMAP_WORDS = 32
# Every bin's filter runs on every shingle. By default, codegen makes each one a separate method call.
INLINE_AGGREGATES_CONF = {
    "spark.sql.codegen.aggregate.splitAggregateFunc.enabled": "false"
}


def _shingle_starts(encoded: Column, n_bytes: int, width: int) -> Column:
    """Return shingle start positions in a line encoded with `width` bytes per character.

    A variable-width encoding such as UTF-8 would require scanning the line.
    """
    return sequence(lit(1), greatest(length(encoded) - n_bytes + 1, lit(1)), lit(width))


def _hash_shingles(line: Column, size: int) -> Column:
    def hash_encoded(encoded: Column) -> Column:
        starts = _shingle_starts(encoded, 4 * size, width=4)
        return transform(
            starts, lambda start: xxhash64(substring(encoded, start, 4 * size))
        )

    return transform(array(encode(line, "UTF-32")), hash_encoded)[0]


def _aggregate_by_bin(
    lines: DataFrame, size: int, width: int, n_bins: int, agg_expr: str
) -> DataFrame:
    """Bin the shingles of each encoded line (`wide`) by `hash` and evaluate `agg_expr` per bin.

    The lines are already partitioned by digest, so the exploded shingles are aggregated without a
    shuffle. The FILTER clauses ensure that each shingle updates only one aggregate value.
    """
    encoded, n_bytes = col("wide"), width * size
    bin_aggs = (
        expr(f"{agg_expr} FILTER (WHERE bin = {n}) AS bin_{n}") for n in range(n_bins)
    )
    return (
        lines.withColumn("start", explode(_shingle_starts(encoded, n_bytes, width)))
        .select(
            *DIGEST_COLUMNS,
            xxhash64(substring(encoded, "start", n_bytes)).alias("hash"),
        )
        .withColumn("bin", shiftright(col("hash").bitwiseAND(2**32 - 1) * n_bins, 32))
        .groupBy(DIGEST_COLUMNS)
        .agg(*bin_aggs)
    )


def sql_sketches(
    lines: DataFrame, shingle_chars: int, bands: int, band_rows: int
) -> DataFrame:
    """Return each distinct line's digest and a `sketch` with one key per LSH band, using Spark SQL.

    Uses one-permutation MinHash: every shingle is hashed once, and each signature row is the minimum
    hash in one bin. A band with several empty bins also includes the rows of the next band, so that
    it stays selective for short lines. The rare characters outside the Basic Multilingual Plane
    count as two characters here, but not during verification.
    """

    def get_band_minima(band: int) -> list[Column]:
        return [
            col(f"bin_{band % bands * band_rows + row}") for row in range(band_rows)
        ]

    def build_band_key(band: int) -> Column:
        salt, minima = lit(band), get_band_minima(band)
        n_empty = sum(row.isNull().cast("int") for row in minima)
        extended_key = when(
            n_empty > 1, xxhash64(salt, *minima, *get_band_minima(band + 1))
        )
        # xxhash64 skips nulls, so the key is zero when all of its bins are empty.
        return extended_key.otherwise(xxhash64(salt, *minima)).bitwiseXOR(
            xxhash64(salt)
        )

    distinct_lines = lines.groupBy(DIGEST_COLUMNS).agg(
        encode(any_value("line"), "UTF-16BE").alias("wide")
    )
    signatures = _aggregate_by_bin(
        distinct_lines, shingle_chars, 2, bands * band_rows, "min(hash)"
    )
    sketch = array_remove(array(*map(build_band_key, range(bands))), 0)
    return signatures.select(*DIGEST_COLUMNS, sketch.alias("sketch"))


def with_bitmaps(lines: DataFrame, shingle_chars: int) -> DataFrame:
    """Extend each distinct line's `sketch` with a bitmap in which every shingle sets one bit."""
    encoded_lines = lines.select(
        *DIGEST_COLUMNS, encode("content", "UTF-32").alias("wide")
    )
    agg_expr = "bit_or(shiftleft(1L, int(shiftrightunsigned(hash, 58))))"
    bitmap_words = (coalesce(f"bin_{n}", lit(0)) for n in range(_BITMAP_WORDS))
    bitmaps = _aggregate_by_bin(
        encoded_lines, shingle_chars, 4, _BITMAP_WORDS, agg_expr
    ).select(*DIGEST_COLUMNS, array(*bitmap_words).alias("bitmap"))
    max_shingles = greatest(length("content") - shingle_chars + 1, lit(1)).cast(
        "bigint"
    )
    sketch = struct(
        col("sketch").alias("bands"), "bitmap", max_shingles.alias("max_shingles")
    )
    return (
        lines.join(bitmaps, DIGEST_COLUMNS).withColumn("sketch", sketch).drop("bitmap")
    )


def sql_similarity(percent: int, shingle_chars: int) -> Similarity:
    """Build a `Similarity` that compares arrays of shingle hashes in Spark SQL.

    Lines are linked if they share a band and their Jaccard similarity is at least `percent`.

    Requires sketches from `with_bitmaps`. Each bit that differs between two bitmaps implies a shingle
    found in only one line, so pairs with too many differing bits are pruned without false negatives.
    """

    def is_candidate_pair(first: Column, second: Column) -> Column:
        bit_counts = zip_with(
            first.bitmap, second.bitmap, lambda a, b: bit_count(a.bitwiseXOR(b))
        )
        hamming_distance = aggregate(bit_counts, lit(0), lambda acc, count: acc + count)
        max_total_size = first.max_shingles + second.max_shingles
        may_match = (100 + percent) * hamming_distance <= (
            100 - percent
        ) * max_total_size
        return arrays_overlap(first.bands, second.bands) & may_match

    def build_shingle_set(line: Column) -> Column:
        return array_distinct(_hash_shingles(line, shingle_chars))

    return Similarity(percent, is_candidate_pair, build_shingle_set)


def numpy_sketches(
    lines: DataFrame, shingle_chars: int, bands: int, band_rows: int
) -> DataFrame:
    """Return each distinct line's digest and a `sketch` with one key per LSH band, using NumPy."""
    return map_texts(
        lines.groupBy(DIGEST_COLUMNS).agg(any_value("line").alias("text")),
        lambda texts: [band_keys(texts, shingle_chars, bands, band_rows)],
        "sketch array<bigint>",
    )


def _find_tile_links(
    queries: list[dict], candidates: list[dict], size: int, percent: int
) -> set[tuple]:
    texts = ([member["line"] for member in side] for side in (queries, candidates))
    links = set()
    for query, match_indices in zip(
        queries, find_similar_indices(*texts, size, percent)
    ):
        keys = set(query["sketch"])
        roots = {
            candidates[i]["root"]
            for i in match_indices
            if not keys.isdisjoint(candidates[i]["sketch"])
        }
        links.update((query["root"], root) for root in roots - {query["root"]})
    return links


@dataclass(frozen=True, kw_only=True)
class _TextSimilarity(Similarity):
    """A `Similarity` that shuffles lines as text and builds their shingle sets only inside tasks.

    The text is an eighth of the size of its shingle set.
    """

    shingle_chars: int

    def sizes_allow(self, first: Column, second: Column) -> Column:
        """Skip the size filter, since a long, repetitive line can have few distinct shingles."""
        return lit(True)

    def reached(self, first: Column, second: Column) -> Column:
        size, percent = self.shingle_chars, self.percent

        @arrow_udf("boolean")
        def verify(first_texts: pa.Array, second_texts: pa.Array) -> pa.Array:
            return are_similar(first_texts, second_texts, size, percent)

        return verify(first, second)

    def links_in_tiles(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Collect each tile, which is bounded in size, into one row and return only its links."""
        size, percent = self.shingle_chars, self.percent

        def compare_tiles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tile_queries, tile_candidates in zip(
                    batch["strays"], batch["others"]
                ):
                    if links := _find_tile_links(
                        tile_queries.as_py(), tile_candidates.as_py(), size, percent
                    ):
                        yield pa.record_batch(
                            [list(endpoints) for endpoints in zip(*links)], ["a", "b"]
                        )

        line = col("shingles").cast("binary").alias("line")
        members = collect_list(struct("root", "sketch", line))
        queries = queries.groupBy(TILE_COLUMNS).agg(members.alias("strays"))
        candidates = candidates.groupBy(TILE_COLUMNS).agg(members.alias("others"))
        return queries.join(candidates, TILE_COLUMNS).mapInArrow(
            compare_tiles, "a bigint, b bigint"
        )


def numpy_similarity(percent: int, shingle_chars: int) -> Similarity:
    """Build a `Similarity` that compares line texts with NumPy.

    Lines are linked if they share a band and their Jaccard similarity is at least `percent`.
    """
    return _TextSimilarity(percent, arrays_overlap, shingle_chars=shingle_chars)
