"""Build connected components of similar sets from hash buckets, using only DataFrame operations.

Enumerating all pairs in a bucket would be quadratic in the size of a near-duplicate group. Instead:

1. The most central member of each bucket is chosen as its pivot and compared with all the others.
   This is linear and links most near-duplicates to their original.
2. A pivot's members may still span several components. Only cross-component pairs can change the
   result, so only those are compared, in tiles of bounded size.

No link is missed: two items in the same bucket are either compared or already connected. A large
group of dissimilar items that share buckets is still quadratic, but the work is spread across tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from callyield.llm.scratch import ScratchDirectory
from callyield.llm.union_find import find, union
from callyield.operators.joins import join_dimension, join_skewed

TILE_COLUMNS = ["pivot", "row", "column"]
TILE_SHINGLES = 128 * 1024
# Fixed cost added to each set's shingle count. It limits the number of tiny sets in a tile.
_SET_OVERHEAD = 64
# Sample one in _ITEMS_PER_PROBE items. A bucket with at least _HOT_BUCKET_PROBES samples is hot.
_ITEMS_PER_PROBE = 256
_HOT_BUCKET_PROBES = 4


@dataclass(frozen=True)
class Similarity:
    """Criteria for linking two items: their sketches are `close` and their sets meet the threshold."""

    percent: int
    close: Callable[[Column, Column], Column]
    shingles: Callable[[Column], Column] = lambda content: content

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be a percentage from 1 to 100")

    def sizes_allow(self, first: Column, second: Column) -> Column:
        sizes = [size(shingles).cast("bigint") for shingles in (first, second)]
        return 100 * least(*sizes) >= self.percent * greatest(*sizes)

    def reached(self, first: Column, second: Column) -> Column:
        """Check whether the Jaccard similarity is at least `percent`, using integer arithmetic."""
        intersection_size = size(first).cast("bigint") - size(
            array_except(first, second)
        )
        total_size = size(first).cast("bigint") + size(second)
        return (100 + self.percent) * intersection_size >= self.percent * total_size

    def links_in_tiles(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the roots (a, b) of similar items in the same tile but in different components.

        `queries` holds the members outside the main component, and `candidates` holds all members.
        """
        shingles = col("a.shingles"), col("b.shingles")
        is_linked = (
            expr("b.root = b.main OR a.root < b.root")
            & self.sizes_allow(*shingles)
            & self.close(col("a.sketch"), col("b.sketch"))
            & self.reached(*shingles)
        )
        pairs = queries.alias("a").join(candidates.alias("b"), TILE_COLUMNS)
        return pairs.filter(is_linked).select("a.root", "b.root").toDF("a", "b")


def _filter_shared_buckets(entries: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return the entries of multi-item buckets with each bucket's `count`, using a single shuffle.

    A hot bucket would overload one task. It is already known to have several items, so its entries
    skip the shuffle and get an estimated count. Counts only affect pivot selection.
    """
    sampled = entries.filter(pmod(xxhash64("item"), lit(_ITEMS_PER_PROBE)) == 0)
    hot_buckets = (
        sampled.groupBy("bucket").count().filter(col("count") >= _HOT_BUCKET_PROBES)
    )
    hot_buckets = scratch.store(
        hot_buckets.withColumn("count", col("count") * _ITEMS_PER_PROBE)
    )
    regular_entries = join_dimension(entries, hot_buckets, "bucket", "left_anti")
    with_counts = regular_entries.withColumn(
        "count", count("*").over(Window.partitionBy("bucket"))
    )
    hot_entries = join_dimension(entries, hot_buckets, "bucket", "inner")
    return with_counts.filter("count > 1").unionByName(hot_entries)


def _build_pivot_pairs(entries: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return the distinct (pivot, item) pairs of all multi-item buckets, including (pivot, pivot)."""
    centrality = F.sum("count").over(Window.partitionBy("item")).alias("centrality")
    members = scratch.store(
        _filter_shared_buckets(entries, scratch).select("bucket", "item", centrality)
    )
    pivot = F.max(struct("centrality", "item"))["item"].alias("pivot")
    with_pivots = join_skewed(members, members.groupBy("bucket").agg(pivot), "bucket")
    return scratch.store_small(with_pivots.select("pivot", "item").distinct(), members)


def _link_to_pivots(
    pivot_pairs: DataFrame, contents: DataFrame, similarity: Similarity
) -> DataFrame:
    items = contents.select("item", "sketch", "content")
    pivots = items.toDF("pivot", "pivot_sketch", "pivot_content")
    pairs = join_skewed(pivot_pairs.join(items, "item"), pivots, "pivot")
    shingle_exprs = (
        similarity.shingles(col(name)) for name in ("content", "pivot_content")
    )
    shingles = col("ours"), col("theirs")
    # Use a generator so each set is computed once, however often the filter references it.
    inlined_sets = inline(array(struct(*shingles)))
    return (
        pairs.filter(similarity.close(col("sketch"), col("pivot_sketch")))
        .withColumns(dict(zip(("ours", "theirs"), shingle_exprs)))
        .select("pivot", "item", inlined_sets.alias("ours", "theirs"))
        .filter(similarity.sizes_allow(*shingles) & similarity.reached(*shingles))
        .select("pivot", "item")
        .toDF("a", "b")
    )


def _find_unresolved_members(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Return the members of pivot groups that span several components.

    Adds each group's largest component (`main`) and the dimensions of its tile grid.
    """
    load = F.sum(col("size") + _SET_OVERHEAD).alias("load")
    tile_grids = (
        members.groupBy("pivot", "root")
        .agg(load)
        .groupBy("pivot")
        .agg(
            F.max(struct("load", "root"))["root"].alias("main"),
            ceil((F.sum("load") - F.max("load")) / tile_shingles).alias("n_rows"),
            ceil(F.sum("load") / tile_shingles).alias("n_columns"),
        )
    )
    return join_skewed(members, tile_grids.filter("n_rows > 0"), "pivot")


def _link_across_components(
    members: DataFrame, contents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare each member outside the main component with the members of all other components."""
    items = contents.select("item", "sketch", "content")
    members = members.join(items, "item").withColumn(
        "shingles", similarity.shingles(col("content"))
    )

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return df.select(
            *("pivot", "root", "main", "sketch", "shingles"),
            pmod(xxhash64("item"), col(f"n_{hashed_axis}s")).alias(hashed_axis),
            explode(sequence(lit(0), col(f"n_{replicated_axis}s") - 1)).alias(
                replicated_axis
            ),
        )

    queries = assign_tiles(members.filter("root <> main"), "row", "column")
    return similarity.links_in_tiles(queries, assign_tiles(members, "column", "row"))


def link_similar(
    items: DataFrame,
    bucket_keys: Column,
    fetch_contents: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    scratch: ScratchDirectory,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Link similar items that share a bucket and return the connected components as (item, root).

    `items` has a unique `item` and a small `sketch`, and `bucket_keys` gives each row's buckets.
    Only rows that share a bucket are passed to `fetch_contents`. It must add `content`, from which
    `similarity.shingles` builds the set to compare, and that set's approximate `size`. It may also
    extend `sketch` for use by `similarity.close`.
    """
    pivot_pairs = _build_pivot_pairs(
        items.select("item", explode(bucket_keys).alias("bucket")), scratch
    )
    candidates = scratch.store(
        join_dimension(items, pivot_pairs.select("item"), "item", "left_semi")
    )
    contents = scratch.store(
        fetch_contents(candidates).select("item", "sketch", "content", "size")
    )
    pivot_pairs = pivot_pairs.filter("pivot <> item")
    roots = union(
        scratch.store(_link_to_pivots(pivot_pairs, contents, similarity)), scratch
    )

    members = find(pivot_pairs, roots).join(contents.select("item", "size"), "item")
    members = scratch.store_small(members, pivot_pairs)
    unresolved = scratch.store_small(
        _find_unresolved_members(members, tile_shingles), members
    )
    return union(
        scratch.store(_link_across_components(unresolved, contents, similarity)),
        scratch,
        roots,
    )
