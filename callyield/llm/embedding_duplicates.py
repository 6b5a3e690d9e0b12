"""Find near-duplicate embeddings by exact comparison within the leaves of a projection forest.

Identical vectors are deduplicated first, and oversized leaves are split into tiles. Pairs are never
shuffled: each tile emits one row per linked vector, with its link count and a single partner that
is sufficient to recover its connected component.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from callyield.llm.projection_forest import Forest
from callyield.llm.scratch import ScratchDirectory, materialize_result
from callyield.llm.union_find import assign_component_ids, union
from callyield.llm.words import list_column, sizes_to_offsets
from callyield.operators.joins import join_dimension
from callyield.session import distribute_package

_LINK_SCHEMA = "item bigint, n_links bigint, partner bigint"


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: (F.abs(value) < float("inf")).eqNullSafe(True)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_leaves(vectors: DataFrame, forest: Forest) -> DataFrame:
    def append_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["embedding"].value_lengths().to_numpy()
            for same_dim_batch in (
                batch.filter(dimensions == n) for n in np.unique(dimensions)
            ):
                rows, leaves = forest.leaves(
                    _normalize_vectors(same_dim_batch["embedding"])
                )
                column = list_column(sizes_to_offsets(np.bincount(rows)), leaves)
                yield same_dim_batch.append_column("leaves", column)

    with_leaves = vectors.withColumn("leaves", lit(None).cast("array<bigint>"))
    return vectors.mapInArrow(append_leaves, with_leaves.schema)


def _assign_tiles(
    vectors: DataFrame, block_size: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return one row per (vector, tile). A tile is a leaf, or a pair of blocks in a large leaf."""
    exploded = vectors.withColumn("leaf", explode("leaves"))
    leaf_sizes = exploded.groupBy("leaf").agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    n_blocks = coalesce("n_blocks", lit(1))
    return (
        join_dimension(
            exploded, scratch.store(leaf_sizes.filter("n_blocks > 1")), "leaf"
        )
        .withColumn("block", pmod(xxhash64("item"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("n_blocks", "other")
    )


def _deduplicate_leaf_pairs(
    leaf: int, pairs: np.ndarray, leaves: pa.ListArray
) -> np.ndarray:
    """Drop row pairs that also share a leaf with a smaller id, so each pair is counted once."""
    ids = leaves.flatten().to_numpy()
    rows = leaves.value_parent_indices().to_numpy()
    rows, (unique_ids, codes) = rows[ids < leaf], np.unique(
        ids[ids < leaf], return_inverse=True
    )
    memberships = rows * len(unique_ids) + codes
    n_earlier = np.bincount(rows, minlength=len(leaves))
    offsets = sizes_to_offsets(n_earlier)
    for step in range(n_earlier.max()):
        pending = np.flatnonzero(n_earlier[pairs[0]] > step)
        left, right = pairs[:, pending]
        is_duplicate = np.isin(
            right * len(unique_ids) + codes[offsets[left] + step], memberships
        )
        pairs = np.delete(pairs, pending[is_duplicate], axis=1)
    return pairs


def _find_local_roots(pairs: np.ndarray, n_rows: int) -> np.ndarray:
    roots = np.arange(n_rows)
    while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        pairs = roots[pairs]
    return roots


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("item")
    leaf, low, high = (tile[name][0].as_py() for name in ("leaf", "low", "high"))
    items, copies, blocks = (
        tile[name].to_numpy() for name in ("item", "copies", "block")
    )
    vectors = _normalize_vectors(tile["embedding"].combine_chunks())
    rows = np.flatnonzero(blocks == low)
    columns = np.flatnonzero(blocks == high)
    is_similar = vectors[rows] @ vectors[columns].T >= threshold
    left, right = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
    pairs = np.stack([rows[left], columns[right]])
    pairs = _deduplicate_leaf_pairs(leaf, pairs, tile["leaves"].combine_chunks())
    n_links = np.bincount(
        pairs.ravel(), copies[pairs[::-1].ravel()], len(items)
    ).astype(np.int64)
    partners = items[_find_local_roots(pairs, len(items))]
    return pa.table({"item": items, "n_links": n_links, "partner": partners}).filter(
        n_links > 0
    )


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    leaf_size: int = 1024,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding) row.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold`. A
    pair at the threshold is found with probability at least `recall`, which rises with similarity.
    `n_links` counts the other directly linked rows. `component_id` is the smallest id in the
    connected component, and the row with that id is marked `kept`.

    Null, empty and zero vectors, and those with null or non-finite values, are never linked.
    Vectors of different dimensions are not linked to each other. Duplicate rows are linked to each
    other. A null id is kept only if its component has no non-null id.
    """
    distribute_package(embeddings.sparkSession)
    embedding = col("embedding")
    digest_parts = (
        xxhash64(lit(name), embedding).alias(name) for name in ("high", "low")
    )
    digest = when(_is_finite_nonzero(embedding), struct(*digest_parts)).alias("digest")
    hashed = embeddings.select("vec_id", "embedding", digest)
    with ScratchDirectory(embeddings.sparkSession) as scratch:
        vectors = scratch.store_items(
            hashed.dropna(subset="digest")
            .groupBy("digest", "embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        )
        forest = Forest.sized_for(vectors.count(), leaf_size, threshold, recall)
        with_leaves = scratch.store(
            _assign_leaves(vectors.drop("digest", "first_id"), forest)
        )
        links = scratch.store(
            _assign_tiles(with_leaves, 2 * leaf_size, scratch)
            .groupBy("leaf", "low", "high")
            .applyInArrow(lambda tile: _compare_tile(tile, threshold), _LINK_SCHEMA)
        )
        roots = union(links.select("item", "partner").toDF("a", "b"), scratch)
        link_counts = links.groupBy("item").agg(F.sum("n_links").alias("n_unequal"))
        labels = assign_component_ids(vectors.drop("embedding"), roots, "first_id")
        labels = scratch.store(join_dimension(labels, link_counts, "item"))
        component_id = coalesce("component_id", "vec_id")
        return materialize_result(
            join_dimension(hashed, labels, "digest").select(
                "vec_id",
                (zeroifnull("n_unequal") + zeroifnull(col("copies") - 1)).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )
