"""Distributed union-find, implemented entirely with DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from callyield.llm.scratch import ScratchDirectory
from callyield.operators.joins import join_dimension


def find(
    df: DataFrame, roots: DataFrame, item_col: str = "item", output_col: str = "root"
) -> DataFrame:
    """Set `output_col` to the root of `item_col`. An item missing from `roots` is its own root."""
    lookup = roots.select("item", "root").toDF(item_col, "_root")
    joined = join_dimension(df, lookup, item_col)
    return joined.withColumn(output_col, coalesce("_root", item_col)).drop("_root")


def _compress_paths(parents: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Point every item of a materialized forest at its root. Each pass halves all path lengths."""
    while not find(parents, parents, "root", "above").filter("above <> root").isEmpty():
        parents = scratch.store_small(find(parents, parents, "root"), parents)
    return parents


def union(
    edges: DataFrame, scratch: ScratchDirectory, roots: DataFrame | None = None
) -> DataFrame:
    """Merge components connected by materialized (a, b) `edges`, starting from `roots` if given.

    Returns (item, root) for each item that is not the smallest in its component. Each pass attaches
    every root to its smallest neighbour, so two passes at least halve the number of linked roots.
    """
    while True:
        root_edges = (
            edges
            if roots is None
            else find(find(edges, roots, "a", "a"), roots, "b", "b")
        )
        oriented_edges = root_edges.filter("a <> b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        edges = scratch.store_small(oriented_edges.distinct(), edges)
        if edges.isEmpty():
            return edges.toDF("item", "root") if roots is None else roots
        parents = edges.groupBy("a").agg(F.min("b")).toDF("item", "root")
        new_roots = _compress_paths(scratch.store_small(parents, edges), scratch)
        if roots is not None:
            new_roots = scratch.store_small(
                find(roots, new_roots, "root").unionByName(new_roots), roots
            )
        roots = new_roots.select("item", "root")


def assign_component_ids(items: DataFrame, roots: DataFrame, id_col: str) -> DataFrame:
    """Add `component_id` to `items`: the minimum value of `id_col` in each item's component."""
    child_items = join_dimension(items.select("item", id_col), roots, "item", "inner")
    root_items = join_dimension(
        items.select(col("item").alias("root"), id_col),
        roots.select("root").distinct(),
        "root",
        "left_semi",
    )
    members = root_items.unionByName(child_items.select("root", id_col))
    component_ids = members.groupBy("root").agg(F.min(id_col).alias("component_id"))
    return (
        join_dimension(find(items, roots), component_ids, "root")
        .withColumn("component_id", coalesce("component_id", id_col))
        .drop("root")
    )
