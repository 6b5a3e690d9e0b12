"""Graph algorithms that traverse paths of any length in a logarithmic number of joins."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from callyield.operators.joins import join_skewed
from callyield.session import materialize, materialize_table


def _materialize_with_counts(
    df: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize `df`, and in the same job count the rows that match each condition."""
    observation = Observation()
    metrics = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return materialize_table(df.observe(observation, *metrics)), observation.get


def _node_pointer(depth: int, done: Column) -> Column:
    return struct(
        col("id").alias("root"),
        lit(depth).cast("bigint").alias("depth"),
        col("label").alias("root_label"),
        done.alias("done"),
    )


def find_roots(nodes: DataFrame) -> DataFrame:
    """Follow `parent` links from every row of (id, parent, label) to its root.

    A root's parent is null or matches no id. Returns (id, root, depth, root_label), where the
    last three are null for a node that leads into a cycle.

    Uses pointer jumping: every iteration doubles the distance covered by each unresolved node. If
    an iteration resolves no nodes, the remaining ones can never reach a root.
    """
    nodes = materialize_table(nodes)
    has_parent = col("parent").isNotNull()
    done = col("done")
    self_pointer = _node_pointer(0, done=lit(True))
    parents = nodes.select("id", _node_pointer(1, done=~has_parent)).toDF(
        "parent", "jump"
    )
    parentless = (
        nodes.filter(~has_parent)
        .withColumn("jump", self_pointer)
        .select("id", "jump.*")
    )
    active = (
        join_skewed(nodes.filter(has_parent), parents, "parent", "left")
        .withColumn("jump", coalesce("jump", self_pointer))
        .select("id", "jump.*")
    )

    resolved = []
    while True:
        active, counts = _materialize_with_counts(
            active, finished=done, unfinished=~done
        )
        pointers = reduce(DataFrame.unionByName, resolved, active)
        if not (counts["finished"] and counts["unfinished"]):
            break
        resolved.append(active.filter(done))
        unresolved = active.filter(~done).selectExpr(
            "id", "root AS via", "depth AS so_far"
        )
        active = (
            join_skewed(unresolved, pointers.withColumnRenamed("id", "via"), "via")
            .withColumn("depth", col("so_far") + col("depth"))
            .drop("via", "so_far")
        )

    root_cols = [
        when(done, col(name)).alias(name) for name in ("root", "depth", "root_label")
    ]
    return parentless.unionByName(pointers).select("id", *root_cols)


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component in `mapping`, if it has one."""
    targets = mapping.select("id", "component").toDF(column, "_target")
    return (
        join_skewed(df, targets, column, "left")
        .withColumn(column, coalesce("_target", column))
        .drop("_target")
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return (id, component), picking the lowest seeded hash among each node and its neighbours."""
    a, b = (struct(xxhash64(lit(seed), end), col(end).alias("node")) for end in "ab")
    return (
        edges.select(explode(array("a", "b")).alias("id"), least(a, b).alias("first"))
        .groupBy("id")
        .agg(F.min("first")["node"].alias("component"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component) for the endpoints of undirected (a, b) edges, ignoring self-loops.

    `component` is the ID of a representative node. In every iteration each node picks a neighbour
    by a new pseudo-random order, and merges into that neighbour's pick. This shrinks any graph,
    long paths included, by a constant factor on average (randomised contraction; Bögeholz, Brand
    and Todor, 2020).
    """
    components = edges.select("a", "b").toDF("id", "component").limit(0)
    mappings = []
    for seed in count():
        normalized = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, counts = _materialize_with_counts(normalized.distinct(), edges=lit(True))
        if not counts["edges"]:
            break
        min_neighbours = _find_min_neighbours(edges, seed)
        mapping = materialize(_relabel(min_neighbours, "component", min_neighbours))
        mappings.append(mapping)
        edges = _relabel(_relabel(edges, "a", mapping), "b", mapping)

    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components.select("id", "component")
