"""Join helpers for skewed data, where one key holds a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

# Compared with the planner's estimate, which for Parquet is a compressed size.
BROADCAST_LIMIT_BYTES = 4 * 1024 * 1024

_MAX_PARTITIONS = 2**31 - 1

JoinKeys = str | list[str] | Column


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate without running a job. It is very large when unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def join_skewed(
    df: DataFrame, lookup: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup` of any size with few rows per key.

    Adaptive execution splits a skewed partition only if both sides come straight from a shuffle. A
    lookup that was just grouped by the join key would reuse its partitioning, leaving the hot key
    in one task. The `coalesce` moves no data, but forces a separate shuffle of the lookup.
    """
    return df.join(lookup.coalesce(_MAX_PARTITIONS), on, how)


def join_dimension(
    df: DataFrame, dimension: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Broadcast join a dimension table if it is small enough, else fall back to `join_skewed`."""
    if estimate_size_in_bytes(dimension) <= BROADCAST_LIMIT_BYTES:
        return df.join(broadcast(dimension), on, how)
    return join_skewed(df, dimension, on, how)
