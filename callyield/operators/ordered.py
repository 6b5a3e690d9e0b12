"""Window calculations over a global ordering, without moving the table into a single partition.

Rows are range-partitioned into partitions of roughly equal size. Each partition is processed
independently, and one summary row per partition carries state across the boundaries. Boundaries may
fall inside a key, so hot keys are split too. Only rows that tie on every sort key stay together, in
an unspecified order.

This shuffles the rows twice and materializes them once. A calculation `within` groups needs it only
for skewed groups. All other groups share one shuffle by key, however many calculations follow.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lead,
    lit,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from callyield.operators.joins import join_skewed
from callyield.session import materialize

SortKeys = Sequence[Column | str]
Transform = Callable[[DataFrame], DataFrame]

CROWD_ROWS = 100_000
_NUM_BUCKETS = 4096
_PARTITION_ID_COLUMN = "_slice"


def _hash_bucket(key: str) -> Column:
    return pmod(xxhash64(key), lit(_NUM_BUCKETS))


@dataclass(frozen=True)
class SkewAwareGroups:
    """A grouping `key` and the hash buckets that may contain a group too large for one task."""

    key: str
    crowded_buckets: tuple[int, ...]

    def apply(
        self, df: DataFrame, ordinary: Transform, crowded: Transform
    ) -> DataFrame:
        """Apply `crowded` to skewed buckets and `ordinary` to the rest, then union the results."""
        if not self.crowded_buckets:
            return ordinary(df)
        is_skewed = _hash_bucket(self.key).isin(*self.crowded_buckets)
        return ordinary(df.filter(~is_skewed)).unionByName(
            crowded(df.filter(is_skewed))
        )


def detect_group_skew(df: DataFrame, key: str) -> SkewAwareGroups:
    """Find the hash buckets of `key` that exceed the mean size by more than `CROWD_ROWS` rows.

    The result can be reused for any subset of `df`.
    """
    bucket_sizes = dict(df.groupBy(_hash_bucket(key)).count().collect())
    threshold = sum(bucket_sizes.values()) / _NUM_BUCKETS + CROWD_ROWS
    return SkewAwareGroups(
        key, tuple(bucket for bucket, size in bucket_sizes.items() if size > threshold)
    )


def _range_partition(df: DataFrame, order_by: SortKeys) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both consumers the same partitions.
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _PARTITION_ID_COLUMN, spark_partition_id()
        )
    )


def _join_partition_summaries(
    partitioned: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Join each partition to its summary row. Unlike hashing, this keeps one task per partition."""
    num_partitions = int(
        partitioned.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Safe to broadcast: there is one summary per shuffle partition, regardless of data size.
    return partitioned.repartitionById(num_partitions, _PARTITION_ID_COLUMN).join(
        broadcast(summaries), _PARTITION_ID_COLUMN
    )


def _with_grouped_running_totals(
    df: DataFrame,
    order_by: SortKeys,
    amounts: Mapping[str, Column],
    groups: SkewAwareGroups,
) -> DataFrame:
    key = groups.key
    running_window = (
        Window.partitionBy(key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(amount).over(running_window) for name, amount in amounts.items()
    }

    def transform_skewed(skewed: DataFrame) -> DataFrame:
        sums = struct(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        group_totals = {name: col("_own")[name] for name in amounts}
        cumulative_totals = with_running_totals(
            skewed.groupBy(key).agg(sums.alias("_own")), [key], group_totals
        )
        offset = struct(
            *((col(name) - group_totals[name]).alias(name) for name in amounts)
        )
        group_offsets = cumulative_totals.select(
            col(key).alias("_key"), offset.alias("_before")
        )
        global_totals = with_running_totals(skewed, [key, *order_by], amounts)
        return (
            join_skewed(global_totals, group_offsets, col(key).eqNullSafe(col("_key")))
            .withColumns({name: col(name) - col("_before")[name] for name in amounts})
            .drop("_key", "_before")
        )

    return groups.apply(df, lambda subset: subset.withColumns(totals), transform_skewed)


def with_running_totals(
    df: DataFrame,
    order_by: SortKeys,
    amounts: Mapping[str, Column],
    within: SkewAwareGroups | None = None,
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each entry in `amounts`.

    If `within` is given, the sums reset for each group.
    """
    if within:
        return _with_grouped_running_totals(df, order_by, amounts, within)
    partitioned = _range_partition(df, order_by)
    preceding_partitions = Window.orderBy(_PARTITION_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_columns = [
        zeroifnull(F.sum(name).over(preceding_partitions)).alias(name)
        for name in amounts
    ]
    offsets = (
        partitioned.groupBy(_PARTITION_ID_COLUMN)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(_PARTITION_ID_COLUMN, struct(*offset_columns).alias("_offset"))
    )
    running_window = (
        Window.partitionBy(_PARTITION_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: col("_offset")[name] + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        _join_partition_summaries(partitioned, offsets)
        .withColumns(totals)
        .drop(_PARTITION_ID_COLUMN, "_offset")
    )


def with_row_number(
    df: DataFrame, order_by: SortKeys, name: str = "place"
) -> DataFrame:
    """Add a 1-based bigint row number, ordered by `order_by`."""
    return with_running_totals(df, order_by, {name: lit(1)})


def _with_grouped_next_row(
    df: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str],
    groups: SkewAwareGroups,
) -> DataFrame:
    key = groups.key
    next_row = lead(struct(*columns)).over(Window.partitionBy(key).orderBy(*order_by))

    def transform_skewed(skewed: DataFrame) -> DataFrame:
        with_next = with_next_row(
            skewed, [key, *order_by], list(dict.fromkeys([key, *columns]))
        )
        values = struct(*(col("next")[name].alias(name) for name in columns))
        in_same_group = col("next")[key].eqNullSafe(col(key))
        return with_next.withColumn("next", when(in_same_group, values))

    return groups.apply(
        df, lambda subset: subset.withColumn("next", next_row), transform_skewed
    )


def with_next_row(
    df: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str],
    within: SkewAwareGroups | None = None,
) -> DataFrame:
    """Add a `next` struct containing the next row's `columns`, or null for the last row.

    If `within` is given, it is null for the last row of each group.
    """
    if within:
        return _with_grouped_next_row(df, order_by, columns, within)
    partitioned = _range_partition(df, order_by)
    values = struct(*columns)
    boundary_rows = (
        partitioned.groupBy(_PARTITION_ID_COLUMN)
        .agg(min_by(values, struct(*order_by)).alias("_opener"))
        .withColumn(
            "_opener", lead("_opener").over(Window.orderBy(_PARTITION_ID_COLUMN))
        )
    )
    next_row = lead(values).over(
        Window.partitionBy(_PARTITION_ID_COLUMN).orderBy(*order_by)
    )
    return (
        _join_partition_summaries(partitioned, boundary_rows)
        .withColumn("next", coalesce(next_row, col("_opener")))
        .drop(_PARTITION_ID_COLUMN, "_opener")
    )
