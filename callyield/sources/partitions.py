"""Read and write only the partitions of a date-partitioned table that a batch affects."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from callyield.session import default_settings

# Creating a file is slow on any storage, so even a small write to many partitions uses all cores.
SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


def get_partition_values(df: DataFrame, partition_col: str) -> list[str]:
    """Collect the sorted, distinct dates of a non-null partition column (at most one per day).

    Dates are returned as strings because a sentinel timestamp, such as the last second of 9999,
    can fall outside Python's date range once its offset is applied.
    """
    dates = (
        df.select(partition_col).distinct().select(col(partition_col).cast("string"))
    )
    return sorted(day for (day,) in dates.collect())


def in_partitions(partition_col: str, dates: Collection[str]) -> Column:
    """Build a predicate on date literals so that Spark can prune all other partitions."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"`{partition_col}` IN ({literals})") if dates else lit(False)


def rebalance_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance by partition to avoid small files. Large partitions are split across tasks."""
    return df.hint("rebalance", partition_col)


def append_partitioned(
    df: DataFrame, path: str, partition_col: str, file_format: str, **options: str
) -> None:
    """Append to a partitioned table, avoiding small files. Existing files are not modified."""
    with default_settings(df.sparkSession, SMALL_WRITE_SETTINGS):
        writer = rebalance_for_write(df, partition_col).write.options(**options)
        writer.save(path, file_format, mode="append", partitionBy=partition_col)
