"""A crash-safe Parquet table that supports upserts and rewrites only the affected partitions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, min_by
from pyspark.sql.types import StructType

from callyield.operators.grouping import aggregate_by_id
from callyield.session import default_settings
from callyield.sources.commits import CommitLog, Progress
from callyield.sources.parquet import create_empty_df
from callyield.sources.partitions import (
    SMALL_WRITE_SETTINGS,
    in_partitions,
    get_partition_values,
    rebalance_for_write,
)

_IS_CHANGE_COLUMN = "_is_change"


@dataclass(frozen=True)
class UpsertTable:
    """A single-writer table stored in `<path>/rows`, partitioned by a non-null date column.

    Spark swaps a partition by deleting the old directory and then moving the new one in, so a crash
    in between would lose data. New partitions are therefore written to `<path>/journal` first. A
    small commit record atomically marks the journal as complete and stores the caller's progress.
    After a crash, `read` includes the journal's rows and the next write finishes the swap.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._commits.last().number > 0

    def progress(self) -> Progress:
        """Return the progress recorded by the last commit. Empty for a new table."""
        return self._commits.last().progress

    def read(self) -> DataFrame:
        """Read the table as of the last commit."""
        commit = self._commits.last()
        if commit.number == 0:
            return create_empty_df(self.spark, self.schema)
        if not commit.in_journal:
            return self._scan("rows")
        journal = self._scan("journal")
        is_replaced = in_partitions(
            self.partition, get_partition_values(journal, self.partition)
        )
        return self._scan("rows").filter(~is_replaced).union(journal)

    def read_for_update(self) -> DataFrame:
        """Finish any pending swap, then read without relying on the journal, which writes reuse."""
        self._finish_swap()
        return self.read()

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        merge_exprs: Mapping[str, Column] | None = None,
        progress: Progress | None = None,
    ) -> None:
        """Merge `changes` into the table, leaving one row per key.

        `merge_exprs` maps columns to aggregates over a key's existing and incoming rows. Other
        columns take the incoming value. A key stays in its original partition; unless `keys`
        includes the partition column, locating it requires a scan of the existing keys. Prefer
        `MergeOnReadTable` for a large table with such keys.
        """
        target_df = self.read_for_update()
        if self.exists():
            affected_dates = changes.select(self.partition)
            if self.partition not in keys:
                matched_df = target_df.join(
                    changes.select(*keys).distinct(), list(keys), "left_semi"
                )
                affected_dates = matched_df.select(self.partition).union(affected_dates)
            target_df = target_df.filter(
                in_partitions(
                    self.partition, get_partition_values(affected_dates, self.partition)
                )
            )

        column_aggs = {
            name: max_by(name, _IS_CHANGE_COLUMN) for name in self.schema.names
        }
        column_aggs |= {
            self.partition: min_by(self.partition, _IS_CHANGE_COLUMN),
            **(merge_exprs or {}),
        }
        agg_exprs = (
            column_aggs[name].alias(name)
            for name in self.schema.names
            if name not in keys
        )
        existing_df = target_df.withColumn(_IS_CHANGE_COLUMN, lit(False))
        combined_df = existing_df.union(changes.select(*self.schema.names, lit(True)))
        merged_df = aggregate_by_id(combined_df, keys, *agg_exprs)
        self.replace_partitions(
            rebalance_for_write(merged_df, self.partition), progress
        )

    def replace_partitions(
        self, df: DataFrame, progress: Progress | None = None
    ) -> None:
        """Overwrite the partitions present in `df` with its rows.

        This does not shuffle. Unless `df` was read directly from the table's own files, pass it
        through `rebalance_for_write` first.
        """
        self._finish_swap()
        progress = self.progress() if progress is None else progress
        df = df.to(self.schema)
        with default_settings(df.sparkSession, SMALL_WRITE_SETTINGS):
            if self.exists():
                df.write.parquet(f"{self.path}/journal", "overwrite")
                self._commit(progress, in_journal=True)
                self._finish_swap()
            else:
                # No committed data is at risk yet, and this clears output of a failed first write.
                self._write_rows(df, "static")
                self._commit(progress, in_journal=False)

    def _scan(self, folder: str) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}")
        return df.selectExpr(*self.schema.names)

    def _write_rows(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(f"{self.path}/rows", "overwrite", self.partition)

    def _finish_swap(self) -> None:
        commit = self._commits.last()
        if commit.in_journal:
            self._write_rows(self._scan("journal"), "dynamic")
            self._commit(commit.progress, in_journal=False)

    @cached_property
    def _commits(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def _commit(self, progress: Progress, in_journal: bool) -> None:
        self._commits.add(progress, in_journal)
