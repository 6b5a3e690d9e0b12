"""A merge-on-read Parquet table: batches are appended, and rows are merged by key at read time.

Suited to keys that do not allow partition pruning, because writes need no lookup of existing rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callyield.sources.commits import CommitLog, Progress
from callyield.sources.parquet import create_empty_df, overwrite_table


@dataclass(frozen=True)
class MergeOnReadTable:
    """A single-writer, merge-on-read table with tiered compaction.

    `merge` reduces any rows, including its own output, to the current rows.

    Each digit of the batch count in base `fan_in` gives the number of folders at one level. When an
    append causes a carry, the batch and the lower levels are compacted into one folder. Rewrites
    per row and folders per read therefore grow only logarithmically with the number of batches.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 8

    def progress(self) -> Progress:
        """Return the progress metadata of the last commit, which is empty for a new table."""
        return CommitLog(self.spark, self.path).last().progress

    def read(self) -> DataFrame:
        """Return the merged rows as of the last commit."""
        folders = self._folders(CommitLog(self.spark, self.path).last().number)
        return (
            self.merge(self._scan(folders)) if len(folders) > 1 else self._scan(folders)
        )

    def read_unmerged(self) -> DataFrame:
        """Return the unmerged rows of all batches, so callers can filter before calling `merge`."""
        return self._scan(self._folders(CommitLog(self.spark, self.path).last().number))

    def append(
        self,
        changes: DataFrame,
        progress: Progress | None = None,
        is_merged: bool = False,
    ) -> None:
        """Append a batch, which becomes visible only once it is committed along with `progress`.

        Set `is_merged` if applying `merge` to `changes` would be a no-op.
        """
        commit_log = CommitLog(self.spark, self.path)
        last_commit = commit_log.last()
        old_folders = self._folders(last_commit.number)
        new_folders = self._folders(last_commit.number + 1)
        (target_folder,) = new_folders - old_folders
        df = changes.to(self.schema).union(self._scan(old_folders - new_folders))
        if old_folders - new_folders or not is_merged:
            df = self.merge(df)
        overwrite_table(df.to(self.schema), target_folder)
        commit_log.add(last_commit.progress if progress is None else progress)

    def _folders(self, n_batches: int) -> set[str]:
        folders, level = set(), 0
        while n_batches:
            n_batches, digit = divmod(n_batches, self.fan_in)
            folders |= {f"{self.path}/batches/{level}-{slot}" for slot in range(digit)}
            level += 1
        return folders

    def _scan(self, folders: set[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*sorted(folders))
