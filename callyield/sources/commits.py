"""A commit log that tracks the last committed state of a stored table."""

import json
from collections.abc import Mapping
from contextlib import suppress
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from callyield.sources.filesystem import HadoopPath

# Arbitrary JSON-serializable metadata in which a job records its progress.
Progress = Mapping[str, Any]


class Commit(NamedTuple):
    number: int
    progress: Progress
    in_journal: bool = False


class CommitLog:
    """Commits alternate between two files, so a torn write leaves the previous commit intact."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._files = [
            HadoopPath(spark, f"{table_path}/commits/{slot}.json") for slot in range(2)
        ]

    def last(self) -> Commit:
        """Return the latest commit, or commit 0 if the table has never been written."""
        commits = [Commit(number=0, progress={})]
        for file in filter(HadoopPath.exists, self._files):
            with suppress(json.JSONDecodeError):
                commits.append(Commit(**json.loads(file.read_text())))
        return max(commits, key=lambda commit: commit.number)

    def add(self, progress: Progress, in_journal: bool = False) -> None:
        commit = Commit(self.last().number + 1, dict(progress), in_journal)
        self._files[commit.number % 2].write_text(json.dumps(commit._asdict()))
