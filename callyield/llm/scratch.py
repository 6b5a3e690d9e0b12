"""Materialize intermediate tables to shared storage so that they survive executor loss."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from callyield.operators.joins import estimate_size_in_bytes
from callyield.session import default_settings, new_work_folder

# A materialized step's shuffle files are never read again, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Rows may be whole documents. Small row groups bound a writer's memory and keep files splittable.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 * 1024 * 1024}
_MIN_BYTES_PER_TASK = 1024 * 1024


def _write(rows: DataFrame, path: str) -> DataFrame:
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_result(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` to a table that remains available to the caller."""
    return _write(rows, new_work_folder(rows.sparkSession, "corpus"))


class ScratchDirectory:
    """A temporary directory for one operator's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_work_folder(spark, "scratch")
        self._steps = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        """Eagerly materialize `rows`. The result is readable until the `with` block exits."""
        return _write(rows, f"{self._folder}/{next(self._steps)}")

    def store_small(self, rows: DataFrame, source: DataFrame) -> DataFrame:
        """Coalesce and materialize `rows`, using the stored table `source` as a size estimate.

        Shuffle partitions are sized for the corpus and would split a small table into tiny files.
        """
        n_partitions = min(
            estimate_size_in_bytes(source) // _MIN_BYTES_PER_TASK, 2**31 - 1
        )
        return self.store(
            rows.coalesce(
                max(n_partitions, self._spark.sparkContext.defaultParallelism)
            )
        )

    def store_items(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` with a unique bigint `item` id that is stable across later retries."""
        return self.store(rows.withColumn("item", monotonically_increasing_id()))
