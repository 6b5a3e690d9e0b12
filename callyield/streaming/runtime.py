"""Shared helpers for starting streaming queries and writing their results exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from callyield.session import default_settings, is_local_mode
from callyield.sources.commits import Progress
from callyield.sources.merged_table import MergeOnReadTable
from callyield.sources.partitions import SMALL_WRITE_SETTINGS
from callyield.sources.upsert_table import UpsertTable

STREAM_SETTINGS = {
    # Late events are never dropped, so state is unbounded and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output waits for a watermark, so a batch without new rows would have nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    **SMALL_WRITE_SETTINGS,
}

# An autoscaling cluster may have very few cores when a stream first starts.
_MIN_CLUSTER_STATE_PARTITIONS = 200


def _get_state_partition_count(spark: SparkSession) -> int:
    """Use one partition per core, with a minimum on clusters. Checkpoints pin the initial count."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local_mode(spark) else max(cores, _MIN_CLUSTER_STATE_PARTITIONS)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start or resume a query with trigger interval `every`, or `availableNow` if it is None."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    settings = {
        **STREAM_SETTINGS,
        "spark.sql.shuffle.partitions": str(_get_state_partition_count(spark)),
    }
    with default_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_append_stream(
    df: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's metadata log hides files of failed batches."""
    writer = df.writeStream.format("parquet").option("path", path)
    return start(df.sparkSession, writer, checkpoint, every)


def start_update_stream(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Call `sink` with each micro-batch's new or updated rows and its batch ID."""
    writer = df.writeStream.outputMode("update").foreachBatch(sink)
    return start(df.sparkSession, writer, checkpoint, every)


@dataclass(frozen=True)
class ExactlyOnceSink:
    """An idempotent sink that uses `add` to write each micro-batch to a table exactly once.

    The query ID and batch ID are committed atomically with the rows, so replays can be detected.
    """

    table: UpsertTable | MergeOnReadTable
    add: Callable[[DataFrame, Progress], None]

    def __call__(self, batch: DataFrame, number: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress = {"stream": query_id, "batch": number}
        committed_progress = self.table.progress() or {"stream": query_id, "batch": -1}
        if committed_progress == progress:
            # The batch is already committed, but the state store only advances if it is consumed.
            batch.write.format("noop").mode("append").save()
            return
        if committed_progress != {"stream": query_id, "batch": number - 1}:
            raise RuntimeError(
                f"{self.table.path} is at {committed_progress} but the stream is at {progress}: "
                "the table and the checkpoint do not belong together"
            )
        self.add(batch, progress)
