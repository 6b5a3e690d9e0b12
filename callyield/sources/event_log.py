"""The append-only event log: JSON Lines partitioned by ingest date, many documents per file.

Each line describes one delivery and holds its `document` as a JSON string. The log can be read as
raw records, stored objects or parsed events, so it can serve as the input to any job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, TimestampType

from callyield.functions.json_text import read_json
from callyield.operators.documents import WRAPPED, with_event_fields
from callyield.schemas import EVENT_OBJECTS_SCHEMA, TEXT, struct_type
from callyield.sources.filesystem import HadoopPath
from callyield.sources.parquet import FILE_STREAM_OPTIONS
from callyield.sources.partitions import (
    append_partitioned,
    in_partitions,
    get_partition_values,
    rebalance_for_write,
)

_LOG_RECORD_SCHEMA = struct_type(
    object_key=TEXT,
    delivery_id=TEXT,
    received_at=TimestampType(),
    outcome=TEXT,
    document=TEXT,
    ingest_date=DateType(),
)

_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_READ_OPTIONS = {"mode": "FAILFAST", "maxStringLen": 2**31 - 1}


def _is_written_by_stream(spark: SparkSession, path: str) -> bool:
    """Return whether the log is a streaming sink, whose readers see only files in its metadata."""
    return HadoopPath(spark, f"{path}/_spark_metadata").exists()


def _read_log_records(
    spark: SparkSession, path: str, as_stream: bool = False
) -> DataFrame:
    reader = (
        spark.readStream.options(**FILE_STREAM_OPTIONS) if as_stream else spark.read
    )
    return reader.schema(_LOG_RECORD_SCHEMA).options(**_READ_OPTIONS).json(path)


def append_to_log(records: DataFrame, path: str) -> None:
    """Append records whose `object_key` is not yet in the log, leaving existing files unchanged."""
    spark = records.sparkSession
    if _is_written_by_stream(spark, path):
        raise ValueError(
            f"A stream keeps the log at {path}; readers would not see a batch in it"
        )
    if HadoopPath(spark, path).exists():
        partition_filter = in_partitions(
            "ingest_date", get_partition_values(records, "ingest_date")
        )
        records = records.join(
            _read_log_records(spark, path).filter(partition_filter),
            "object_key",
            "left_anti",
        )
    append_partitioned(records, path, "ingest_date", "json", **_WRITE_OPTIONS)


def build_log_stream_writer(records: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends a stream of records to the log."""
    spark = records.sparkSession
    if not _is_written_by_stream(spark, path) and HadoopPath(spark, path).find(
        "ingest_date=*"
    ):
        raise ValueError(
            f"Batches wrote the log at {path}; a stream would hide their files"
        )
    writer = rebalance_for_write(records, "ingest_date").writeStream.partitionBy(
        "ingest_date"
    )
    return writer.format("json").options(path=path, **_WRITE_OPTIONS)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the log's documents with their keys, extracting `raw_body` from wrapped documents."""
    raw_body = read_json(col("document"), "raw_body string")["raw_body"]
    return _read_log_records(spark, path).select(
        "object_key",
        "ingest_date",
        "outcome",
        "document",
        when(col("outcome") == WRAPPED, raw_body).alias("raw_body"),
    )


def read_logged_objects(spark: SparkSession, path: str) -> DataFrame:
    """Read the log with the schema of the `event_objects` table."""
    objects = _read_log_records(spark, path).select(
        "object_key", "received_at", "document"
    )
    return objects.toDF(*EVENT_OBJECTS_SCHEMA.names)


def read_logged_events(
    spark: SparkSession, path: str, as_stream: bool = False
) -> DataFrame:
    """Read the log with the schema of the `invitee_events` table."""
    documents = _read_log_records(spark, path, as_stream).select(
        "delivery_id", "received_at", "document"
    )
    return with_event_fields(documents, col("document")).drop("document")
