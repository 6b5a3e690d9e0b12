"""The spend feed: one `spend_data_<yyyy-MM-dd>.json` file per day, each a JSON array of records."""

import logging
import uuid
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    lead,
    lit,
    regexp_extract,
    row_number,
    struct,
    to_json,
    when,
)

from callyield.operators.spend import SPEND_TIME_ZONE, get_snapshot_date_for_run
from callyield.schemas import SPEND_FILE_SCHEMA, SPEND_SNAPSHOTS_SCHEMA
from callyield.session import default_settings
from callyield.sources.filesystem import HadoopPath
from callyield.sources.parquet import create_empty_df
from callyield.sources.partitions import SMALL_WRITE_SETTINGS

log = logging.getLogger(__name__)


def spend_file_name(day: date) -> str:
    """Return the snapshot file name for `day`."""
    return f"spend_data_{day.isoformat()}.json"


def write_spend_files(snapshots: DataFrame, folder: str) -> None:
    """Write one file per snapshot date. Existing files are not overwritten."""
    record = to_json(
        struct(col("spend_date").alias("date"), "channel", "spend"),
        {"ignoreNullFields": "false"},
    )
    # One line per record, so a file is streamed out and never held in memory.
    file_window = Window.partitionBy("snapshot_date").orderBy(
        "spend_date", "channel", "spend"
    )
    line_no = row_number().over(file_window)
    prefix = when(line_no == 1, "[").otherwise(" ")
    suffix = when(lead("snapshot_date").over(file_window).isNull(), "]").otherwise(",")
    lines = (
        snapshots.withColumns(
            {"line": concat(prefix, record, suffix), "line_no": line_no}
        )
        .sortWithinPartitions("snapshot_date", "line_no")
        .select("snapshot_date", "line")
    )
    staging_dir = f"_staging/{uuid.uuid4().hex}"
    with default_settings(snapshots.sparkSession, SMALL_WRITE_SETTINGS):
        writer = lines.write.option("maxRecordsPerFile", 0).partitionBy("snapshot_date")
        writer.text(f"{folder}/{staging_dir}")

    feed_dir = HadoopPath(snapshots.sparkSession, folder)
    published_files = set(feed_dir.find("*.json"))
    for staged_file in feed_dir.find(f"{staging_dir}/*/part-*"):
        day = date.fromisoformat(
            staged_file.split("/")[-2].removeprefix("snapshot_date=")
        )
        if spend_file_name(day) not in published_files:
            feed_dir.move(staged_file, spend_file_name(day))


def _read_snapshot_files(
    spark: SparkSession, paths: list[str], day: Column
) -> DataFrame:
    records = spark.read.schema(SPEND_FILE_SCHEMA).json(
        paths, multiLine=True, mode="FAILFAST"
    )
    return records.select(
        day.alias("snapshot_date"), col("date").alias("spend_date"), "channel", "spend"
    )


def read_spend_file(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Read one day's snapshot. Warn and return no rows if it is missing; fail if malformed."""
    path = f"{folder}/{spend_file_name(day)}"
    if not HadoopPath(spark, path).exists():
        log.warning("The spend file %s is missing", path)
        return create_empty_df(spark, SPEND_SNAPSHOTS_SCHEMA)
    return _read_snapshot_files(spark, [path], lit(day))


def read_spend_files(spark: SparkSession, folder: str, until: date) -> DataFrame:
    """Read all snapshots up to and including `until`, so that a job can backfill missed days."""
    names = HadoopPath(spark, folder).find("spend_data_????-??-??.json")
    paths = [f"{folder}/{name}" for name in names if name <= spend_file_name(until)]
    if not paths:
        return create_empty_df(spark, SPEND_SNAPSHOTS_SCHEMA)
    return _read_snapshot_files(
        spark, paths, regexp_extract("_metadata.file_name", "[0-9-]+", 0).cast("date")
    )


def read_spend_for_run(
    spark: SparkSession,
    folder: str,
    run_time: datetime,
    time_zone: str = SPEND_TIME_ZONE,
) -> DataFrame:
    """Read only the snapshot for the day before `run_time`, with no fallback to other files."""
    return read_spend_file(
        spark, folder, get_snapshot_date_for_run(run_time, time_zone)
    )
