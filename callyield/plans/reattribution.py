"""Backfill channel attribution for stored events after the channel map changes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_distinct, when
from pyspark.sql.types import DateType, StructType

from callyield.functions.times import utc_date, week_start
from callyield.operators.enrich import attribute_channels
from callyield.schemas import INVITEE_EVENTS_SCHEMA, TEXT, struct_type
from callyield.session import materialize
from callyield.sources.parquet import overwrite_table
from callyield.sources.partitions import (
    in_partitions,
    get_partition_values,
    rebalance_for_write,
)
from callyield.sources.upsert_table import UpsertTable

log = logging.getLogger(__name__)

_SCHEMA = StructType(
    INVITEE_EVENTS_SCHEMA.fields
    + struct_type(channel=TEXT, ingest_week=DateType()).fields
)


def open_attributed_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of full event records with their channel, partitioned by ingest week."""
    return UpsertTable(spark, path, _SCHEMA, "ingest_week")


def _attribute_events(events: DataFrame, channel_map: DataFrame) -> DataFrame:
    events_with_type = events.withColumn(
        "event_type", col("payload.scheduled_event.event_type")
    )
    return attribute_channels(events_with_type, channel_map)


def store_attributed(events: DataFrame, channel_map: DataFrame, output: str) -> None:
    """Attribute events to channels and upsert them by `delivery_id` within each ingest week."""
    events_with_week = events.withColumn(
        "ingest_week", week_start(utc_date("received_at"))
    )
    table = open_attributed_table(events.sparkSession, output)
    rows = _attribute_events(events_with_week, channel_map)
    if table.exists():
        table.upsert(rows, ["ingest_week", "delivery_id"])
    else:
        table.replace_partitions(rebalance_for_write(rows, "ingest_week"))


def reattribute(channel_map: DataFrame, output: str) -> DataFrame:
    """Apply a new channel map to all stored rows, rewriting only the partitions that change.

    Returns counts per ingest date: total rows, rows mapped before and after, and changed bookings.
    If anything changes, this report is also written to `<output>/last_change`.
    """
    table = open_attributed_table(channel_map.sparkSession, output)
    existing = table.read_for_update().withColumnRenamed("channel", "old_channel")
    reattributed = _attribute_events(existing, channel_map)
    channel_changed = ~col("channel").eqNullSafe(col("old_channel"))
    changed_booking_id = when(channel_changed, col("payload.scheduled_event.uri"))
    daily_stats = reattributed.groupBy(
        "ingest_week", utc_date("received_at").alias("ingest_date")
    ).agg(
        count("*").alias("n_rows"),
        count("old_channel").alias("mapped_before"),
        count("channel").alias("mapped_after"),
        count_distinct(changed_booking_id).alias("bookings_changed"),
        bool_or(channel_changed).alias("is_stale"),
    )
    # Materialize the report first, because the update below overwrites the old channels it reads.
    report = materialize(daily_stats)
    if stale_weeks := get_partition_values(report.filter("is_stale"), "ingest_week"):
        overwrite_table(report, f"{output}/last_change")
        table.replace_partitions(
            reattributed.filter(in_partitions("ingest_week", stale_weeks))
        )
    log.info("Channels changed in %d weeks", len(stale_weeks))
    return report.drop("ingest_week", "is_stale")
