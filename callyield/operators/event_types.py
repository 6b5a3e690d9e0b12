"""Event type frequencies in the log, and their coverage by the channel map."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, row_number

from callyield.functions.text import normalize_uri
from callyield.operators.joins import join_dimension
from callyield.operators.ordered import with_row_number
from callyield.operators.selection import drop_missing


def count_event_types(events: DataFrame) -> DataFrame:
    """Return (event_type, n, place), ranked by descending row count. Cardinality may be high."""
    counts = (
        drop_missing(events, "event_type")
        .groupBy("event_type")
        .agg(count("*").alias("n"))
    )
    return with_row_number(counts, [desc("n"), "event_type"])


def count_tracked_event_types(events: DataFrame) -> DataFrame:
    """Return (event_type, channel, n, place) for attributed events, at most one row per type."""
    return (
        drop_missing(events, "channel")
        .groupBy("event_type", "channel")
        .agg(count("*").alias("n"))
        .withColumn("place", row_number().over(Window.orderBy(desc("n"), "event_type")))
    )


def unmapped_event_types(events: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Return unmapped event types, with a `likely_channel` where the normalized URI matches."""
    unmapped = join_dimension(
        drop_missing(events, "event_type"),
        channel_map.select(col("type_uri").alias("event_type")),
        "event_type",
        "left_anti",
    )
    usage = unmapped.groupBy("event_type").agg(
        count("*").alias("n_rows"),
        count_distinct("booking_id").alias("bookings"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    normalized_map = channel_map.groupBy(
        normalize_uri(col("type_uri")).alias("loose_type")
    ).agg(F.min("channel").alias("likely_channel"))
    normalized_usage = usage.withColumn("loose_type", normalize_uri(col("event_type")))
    return join_dimension(normalized_usage, normalized_map, "loose_type").drop(
        "loose_type"
    )
