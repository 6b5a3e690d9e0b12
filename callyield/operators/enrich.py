"""Enrich nested webhook events into booking facts with canonical columns, channel and spend.

All steps are projections or joins to small tables, so events are not shuffled, and only the nested
fields that a report uses are read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from callyield.functions.times import parse_timestamp, utc_date
from callyield.operators.joins import join_dimension
from callyield.operators.spend import daily_spend
from callyield.schemas import UNMAPPED

# The columns of a published fact table, in addition to the delivery ID.
FACT_COLUMNS = (
    "booking_id",
    "meeting_id",
    "employee_id",
    "event_kind",
    "event_type",
    "channel",
    "created_date",
    "booking_timestamp",
    "booking_date",
    "memberships",
    "spend",
)


def canonicalize_events(events: DataFrame) -> DataFrame:
    """Add the flat, typed columns that reports use, preserving all input rows and columns.

    `created_date` is the date of the event and is the join key for spend.
    `booking_date` is the date the call starts and is the reporting date.
    """
    flattened = events.selectExpr(
        "*",
        "payload.scheduled_event.uri AS booking_id",
        "payload.uri AS meeting_id",
        "created_by AS employee_id",
        "payload.scheduled_event.event_type AS event_type",
        "payload.scheduled_event.event_memberships AS memberships",
    )
    with_timestamps = flattened.withColumns(
        {
            "created_timestamp": parse_timestamp(col("created_at")),
            "booking_timestamp": parse_timestamp(
                col("payload.scheduled_event.start_time")
            ),
        }
    )
    return with_timestamps.withColumns(
        {
            "created_date": utc_date("created_timestamp"),
            "booking_date": utc_date("booking_timestamp"),
        }
    )


def attribute_channels(events: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Look up `channel` by exact match on `event_type`. Unmapped types get a null channel."""
    lookup = channel_map.select(col("type_uri").alias("_type_uri"), "channel")
    join_condition = col("event_type") == col("_type_uri")
    return join_dimension(events, lookup, join_condition).drop("_type_uri")


def join_spend(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Left join events to spend on channel and `created_date`, repeating an event for each match.

    The join is null-safe. The other columns of `spend` are added to the event.
    """
    spend_rows = spend.drop("snapshot_date").withColumnRenamed(
        "channel", "_paid_channel"
    )
    same_channel = col("channel").eqNullSafe(col("_paid_channel"))
    same_day = col("created_date").eqNullSafe(col("spend_date"))
    return join_dimension(events, spend_rows, same_channel & same_day).drop(
        "_paid_channel"
    )


def with_aggregated_spend(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Like `join_spend`, but keep one row per event, with `spend_rows` and their total `spend`."""
    with_spend = join_spend(events, daily_spend(spend))
    return with_spend.withColumn("spend_rows", zeroifnull("spend_rows")).drop(
        "spend_date"
    )


def booking_facts(
    events: DataFrame, channel_map: DataFrame, spend: DataFrame
) -> DataFrame:
    """Return canonical events with channel and spend, one row per event and matching spend row."""
    return join_spend(
        attribute_channels(canonicalize_events(events), channel_map), spend
    )


def label_unmapped(events: DataFrame) -> DataFrame:
    """Fill null channels with `UNMAPPED`, so unmapped events are reported as their own channel."""
    return events.withColumn("channel", coalesce("channel", lit(UNMAPPED)))
