"""Reduce duplicate, late and out-of-order events to one row per event, meeting or booking.

Deduplication uses aggregates rather than ranking windows, so duplicates of a hot key are combined
map-side before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, posexplode, struct, when

from callyield.operators.graphs import find_roots
from callyield.operators.grouping import aggregate_by_id
from callyield.operators.selection import drop_missing
from callyield.schemas import CANCELED, CREATED

# Sort keys for the order in which deliveries reached the log.
ARRIVAL_ORDER_COLUMNS = ("received_at", "delivery_id")


def is_creation() -> Column:
    """Return whether an event books a meeting."""
    return col("event_kind") == CREATED


def is_cancellation() -> Column:
    """Return whether an event cancels a meeting."""
    return col("event_kind") == CANCELED


def arrival_order_struct(*columns: Column | str) -> Column:
    """Build a struct of `columns` that sorts by arrival, so that its `min` is the earliest row."""
    return struct(*ARRIVAL_ORDER_COLUMNS, *columns)


def add_replacement_rows(events: DataFrame) -> DataFrame:
    """Add a row keyed by the replaced `meeting_id` for each event that reschedules a meeting.

    Those rows have `is_replacement` set and a null `event_kind`.
    """
    meetings = posexplode(array("meeting_id", "old_invitee")).alias(
        "_position", "_meeting"
    )
    is_original_row = col("_position") == 0
    columns = {
        "meeting_id": col("_meeting"),
        "event_kind": when(is_original_row, col("event_kind")),
        "is_replacement": ~is_original_row,
    }
    return (
        events.select("*", "payload.old_invitee")
        .select("*", meetings)
        .filter(is_original_row | col("_meeting").isNotNull())
        .withColumns(columns)
        .drop("_position", "_meeting", "old_invitee")
    )


def get_new_bookings(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the arrival fields and `columns` of the first creation event per `booking_id`."""
    creations = drop_missing(events.filter(is_creation()), "booking_id").select(
        "booking_id", arrival_order_struct(*columns).alias("creation")
    )
    bookings = aggregate_by_id(
        creations, ["booking_id"], F.min("creation").alias("creation")
    )
    return bookings.select("booking_id", "creation.*")


def get_new_meetings(
    events: DataFrame, *columns: Column | str, **flags: Column
) -> DataFrame:
    """Return the arrival fields and `columns` of the first creation event per `meeting_id`.

    Each of `flags` becomes a column that is true if any of the meeting's rows matches it, as in
    `canceled=is_cancellation()`. Meetings without a creation event are excluded.
    """
    is_relevant = is_creation()
    for condition in flags.values():
        is_relevant |= condition
    flagged_events = drop_missing(events.filter(is_relevant), "meeting_id").select(
        "meeting_id",
        when(is_creation(), arrival_order_struct(*columns)).alias("creation"),
        *(condition.eqNullSafe(True).alias(name) for name, condition in flags.items()),
    )
    meetings = aggregate_by_id(
        flagged_events,
        ["meeting_id"],
        F.min("creation").alias("creation"),
        *(bool_or(name).alias(name) for name in flags),
    )
    return drop_missing(meetings, "creation").select("meeting_id", "creation.*", *flags)


def deduplicate_deliveries(events: DataFrame, *columns: str) -> DataFrame:
    """Keep `columns` from each event's first delivery, adding `copies` and `last_received_at`.

    The deduplication key is (meeting_id, event_kind). Rows with a null `meeting_id` stay separate.
    """
    fallback_key = when(col("meeting_id").isNull(), col("delivery_id"))
    return aggregate_by_id(
        events.withColumn("alone", fallback_key),
        ["meeting_id", "event_kind", "alone"],
        F.min(arrival_order_struct(*columns)).alias("first"),
        count("*").alias("copies"),
        F.max("received_at").alias("last_received_at"),
    ).select("first.*", "meeting_id", "event_kind", "copies", "last_received_at")


def reschedule_chains(events: DataFrame) -> DataFrame:
    """Trace each meeting to its original, as (meeting_id, root_meeting_id, depth, root_channel).

    A meeting's earliest row identifies the meeting that it replaced. Meetings whose chain leads
    into a cycle have a null root, depth and channel.
    """
    first_event = F.min(arrival_order_struct("payload.old_invitee", "channel")).alias(
        "first"
    )
    meetings = aggregate_by_id(
        drop_missing(events, "meeting_id"), ["meeting_id"], first_event
    )
    links = meetings.select("meeting_id", "first.old_invitee", "first.channel")
    return find_roots(links.toDF("id", "parent", "label")).select(
        col("id").alias("meeting_id"),
        col("root").alias("root_meeting_id"),
        col("depth").cast("int"),
        col("root_label").alias("root_channel"),
    )
