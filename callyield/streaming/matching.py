"""Streaming deduplication and stream-stream joins, with no limit on how late events can arrive."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    pmod,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from callyield.functions.numbers import floor_div
from callyield.functions.times import MICROS_PER_MINUTE, micros_between
from callyield.operators.enrich import canonicalize_events
from callyield.operators.lifecycle import is_cancellation, is_creation
from callyield.operators.selection import drop_missing, drop_null_computed
from callyield.streaming.runtime import start_append_stream

# Number of salt buckets used to spread one event's duplicates across tasks.
_NUM_SALT_BUCKETS = 1_024


def _deduplicate_salted(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on `keys`, using salting to mitigate skew.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would go to one
    task. A salted pass reduces them first. Only the second pass needs to retain state indefinitely;
    the first evicts it after an hour of processing time, so no row is ever dropped as late.
    """
    salted = stream.withColumns(
        {
            "_salt": pmod(xxhash64("delivery_id"), _NUM_SALT_BUCKETS),
            "_now": current_timestamp(),
        }
    )
    partially_deduped = salted.withWatermark(
        "_now", "1 hour"
    ).dropDuplicatesWithinWatermark([*keys, "_salt"])
    return partially_deduped.drop("_salt", "_now").dropDuplicates(list(keys))


def start_redelivery_dedup(
    events: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate deliveries by meeting, event kind and raw `created_at`, and append full rows."""
    keyed = drop_missing(
        events.withColumn("meeting_id", col("payload.uri")), "meeting_id"
    )
    deduped = _deduplicate_salted(keyed, "meeting_id", "event_kind", "created_at")
    return start_append_stream(deduped, output, checkpoint, every)


def start_quick_cancellations(
    events: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
    within: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Append (meeting_id, booked_at, canceled_at, minutes_held) for quickly canceled meetings.

    Either event may arrive first. Timestamps are bucketed by `within`, the maximum time to cancel,
    and a booking is joined only to its meeting's cancellations in the same or the next bucket.
    """
    window_micros = within // timedelta(microseconds=1)
    meetings = drop_missing(canonicalize_events(events), "meeting_id")
    valid_events = drop_null_computed(meetings, "created_timestamp")

    def get_event_times(condition: Column, timestamp_col: str) -> DataFrame:
        df = valid_events.filter(condition).select(
            "delivery_id", "meeting_id", "created_timestamp"
        )
        return _deduplicate_salted(df, "meeting_id", "created_timestamp").select(
            "meeting_id",
            col("created_timestamp").alias(timestamp_col),
            floor_div(unix_micros("created_timestamp"), window_micros).alias("period"),
        )

    candidate_periods = explode(array("period", col("period") - 1))
    cancellations = get_event_times(is_cancellation(), "canceled_at")
    elapsed_micros = micros_between("booked_at", "canceled_at")
    matches = (
        get_event_times(is_creation(), "booked_at")
        .join(
            cancellations.withColumn("period", candidate_periods),
            ["meeting_id", "period"],
        )
        .filter(elapsed_micros.between(0, window_micros))
        .withColumn(
            "minutes_held", floor_div(elapsed_micros, MICROS_PER_MINUTE).cast("int")
        )
        .drop("period")
    )
    return start_append_stream(matches, output, checkpoint, every)
