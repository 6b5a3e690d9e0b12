"""Data quality checks for the event log: previews and audits of invalid, late or missing events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    row_number,
    size,
    unix_micros,
    unix_seconds,
    when,
)

from callyield.functions.memberships import host_names
from callyield.functions.numbers import floor_div, ratio
from callyield.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
)
from callyield.operators.enrich import canonicalize_events
from callyield.operators.lifecycle import (
    deduplicate_deliveries,
    is_cancellation,
    is_creation,
    add_replacement_rows,
)
from callyield.operators.ordered import with_next_row
from callyield.operators.selection import drop_missing


def preview_events(events: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` events in log key order, with the row number in `place`."""
    sort_keys = [unix_seconds("received_at"), col("delivery_id")]
    preview = events.orderBy(*sort_keys).limit(num_rows)
    return preview.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("place"), "*"
    )


def get_defect_conditions() -> dict[str, Column]:
    """Return the named conditions that make a canonical event unusable, in reporting order."""
    return {
        "not_json": col("raw_body").isNotNull(),
        "no_meeting": col("meeting_id").isNull(),
        "no_booking": col("booking_id").isNull(),
        "no_event_type": col("event_type").isNull(),
        "bad_created_at": col("created_timestamp").isNull(),
        "bad_start_time": col("booking_timestamp").isNull(),
        "no_host": size(host_names(col("memberships"))) == 0,
    }


def with_defect_reasons(events: DataFrame) -> DataFrame:
    """Add `reasons` to nested events: comma-separated defect names, or empty for valid events."""
    defect_names = (
        when(condition, name) for name, condition in get_defect_conditions().items()
    )
    reasons = concat_ws(",", *defect_names).alias("reasons")
    return canonicalize_events(events).select(*events.columns, reasons)


def late_arrival_audit(events: DataFrame) -> DataFrame:
    """Report first-delivery latency per event date, and when each date's data became complete."""
    first_deliveries = deduplicate_deliveries(
        drop_missing(events, "meeting_id"), "created_timestamp"
    )
    delay = micros_between("created_timestamp", "received_at")
    return (
        drop_missing(first_deliveries, "created_timestamp")
        .groupBy(utc_date("created_timestamp").alias("created_date"))
        .agg(
            count("*").alias("n_events"),
            F.sum(col("copies") - 1).alias("redeliveries"),
            count_if(delay < 0).alias("early"),
            count_if(delay > MICROS_PER_HOUR).alias("over_hour"),
            count_if(delay > MICROS_PER_DAY).alias("over_day"),
            floor_div(F.max(delay), MICROS_PER_SECOND).alias("max_delay_seconds"),
            F.max("received_at").alias("complete_at"),
        )
    )


def missing_event_audit(events: DataFrame) -> DataFrame:
    """Count expected events that never arrived, grouped by each meeting's first ingest date.

    A canceled or replaced meeting implies a creation event, and a replaced meeting also implies a
    cancellation. `loss_rate` is the fraction of these expected events that is missing, which
    estimates data loss across the whole feed.
    """
    created = col("created")
    canceled = col("canceled")
    replaced = col("replaced")
    lifecycle_events = add_replacement_rows(
        events.filter(is_creation() | is_cancellation())
    )
    lost_creations = count_if(~created)
    lost_cancellations = count_if(replaced & ~canceled)
    expected_count = count_if(canceled | replaced) + count_if(replaced)
    return (
        drop_missing(lifecycle_events, "meeting_id")
        .groupBy("meeting_id")
        .agg(
            utc_date(F.min("received_at")).alias("ingest_date"),
            (count_if(is_creation()) > 0).alias("created"),
            (count_if(is_cancellation()) > 0).alias("canceled"),
            bool_or("is_replacement").alias("replaced"),
        )
        .groupBy("ingest_date")
        .agg(
            count("*").alias("meetings"),
            lost_creations.alias("lost_creations"),
            lost_cancellations.alias("lost_cancellations"),
            ratio(lost_creations + lost_cancellations, expected_count).alias(
                "loss_rate"
            ),
        )
    )


def find_delivery_gaps(
    deliveries: DataFrame, threshold: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return (silent_from, silent_until, minutes) for delivery gaps longer than `threshold`.

    Arrivals are bucketed into tumbling windows of that length. No such gap fits inside one window,
    so only the first and last arrival of each window need to be sorted.
    """
    threshold_micros = threshold // timedelta(microseconds=1)
    gap_micros = micros_between("silent_from", "silent_until")
    period = floor_div(unix_micros("received_at"), threshold_micros).alias("period")
    periods = deliveries.groupBy(period).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("silent_from")
    )
    return (
        with_next_row(periods, ["period"], ["first"])
        .select("silent_from", col("next.first").alias("silent_until"))
        .filter(gap_micros > threshold_micros)
        .withColumn("minutes", gap_micros / MICROS_PER_MINUTE)
    )
