"""Survival analysis of the time from meeting creation to cancellation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    least,
    nvl2,
    product,
    try_divide,
    when,
    zeroifnull,
)

from callyield.functions.numbers import floor_div
from callyield.functions.times import MICROS_PER_DAY, micros_between
from callyield.operators.enrich import label_unmapped
from callyield.operators.grouping import aggregate_by_id
from callyield.operators.lifecycle import (
    arrival_order_struct,
    is_cancellation,
    is_creation,
)
from callyield.operators.selection import drop_missing


def cancellation_survival(events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier share of meetings `still_booked` after each full day, per channel.

    A meeting is observed from creation to cancellation, and is censored when its call starts or the
    log ends. A raw cancellation rate is biased toward channels with recent or short-notice
    bookings, which had little time to be canceled. This curve compares channels at equal meeting age.

    Events with an unparseable timestamp fall back to `received_at`. `left_out` counts the channel's
    meetings without a valid duration: those that end before creation or have no creation event.
    """
    event_time = coalesce("created_timestamp", "received_at")
    creation = arrival_order_struct(
        "channel", event_time.alias("created"), "booking_timestamp"
    )
    lifecycle_events = drop_missing(
        events.filter(is_creation() | is_cancellation()), "meeting_id"
    ).select(
        "meeting_id",
        when(is_creation(), creation).alias("creation"),
        when(is_cancellation(), event_time).alias("canceled_at"),
        col("channel").alias("any_channel"),
    )
    min_aggs = (F.min(name).alias(name) for name in lifecycle_events.columns[1:])
    channel = nvl2("creation", "creation.channel", "any_channel")
    meetings = aggregate_by_id(lifecycle_events, ["meeting_id"], *min_aggs).withColumn(
        "channel", channel
    )
    log_end = events.agg(F.max("received_at")).scalar()
    duration = micros_between("creation.created", "followed_until")
    has_duration = (duration >= 0).eqNullSafe(True)
    day = (
        when(has_duration, floor_div(duration, MICROS_PER_DAY))
        .otherwise(0)
        .cast("int")
        .alias("day")
    )
    day_window = Window.partitionBy("channel").orderBy("day")
    at_risk = F.sum("leaving").over(
        day_window.rowsBetween(0, Window.unboundedFollowing)
    )
    daily_survival = 1 - zeroifnull(try_divide("canceled", "at_risk"))
    return (
        label_unmapped(meetings)
        .withColumn(
            "followed_until",
            least("canceled_at", "creation.booking_timestamp", log_end),
        )
        .groupBy("channel", day)
        .agg(
            count_if(has_duration).alias("leaving"),
            count_if(has_duration & expr("canceled_at = followed_until")).alias(
                "canceled"
            ),
            count_if(~has_duration).alias("ageless"),
        )
        .withColumn("at_risk", at_risk)
        .select(
            *("channel", "day", "at_risk", "canceled"),
            product(daily_survival).over(day_window).alias("still_booked"),
            F.sum("ageless").over(Window.partitionBy("channel")).alias("left_out"),
        )
    )
