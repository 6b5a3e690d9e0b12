"""Host schedule analysis: overlapping calls and time spent in calls.

A sweep line over start and end times avoids pairwise comparisons. It costs one distributed sort,
regardless of how many concurrent calls a host has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from callyield.functions.memberships import host_accounts
from callyield.functions.numbers import ratio
from callyield.functions.times import MICROS_PER_MINUTE, parse_timestamp, utc_date
from callyield.operators.grouping import aggregate_by_id
from callyield.operators.joins import join_skewed
from callyield.operators.lifecycle import (
    arrival_order_struct,
    is_cancellation,
    is_creation,
)
from callyield.operators.ordered import with_running_totals
from callyield.operators.selection import get_distinct_values, drop_missing


def get_active_host_calls(events: DataFrame) -> DataFrame:
    """Return (user_uri, booking_id, start_time, end_time) for each host of each active call.

    A call is active if at least one of its meetings is not canceled. Its times and hosts come from
    the latest creation event among those meetings. Calls without a positive duration are excluded.
    """
    canceled = get_distinct_values(events.filter(is_cancellation()), "meeting_id")
    call = arrival_order_struct(
        col("booking_timestamp").alias("start_time"),
        parse_timestamp(col("payload.scheduled_event.end_time")).alias("end_time"),
        host_accounts(col("memberships")).alias("accounts"),
    )
    creations = drop_missing(
        events.filter(is_creation()), "meeting_id", "booking_id"
    ).select("meeting_id", "booking_id", call.alias("call"))
    active = join_skewed(creations, canceled, "meeting_id", "left_anti")
    return (
        aggregate_by_id(active, ["booking_id"], F.max("call").alias("call"))
        .filter(col("call.start_time") < col("call.end_time"))
        .select(
            explode("call.accounts").alias("user_uri"),
            "booking_id",
            "call.start_time",
            "call.end_time",
        )
    )


def _build_sweep_line(calls: DataFrame, *group_keys: str) -> DataFrame:
    """Return a start row and an end row per call, with running `started` and `ended` counts.

    On equal timestamps ends sort before starts, so back-to-back calls do not overlap. The counts do
    not reset between groups. They are equal at each group boundary, so differences are unaffected.
    """
    endpoints = array(
        struct(col("start_time").alias("instant"), lit(True).alias("is_start")),
        struct(col("end_time").alias("instant"), lit(False).alias("is_start")),
    )
    start_flag = col("is_start").cast("int")
    return with_running_totals(
        calls.select(*group_keys, "booking_id", inline(endpoints)),
        [*group_keys, "instant", "is_start", "booking_id"],
        {"started": start_flag, "ended": 1 - start_flag},
    )


def find_double_bookings(calls: DataFrame) -> DataFrame:
    """Return the `get_active_host_calls` rows that overlap for a host, counted in `n_overlaps`."""
    # A call overlaps every call that starts before its end, except itself and those ended by its start.
    return (
        _build_sweep_line(calls, "user_uri")
        .groupBy("user_uri", "booking_id")
        .agg(
            F.min("instant").alias("start_time"),
            F.max("instant").alias("end_time"),
            (F.max("started") - F.min("ended") - 1).alias("n_overlaps"),
        )
        .filter(col("n_overlaps") > 0)
    )


def compute_busy_time(calls: DataFrame) -> DataFrame:
    """Compute call count, booked and busy minutes, and peak concurrency per host and start date.

    `booked_minutes` sums all call durations, while `busy_minutes` counts overlapping time once.
    """
    is_start = col("is_start")
    concurrent_calls = col("started") - col("ended")
    # Durations are sums of end timestamps minus start timestamps, which would overflow a bigint.
    micros = unix_micros("instant").cast("decimal(20,0)")
    signed_micros = when(is_start, -micros).otherwise(micros)
    is_busy_boundary = concurrent_calls == is_start.cast("int")
    micros_per_minute = lit(MICROS_PER_MINUTE)
    # Here booking_id only spreads tied timestamps across tasks, so a compact hash is sufficient.
    sweep_columns = {
        "booking_date": utc_date("start_time"),
        "booking_id": xxhash64("booking_id"),
    }
    return (
        _build_sweep_line(calls.withColumns(sweep_columns), "user_uri", "booking_date")
        .groupBy("user_uri", "booking_date")
        .agg(
            count_if(is_start).alias("bookings"),
            ratio(F.sum(signed_micros), micros_per_minute).alias("booked_minutes"),
            ratio(
                F.sum(when(is_busy_boundary, signed_micros)), micros_per_minute
            ).alias("busy_minutes"),
            F.max(concurrent_calls).alias("peak_calls"),
        )
    )
