"""Call demand by weekday and hour.

`time_slots` aggregates the facts to at most 168 rows. The heatmap, the histogram and the
weekday shares are all derived from that aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    format_string,
    from_utc_timestamp,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    try_make_timestamp,
    when,
    zeroifnull,
)

from callyield.functions.numbers import floor_div
from callyield.functions.times import WEEKDAYS, day_name, day_number, utc_date, utc_hour
from callyield.operators.selection import drop_missing, drop_null_computed

HOURS = range(24)


def _group_by_time_slot(df: DataFrame, timestamp_column: str) -> GroupedData:
    return drop_null_computed(df, timestamp_column).groupBy(
        day_number(utc_date(timestamp_column)).alias("day_no"),
        utc_hour(timestamp_column).alias("hour"),
    )


def _day_of_week() -> Column:
    return day_name(col("day_no")).alias("day_of_week")


def time_slots(facts: DataFrame) -> DataFrame:
    """Count distinct bookings and total rows by the weekday and hour of the call's start."""
    return (
        _group_by_time_slot(facts, "booking_timestamp")
        .agg(count_distinct("booking_id").alias("bookings"), count("*").alias("n_rows"))
        .select(_day_of_week(), "hour", "day_no", "bookings", "n_rows")
    )


def _fill_missing_weekdays(slots: DataFrame) -> DataFrame:
    day_numbers = slots.sparkSession.range(1, len(WEEKDAYS) + 1, numPartitions=1)
    empty_days = day_numbers.select(col("id").cast("int").alias("day_no"))
    return slots.unionByName(empty_days, allowMissingColumns=True)


def weekday_hour_heatmap(
    slots: DataFrame, hours: Sequence[int] | None = HOURS
) -> DataFrame:
    """Pivot bookings into seven rows, Monday first, with columns `h00`, `h01`, ... for `hours`.

    Pass None to get columns for the observed hours only.
    """
    if hours is None:
        hours = sorted(hour for (hour,) in slots.select("hour").distinct().collect())
    return (
        _fill_missing_weekdays(slots)
        .withColumn("heading", format_string("h%02d", "hour"))
        .groupBy(_day_of_week(), "day_no")
        .pivot("heading", [f"h{hour:02d}" for hour in hours])
        .sum("bookings")
        .fillna(0)
        .orderBy("day_no")
    )


def unpivot_heatmap(heatmap: DataFrame) -> DataFrame:
    """Unpivot `weekday_hour_heatmap` output to one row per cell, with 1-based `column_no`."""
    hour_columns = heatmap.columns[2:]
    hours = lit([int(column.removeprefix("h")) for column in hour_columns]).cast(
        "array<int>"
    )
    cells = posexplode(array(*hour_columns).cast("array<bigint>")).alias(
        "n", "bookings"
    )
    return heatmap.select("day_of_week", "day_no", cells).select(
        "day_of_week",
        hours[col("n")].alias("hour"),
        "day_no",
        (col("n") + 1).alias("column_no"),
        "bookings",
    )


def hour_histogram(slots: DataFrame, num_bins: int = 24) -> DataFrame:
    """Return a histogram of rows by start hour as (bin, lower_edge, upper_edge, n).

    Equal-width bins span the observed range, so they may not align with clock hours. The last bin
    includes its upper edge, and a single-hour range is widened by half an hour on both sides. Empty
    input produces no bins.
    """
    margin = when(F.min("hour") == F.max("hour"), 0.5).otherwise(0.0)
    summary = slots.agg(
        (F.min("hour") - margin).alias("low"),
        (F.max("hour") - F.min("hour") + 2 * margin).alias("span"),
        collect_list(struct("hour", "n_rows")).alias("slots"),
    )
    low = col("low")
    span = col("span")
    bin_index = col("bin")

    def accumulate_bin_count(acc: Column, slot: Column) -> Column:
        slot_bin = least(
            floor((slot["hour"] - low) * num_bins / span), lit(num_bins - 1)
        )
        return acc + when(slot_bin == bin_index, slot["n_rows"]).otherwise(0)

    return (
        drop_missing(summary, "low")
        .withColumn("bin", explode(sequence(lit(0), lit(num_bins - 1))))
        .select(
            "bin",
            (low + bin_index * span / num_bins).alias("lower_edge"),
            (low + (bin_index + 1) * span / num_bins).alias("upper_edge"),
            aggregate("slots", lit(0).cast("bigint"), accumulate_bin_count).alias("n"),
        )
    )


def compute_weekday_share(slots: DataFrame) -> DataFrame:
    """Return (day_of_week, n, pct, place) for all seven weekdays, by descending row count.

    `pct` is rounded half up to one decimal in integer arithmetic, so ties are exact.
    """
    total = F.sum("n").over(Window.partitionBy())
    pct_tenths = floor_div(2000 * col("n") + total, 2 * total)
    return (
        _fill_missing_weekdays(slots)
        .groupBy("day_no")
        .agg(zeroifnull(F.sum("n_rows")).alias("n"))
        .select(
            _day_of_week(),
            "n",
            when(total > 0, pct_tenths / 10).alias("pct"),
            row_number().over(Window.orderBy(desc("n"), "day_no")).alias("place"),
        )
        .orderBy("place")
    )


def _is_region_time_zone(time_zone: Column) -> Column:
    # Besides IANA names the JVM accepts offsets, abbreviations and the obsolete SystemV zones.
    timestamp_parts = (lit(part) for part in (2000, 1, 1, 0, 0, 0))
    is_recognized = try_make_timestamp(*timestamp_parts, time_zone).isNotNull()
    return time_zone.contains("/") & ~time_zone.startswith("SystemV/") & is_recognized


def compute_local_time_demand(events: DataFrame) -> DataFrame:
    """Count distinct meetings and time zones by weekday and hour in the invitee's local time.

    Events without a valid IANA time zone name are excluded.
    """
    time_zone = col("payload.timezone")
    local_time = when(
        _is_region_time_zone(time_zone),
        from_utc_timestamp("booking_timestamp", time_zone),
    )
    local_events = events.select(
        "meeting_id", time_zone.alias("zone"), local_time.alias("clock")
    )
    return (
        _group_by_time_slot(local_events, "clock")
        .agg(
            count_distinct("meeting_id").alias("meetings"),
            count_distinct("zone").alias("zones"),
        )
        .select(_day_of_week(), "hour", "meetings", "zones")
    )
