"""Booking lead times and the backlog of upcoming calls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    floor,
    lit,
    percentile_approx,
    stack,
    when,
)

from callyield.functions.numbers import floor_div
from callyield.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    month_start,
    utc_date,
)
from callyield.operators.enrich import label_unmapped
from callyield.operators.joins import join_dimension
from callyield.operators.lifecycle import get_new_bookings
from callyield.operators.ordered import with_running_totals
from callyield.operators.selection import drop_missing
from callyield.session import materialize, materialize_table

# An approximate quantile has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def compute_lead_times(events: DataFrame) -> DataFrame:
    """Return (channel, created_date, booking_date, lead) per booking with both timestamps valid.

    `lead` is the time from the booking's creation to its start in microseconds. It may be negative.
    """
    bookings = get_new_bookings(
        events, "channel", "created_timestamp", "booking_timestamp"
    )
    lead_times = label_unmapped(bookings).select(
        "channel",
        utc_date("created_timestamp").alias("created_date"),
        utc_date("booking_timestamp").alias("booking_date"),
        micros_between("created_timestamp", "booking_timestamp").alias("lead"),
    )
    return drop_missing(lead_times, "lead")


def _quantile_hours(quantile: float) -> Column:
    """Interpolate a quantile in hours over distinct lead times, each at ranks [end - n, end)."""

    def lead_time_at(index: Column) -> Column:
        contains_index = (col("end") - col("n") <= index) & (index < col("end"))
        return F.max(when(contains_index, col("lead")))

    position = quantile * (col("bookings") - 1)
    lower = lead_time_at(floor(position))
    upper = lead_time_at(ceil(position))
    return (lower + (upper - lower) * (position - floor(position))) / MICROS_PER_HOUR


def summarize_lead_times(lead_times: DataFrame) -> DataFrame:
    """Summarize `compute_lead_times` per channel: mean, exact median and exact p90, in hours.

    Spark's `percentile` would collect all of a channel's lead times in one task. Instead, rank them
    with a distributed sort and interpolate between the two values around each quantile position.
    """
    value_counts = materialize(
        lead_times.groupBy("channel", "lead").agg(
            count("*").alias("n"),
            count_if(col("created_date") == col("booking_date")).alias("n_same_day"),
        )
    )
    hours = col("lead") / MICROS_PER_HOUR
    cumulative_bookings = F.sum("bookings").over(Window.orderBy("channel"))
    channel_stats = (
        value_counts.groupBy("channel")
        .agg(
            F.sum("n").alias("bookings"),
            (F.sum(hours * col("n")) / F.sum("n")).alias("mean_hours"),
            F.sum("n_same_day").alias("same_day"),
        )
        .withColumn("in_earlier_channels", cumulative_bookings - col("bookings"))
    )
    ranked = with_running_totals(value_counts, ["channel", "lead"], {"end": col("n")})
    return (
        join_dimension(ranked, materialize_table(channel_stats), "channel")
        .withColumn("end", col("end") - col("in_earlier_channels"))
        .groupBy("channel", "bookings", "mean_hours")
        .agg(
            _quantile_hours(0.5).alias("median_hours"),
            _quantile_hours(0.9).alias("p90_hours"),
            F.max("same_day").alias("same_day"),
        )
    )


def approx_lead_time_quantiles(
    lead_times: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the p50, p90 and p99 lead time in seconds, per channel and creation month."""
    seconds = floor_div(col("lead"), MICROS_PER_SECOND)
    percents = (50, 90, 99)
    estimates = percentile_approx(
        seconds, [percent / 100 for percent in percents], accuracy
    )
    return lead_times.groupBy(
        "channel", month_start("created_date").alias("created_month")
    ).agg(
        count("*").alias("bookings"),
        *(
            estimates[index].alias(f"p{percent}_seconds")
            for index, percent in enumerate(percents)
        ),
    )


def booking_backlog(lead_times: DataFrame) -> DataFrame:
    """Count the bookings `made`, `due` and still open at end of day, per channel and day."""
    backlog_changes = stack(
        lit(2), "created_date", lit(1), lit(0), "booking_date", lit(0), lit(1)
    ).alias("activity_date", "made", "due")
    running_window = Window.partitionBy("channel").orderBy("activity_date")
    return (
        lead_times.filter(col("lead") >= 0)
        .select("channel", backlog_changes)
        .groupBy("channel", "activity_date")
        .agg(F.sum("made").alias("made"), F.sum("due").alias("due"))
        .withColumn(
            "open_bookings", F.sum(col("made") - col("due")).over(running_window)
        )
    )
