"""Booking volume and cost by ad channel: the first four tabs of the dashboard.

Distinct counts are exact. Spark deduplicates within each task and then shuffles by both group key
and identifier, so neither a dominant channel nor a heavily duplicated booking causes skew. Window
functions here run on aggregated data: one row per channel, date or week.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    row_number,
    unix_date,
    zeroifnull,
)

from callyield.functions.numbers import ratio, total_amount
from callyield.functions.times import week_start
from callyield.operators.selection import (
    Selection,
    drop_missing,
    drop_null_computed,
    filter_selected,
)
from callyield.operators.spend import sum_spend_by_channel


def daily_bookings(facts: DataFrame, channels: Selection = None) -> DataFrame:
    """Count distinct bookings per start date and selected channel.

    Returns (booking_date, source, bookings).
    """
    return (
        filter_selected(drop_null_computed(facts, "booking_date"), "channel", channels)
        .groupBy("booking_date", col("channel").alias("source"))
        .agg(count_distinct("booking_id").alias("bookings"))
    )


def daily_totals(daily: DataFrame) -> DataFrame:
    """Sum `daily_bookings` across channels. A booking in multiple channels counts once in each."""
    return daily.groupBy("booking_date").agg(F.sum("bookings").alias("bookings"))


def cumulative_bookings(daily: DataFrame) -> DataFrame:
    """Return `daily_totals` with a running total. Dates without bookings are not filled."""
    running_window = Window.orderBy("booking_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_totals(daily).withColumn(
        "cumulative_bookings", F.sum("bookings").over(running_window)
    )


def with_cpb(totals: DataFrame, output_col: str = "cpb") -> DataFrame:
    """Add the cost per booking: `total_spend / total_bookings`, or null if there are no bookings."""
    return totals.withColumn(
        output_col, ratio(col("total_spend"), col("total_bookings"))
    )


def cost_per_booking(facts: DataFrame, *extra_measures: Column) -> DataFrame:
    """Return (channel, total_spend, total_bookings, cpb) as shown on the dashboard.

    Each fact row holds the full daily spend and all rows are summed, so three events on a day with
    a spend of 100 total 300. Use `cost_per_booking_spend_once` for actual spend.
    """
    return with_cpb(
        drop_missing(facts, "channel")
        .groupBy("channel")
        .agg(
            total_amount("spend").alias("total_spend"),
            count_distinct("booking_id").alias("total_bookings"),
            *extra_measures,
        )
    )


def cost_per_booking_spend_once(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute cost per booking, counting each spend row once, for channels with events or spend."""
    bookings = (
        drop_missing(events, "channel")
        .groupBy("channel")
        .agg(count_distinct("booking_id").alias("total_bookings"))
    )
    return with_cpb(
        sum_spend_by_channel(spend).join(bookings, "channel", "full").fillna(0)
    )


def overall_kpis(costs: DataFrame) -> DataFrame:
    """Aggregate `cost_per_booking` into one row. `average_cpb` is the ratio of the two totals."""
    totals = costs.agg(
        zeroifnull(F.sum("total_bookings")).alias("total_bookings"),
        total_amount("total_spend").alias("total_spend"),
    )
    return with_cpb(totals, "average_cpb")


def channel_leaderboard(costs: DataFrame) -> DataFrame:
    """Add a `place` rank to `cost_per_booking`, by bookings descending and then channel name."""
    measures = ["total_bookings", "total_spend", "cpb"]
    extra_columns = [
        name for name in costs.columns if name not in ("channel", *measures)
    ]
    rank = row_number().over(Window.orderBy(desc("total_bookings"), "channel"))
    return costs.select(
        "channel", rank.alias("place"), *extra_columns, *measures
    ).orderBy("place")


def weekly_channel_ranks(facts: DataFrame) -> DataFrame:
    """Rank channels by weekly bookings, with each channel's share and week-over-week change."""
    weekly = (
        drop_null_computed(drop_missing(facts, "channel"), "booking_date")
        .groupBy(week_start("booking_date").alias("week"), "channel")
        .agg(count_distinct("booking_id").alias("bookings"))
    )
    bookings = col("bookings")
    week_window = Window.partitionBy("week")
    prev_week_window = (
        Window.partitionBy("channel").orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    return weekly.withColumns(
        {
            "place": row_number().over(week_window.orderBy(bookings.desc(), "channel")),
            "share": ratio(bookings, F.sum(bookings).over(week_window)),
            "bookings_change": bookings
            - zeroifnull(F.sum(bookings).over(prev_week_window)),
        }
    )
