"""Customer journey metrics: channel attribution, cohort retention and cost per new booker.

Bookings per email address are unbounded, so no step collects all of a booker's touchpoints. Windows
by booker run only after touchpoints are aggregated to one row per channel or month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    months_between,
    struct,
)

from callyield.functions.numbers import ratio
from callyield.functions.text import booker_key
from callyield.functions.times import month_start, utc_date
from callyield.operators.enrich import label_unmapped
from callyield.operators.lifecycle import arrival_order_struct, get_new_meetings
from callyield.operators.selection import drop_missing


def get_touchpoints(
    events: DataFrame, *columns: Column | str, **flags: Column
) -> DataFrame:
    """Return the `get_new_meetings` rows that have a `booker`, labelling any unmapped `channel`."""
    booker = booker_key(col("payload.email")).alias("booker")
    meetings = get_new_meetings(events, booker, "channel", *columns, **flags)
    return label_unmapped(drop_missing(meetings, "booker"))


def touch_attribution(events: DataFrame) -> DataFrame:
    """Attribute bookers to channels using first-touch, last-touch and linear models."""
    booker_window = Window.partitionBy("booker")
    return (
        get_touchpoints(events)
        .groupBy("booker", "channel")
        .agg(
            count("*").alias("n"),
            F.min(arrival_order_struct()).alias("first"),
            F.max(arrival_order_struct()).alias("last"),
        )
        .select(
            "channel",
            (col("first") == F.min("first").over(booker_window)).alias("opens"),
            (col("last") == F.max("last").over(booker_window)).alias("closes"),
            (col("n") / F.sum("n").over(booker_window)).alias("part"),
        )
        .groupBy("channel")
        .agg(
            count("*").alias("bookers"),
            count_if("opens").alias("first_touch"),
            count_if("closes").alias("last_touch"),
            F.sum("part").alias("linear_credit"),
        )
    )


def booker_cohorts(events: DataFrame) -> DataFrame:
    """Compute monthly booker retention by acquisition channel and cohort month.

    A reschedule does not count as a repeat booking.
    """
    is_reschedule = col("payload.old_invitee").isNotNull().alias("is_reschedule")
    active_months = (
        get_touchpoints(events, is_reschedule)
        .filter(~col("is_reschedule"))
        .groupBy("booker", month_start(utc_date("received_at")).alias("month"))
        .agg(F.min(arrival_order_struct("channel"))["channel"].alias("opened_by"))
    )
    booker_window = Window.partitionBy("booker").orderBy("month")
    months_later = months_between("month", "cohort_month").cast("int")
    cohort_size = F.max("bookers").over(Window.partitionBy("channel", "cohort_month"))
    return (
        active_months.select(
            first("opened_by").over(booker_window).alias("channel"),
            first("month").over(booker_window).alias("cohort_month"),
            "month",
        )
        .groupBy("channel", "cohort_month", months_later.alias("months_later"))
        .agg(count("*").alias("bookers"))
        .withColumn("retention", ratio(col("bookers"), cohort_size))
    )


def cost_per_new_booker(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute first-time bookers and the acquisition cost of each, per channel and month.

    Unlike cost per booking, this excludes returning customers. Bookers count in the month in which
    they booked, to align with spend, falling back to the received month if the creation time cannot
    be parsed. Where no amount was reported, spend and cost are null rather than 0.
    """
    keys = ["channel", "month"]
    booked_at = coalesce("created_timestamp", "received_at").alias("booked_at")
    new_bookers = (
        get_touchpoints(events, booked_at)
        .groupBy("booker")
        .agg(
            F.min(struct("booked_at", arrival_order_struct(), "channel")).alias("first")
        )
        .groupBy(
            "first.channel", month_start(utc_date("first.booked_at")).alias("month")
        )
        .agg(count("*").alias("new_bookers"))
    )
    monthly_spend = (
        drop_missing(spend.withColumn("month", month_start("spend_date")), *keys)
        .groupBy(*keys)
        .agg(F.sum("spend").alias("spend"))
    )
    cost = ratio(col("spend"), col("new_bookers"))
    monthly_totals = new_bookers.join(monthly_spend, keys, "full").fillna(
        0, "new_bookers"
    )
    return monthly_totals.withColumn("cost_per_new_booker", cost)
