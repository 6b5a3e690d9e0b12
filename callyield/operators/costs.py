"""Cost metrics that compare ad spend with bookings, beyond those on the dashboard.

Events are aggregated by channel and day before they are joined to the spend feed, so the size of
every join and window here is bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from callyield.functions.numbers import ratio, total_amount
from callyield.functions.times import local_date
from callyield.operators.channels import with_cpb
from callyield.operators.enrich import join_spend
from callyield.operators.joins import join_skewed
from callyield.operators.lifecycle import (
    is_cancellation,
    get_new_bookings,
    get_new_meetings,
    add_replacement_rows,
)
from callyield.operators.selection import drop_missing, drop_null_computed
from callyield.operators.spend import SPEND_TIME_ZONE, sum_spend_by_channel, daily_spend
from callyield.schemas import TOTAL_AMOUNT
from callyield.session import materialize

NO_CAMPAIGN = "(none)"


def _full_join_daily_spend(daily_counts: DataFrame, spend: DataFrame) -> DataFrame:
    """Full outer join `daily_counts` to daily spend, one row per channel and `activity_date`."""
    keys = ["channel", "activity_date"]
    spend_by_day = daily_spend(spend).withColumnRenamed("spend_date", "activity_date")
    activity = daily_counts.withColumnRenamed("created_date", "activity_date")
    return drop_missing(activity, *keys).join(
        drop_missing(spend_by_day, *keys), keys, "full"
    )


def rolling_cost_per_booking(
    events: DataFrame, spend: DataFrame, days: int = 7
) -> DataFrame:
    """Return daily spend and new bookings per channel, with rolling sums and CPB over `days`."""
    daily_counts = (
        get_new_bookings(events, "channel", "created_date")
        .groupBy("channel", "created_date")
        .agg(count("*").alias("bookings"))
    )
    channel_window = Window.partitionBy("channel").orderBy(unix_date("activity_date"))
    trailing = channel_window.rangeBetween(1 - days, 0)
    spend_sum = F.sum("spend").over(trailing)
    bookings_sum = F.sum("bookings").over(trailing)
    return (
        _full_join_daily_spend(daily_counts, spend)
        .fillna(0)
        .select(
            "channel",
            "activity_date",
            "spend",
            "bookings",
            spend_sum.cast(TOTAL_AMOUNT).alias(f"spend_{days}d"),
            bookings_sum.alias(f"bookings_{days}d"),
            ratio(spend_sum, bookings_sum).alias(f"cpb_{days}d"),
        )
    )


def spend_reconciliation(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Reconcile feed spend with dashboard spend per channel and day, and classify discrepancies."""
    dated = drop_null_computed(events, "created_date")
    daily_counts = dated.groupBy("channel", "created_date").agg(
        count("*").alias("event_rows")
    )
    event_rows = col("event_rows")
    spend_rows = col("spend_rows")
    feed_spend = zeroifnull("spend")
    finding = (
        when(event_rows == 0, "no_events")
        .when(spend_rows == 0, "no_spend")
        .when(spend_rows > 1, "repeated_key")
        .when(col("spend").isNull(), "null_amount")
        .otherwise("ok")
    )
    return (
        _full_join_daily_spend(daily_counts, spend)
        .fillna(0, ["event_rows", "spend_rows"])
        .select(
            "channel",
            "activity_date",
            event_rows,
            spend_rows,
            feed_spend.cast(TOTAL_AMOUNT).alias("feed_spend"),
            (feed_spend * event_rows).cast(TOTAL_AMOUNT).alias("reported_spend"),
            (feed_spend * (event_rows - 1)).cast(TOTAL_AMOUNT).alias("overcount"),
            finding.alias("finding"),
        )
    )


def net_cost_per_meeting(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Count kept, rescheduled and dropped meetings per channel, with the cost per kept meeting."""
    meetings = get_new_meetings(
        add_replacement_rows(events),
        "channel",
        canceled=is_cancellation(),
        replaced=col("is_replacement"),
    )
    canceled = col("canceled")
    replaced = col("replaced")
    return (
        drop_missing(meetings, "channel")
        .groupBy("channel")
        .agg(
            count("*").alias("meetings"),
            count_if(~canceled).alias("kept"),
            count_if(canceled & replaced).alias("rescheduled"),
            count_if(canceled & ~replaced).alias("dropped"),
            ratio(count_if(canceled), count("*")).alias("cancel_rate"),
        )
        .join(sum_spend_by_channel(spend), "channel", "left")
        .fillna(0, ["total_spend"])
        .withColumn("cost_per_kept", ratio(col("total_spend"), col("kept")))
    )


def campaign_spend_allocation(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Split each channel's daily spend equally over that day's new bookings, and sum by campaign.

    Spend on days without a new booking stays unallocated.
    """
    keys = ["channel", "created_date"]
    campaign = coalesce("payload.tracking.utm_campaign", lit(NO_CAMPAIGN)).alias(
        "campaign"
    )
    counts = materialize(
        drop_missing(get_new_bookings(events, *keys, campaign), *keys)
        .groupBy(*keys, "campaign")
        .agg(count("*").alias("n"))
    )
    daily_totals = counts.groupBy(*keys).agg(F.sum("n").alias("day_bookings"))
    unit_costs = join_spend(daily_totals, daily_spend(spend)).select(
        *keys, ratio(zeroifnull("spend"), col("day_bookings")).alias("unit_cost")
    )
    return (
        join_skewed(counts, unit_costs, keys)
        .groupBy("channel", "campaign")
        .agg(
            F.sum("n").alias("bookings"),
            F.sum(col("n") * col("unit_cost")).alias("allocated_spend"),
        )
        .withColumn("cpb", ratio(col("allocated_spend"), col("bookings")))
    )


def cost_report_history(
    events: DataFrame, snapshots: DataFrame, time_zone: str = SPEND_TIME_ZONE
) -> DataFrame:
    """Reconstruct the dashboard's cost per booking as of each snapshot date.

    Each run uses its own snapshot and the events received by the end of its date in `time_zone`.
    Events are aggregated by received date up front, which avoids rescanning them for every run.
    """
    dated = drop_missing(events, "channel").withColumn(
        "known_on", local_date("received_at", time_zone)
    )
    new_booking_counts = (
        dated.groupBy("channel", "booking_id")
        .agg(F.min("known_on").alias("known_on"))
        .groupBy("channel", "known_on")
        .agg(count("booking_id").alias("bookings"))
    )
    run_dates = snapshots.agg(collect_set("snapshot_date")).scalar()
    bookings = new_booking_counts.withColumn("run_dates", run_dates).select(
        explode("run_dates").alias("run_date"), "channel", "known_on", "bookings"
    )
    event_counts = dated.groupBy("channel", "created_date", "known_on").agg(
        count("*").alias("n")
    )
    run_spend = daily_spend(
        snapshots.withColumnRenamed("snapshot_date", "run_date"), "run_date"
    )
    reported_spend = join_spend(event_counts, run_spend).select(
        "run_date", "channel", "known_on", (col("spend") * col("n")).alias("spend")
    )
    return with_cpb(
        bookings.unionByName(reported_spend, allowMissingColumns=True)
        .filter(col("known_on") <= col("run_date"))
        .groupBy(col("run_date").alias("snapshot_date"), "channel")
        .agg(
            F.sum("bookings").alias("total_bookings"),
            total_amount("spend").alias("total_spend"),
        )
    )
