"""Queries on booking volume and call timing."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from callyield.operators import (
    channels,
    estimates,
    lead_times,
    rollup,
    timeslots,
    trends,
)
from callyield.operators.selection import Selection
from callyield.operators.series import build_time_series
from callyield.sources.tables import InputTables

# Saved channel filter for the dashboard's daily tab.
WATCHED_CHANNELS = ("social_ads", "clip_ads", "print_ads")

# Default series for the trend charts, as (kind, name) pairs.
DEFAULT_SERIES = (("channel", "video_ads"), ("host", "Intake Desk"))


def daily_bookings(
    spark: SparkSession, data_dir: str, selection: Selection = None
) -> DataFrame:
    """Count distinct bookings per start date and ad channel."""
    return channels.daily_bookings(
        InputTables(spark, data_dir).attributed_events(), selection
    )


def daily_bookings_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bookings filtered to `WATCHED_CHANNELS`."""
    return daily_bookings(spark, data_dir, WATCHED_CHANNELS)


def series_on_demand(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[tuple[str, str]] = DEFAULT_SERIES,
) -> DataFrame:
    """Build the requested time series: daily for channels and weekly for hosts."""
    events = InputTables(spark, data_dir).attributed_events()
    return reduce(
        DataFrame.union,
        (build_time_series(events, kind, name) for kind, name in requests),
    )


def cumulative_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bookings across all channels, with a running total."""
    return channels.cumulative_bookings(daily_bookings(spark, data_dir))


def approx_daily_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily bookings per channel without shuffling the booking rows."""
    return estimates.approx_daily_bookings(
        InputTables(spark, data_dir).attributed_events()
    )


def weekly_channel_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels within each week, with their share and change."""
    return channels.weekly_channel_ranks(
        InputTables(spark, data_dir).attributed_events()
    )


def booking_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct bookings, meetings and hosts by month and channel, with subtotals."""
    return rollup.booking_rollup(InputTables(spark, data_dir).attributed_events())


def booking_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a channel's new bookings spike or drop sharply."""
    events = InputTables(spark, data_dir).attributed_events()
    return trends.detect_booking_anomalies(trends.count_daily_new_bookings(events))


def booking_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events for a deterministic 5% sample of bookings."""
    sample = estimates.booking_sample(InputTables(spark, data_dir).events())
    return sample.select(
        "delivery_id", "booking_id", "meeting_id", "event_kind", "weight"
    )


def _load_time_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeslots.time_slots(InputTables(spark, data_dir).events())


def weekday_hour_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct bookings by start weekday and hour."""
    return _load_time_slots(spark, data_dir).drop("n_rows")


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking counts as a matrix of seven weekdays by 24 hours."""
    return timeslots.weekday_hour_heatmap(_load_time_slots(spark, data_dir))


def hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event rows by start hour, in 24 equal-width bins over the observed range."""
    return timeslots.hour_histogram(_load_time_slots(spark, data_dir))


def weekday_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of event rows for each weekday."""
    return timeslots.compute_weekday_share(_load_time_slots(spark, data_dir))


def local_time_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count meetings by weekday and hour in the invitee's time zone."""
    return timeslots.compute_local_time_demand(InputTables(spark, data_dir).events())


def _load_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return lead_times.compute_lead_times(
        InputTables(spark, data_dir).attributed_events()
    )


def booking_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize booking lead times per channel, with exact quantiles."""
    return lead_times.summarize_lead_times(_load_lead_times(spark, data_dir))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of lead time per channel and month."""
    return lead_times.approx_lead_time_quantiles(_load_lead_times(spark, data_dir))


def booking_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls that are booked but not yet due, per channel and day."""
    return lead_times.booking_backlog(_load_lead_times(spark, data_dir))
