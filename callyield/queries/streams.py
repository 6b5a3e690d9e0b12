"""Streaming queries that process all available input and return the contents of the sink."""

from pyspark.sql import DataFrame, SparkSession

from callyield.session import new_work_folder
from callyield.sources.event_log import read_log
from callyield.sources.tables import InputTables
from callyield.streaming import matching, totals
from callyield.streaming.deliveries import start_booking_facts, start_webhook_ingest


def _new_stream_paths(spark: SparkSession, job: str) -> tuple[str, str]:
    folder = new_work_folder(spark, job)
    return f"{folder}/table", f"{folder}/checkpoint"


def stream_webhook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each delivery into the JSON event log exactly once."""
    deliveries = InputTables(spark, data_dir).stream("webhook_deliveries")
    path, checkpoint = _new_stream_paths(spark, "live-event-log")
    start_webhook_ingest(deliveries, path, checkpoint).awaitTermination()
    return read_log(spark, path)


def stream_booking_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream parsed deliveries into the fact table, enriched with channel and spend."""
    tables = InputTables(spark, data_dir)
    deliveries = tables.stream("webhook_deliveries")
    channel_map = tables.read("channel_map")
    path, checkpoint = _new_stream_paths(spark, "live-facts")
    query = start_booking_facts(
        deliveries, channel_map, tables.spend(), path, checkpoint
    )
    query.awaitTermination()
    return spark.read.parquet(path).select(
        "delivery_id",
        "booking_id",
        "meeting_id",
        "channel",
        "created_date",
        "booking_timestamp",
        "spend",
    )


def stream_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, regardless of how often or how late they are redelivered."""
    events = InputTables(spark, data_dir).stream("invitee_events")
    path, checkpoint = _new_stream_paths(spark, "live-unique-events")
    matching.start_redelivery_dedup(events, path, checkpoint).awaitTermination()
    return spark.read.parquet(path).select(
        "meeting_id", "event_kind", "created_at", "delivery_id"
    )


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meetings in the event stream that are canceled within a day of being booked."""
    events = InputTables(spark, data_dir).stream("invitee_events")
    path, checkpoint = _new_stream_paths(spark, "live-quick-cancellations")
    matching.start_quick_cancellations(events, path, checkpoint).awaitTermination()
    return spark.read.parquet(path)


def stream_daily_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact daily booking counts per channel as events arrive."""
    tables = InputTables(spark, data_dir)
    events = tables.stream("invitee_events")
    channel_map = tables.read("channel_map")
    path, checkpoint = _new_stream_paths(spark, "live-daily-bookings")
    totals.start_daily_bookings(
        events, channel_map, path, checkpoint
    ).awaitTermination()
    return totals.daily_bookings_table(spark, path).read().drop("month")


def stream_channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the channel leaderboard, including cost per booking, as events arrive."""
    tables = InputTables(spark, data_dir)
    events = tables.stream("invitee_events")
    channel_map = tables.read("channel_map")
    path, checkpoint = _new_stream_paths(spark, "live-leaderboard")
    query = totals.start_channel_leaderboard(
        events, channel_map, tables.spend(), path, checkpoint
    )
    query.awaitTermination()
    return totals.read_leaderboard(spark, path)


def stream_host_weekly_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly meeting counts per host as events arrive."""
    events = InputTables(spark, data_dir).stream("invitee_events")
    path, checkpoint = _new_stream_paths(spark, "live-host-weeks")
    totals.start_host_weekly_meetings(events, path, checkpoint).awaitTermination()
    return totals.host_weekly_table(spark, path).read().drop("month")


def stream_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly volume and quality metrics for the webhook feed as deliveries arrive."""
    deliveries = InputTables(spark, data_dir).stream("webhook_deliveries")
    path, checkpoint = _new_stream_paths(spark, "live-delivery-health")
    totals.start_delivery_health(deliveries, path, checkpoint).awaitTermination()
    return totals.delivery_health_table(spark, path).read().drop("month")


def stream_booking_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the attendees of each call as invitees join and cancel."""
    events = InputTables(spark, data_dir).stream("invitee_events")
    path, checkpoint = _new_stream_paths(spark, "live-booking-seats")
    totals.start_booking_seats(events, path, checkpoint).awaitTermination()
    return totals.booking_seats_table(spark, path).read()
