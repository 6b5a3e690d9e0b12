"""Queries that build, export, import and report on the booking facts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callyield.functions.text import exact_column
from callyield.operators.exports import (
    build_export_facts,
    audit_host_name_parsing,
    parse_export_records,
)
from callyield.operators.hosts import explode_hosts
from callyield.operators.timeslots import (
    unpivot_heatmap,
    time_slots,
    weekday_hour_heatmap,
)
from callyield.plans import exports, reports
from callyield.plans.incremental_facts import update_facts
from callyield.plans.ingest import webhooks_to_leaderboard
from callyield.schemas import AMOUNT
from callyield.session import materialize, new_work_folder
from callyield.sources.parquet import overwrite_table
from callyield.sources.tables import InputTables

# Default run time of the daily export that `booking_csv_export` replays.
EXPORT_RUN_TIME = datetime(2025, 4, 2, 3, 30, tzinfo=UTC)


def booking_facts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the booking facts with channel and spend to Parquet for downstream reports."""
    tables = InputTables(spark, data_dir)
    facts = exports.publish_facts(
        tables.read("invitee_events"),
        tables.read("channel_map"),
        tables.spend(),
        new_work_folder(spark, "booking-facts"),
    )
    return facts.select(
        "delivery_id",
        "booking_id",
        "meeting_id",
        "employee_id",
        col("channel").alias("source"),
        "created_date",
        "booking_timestamp",
        "booking_date",
        col("booking_timestamp").alias("meeting_date"),
        "spend",
    )


def booking_facts_incremental(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Build the fact table by upserting batches and updating spend as new snapshots arrive."""
    tables = InputTables(spark, data_dir)
    return update_facts(
        tables.read("invitee_events"),
        tables.read("channel_map"),
        tables.read("spend_snapshots"),
        new_work_folder(spark, "incremental-facts"),
        batches,
    )


def booking_csv_export(
    spark: SparkSession, data_dir: str, run_time: datetime = EXPORT_RUN_TIME
) -> DataFrame:
    """Export stored events with channel and previous-day spend to CSV, and read them back."""
    tables = InputTables(spark, data_dir)
    export = exports.export_bookings(
        tables.read("event_objects"),
        tables.read("channel_map"),
        tables.read("spend_snapshots"),
        run_time,
        new_work_folder(spark, "csv-export"),
    )
    return export.select(
        "object_key",
        col("created_date").cast("date"),
        exact_column("payload.uri").alias("meeting_id"),
        exact_column("payload.scheduled_event.uri").alias("booking_id"),
        exact_column("payload.scheduled_event.start_time").alias("start_time"),
        "raw_body",
        "channel",
        col("date").cast("date").alias("spend_date"),
        col("spend").cast(AMOUNT),
    )


def _load_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_export_records(InputTables(spark, data_dir).read("export_records"))


def export_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed records of the CSV export as typed booking facts."""
    folder = new_work_folder(spark, "imported-facts")
    return exports.import_export(
        _load_export(spark, data_dir), folder, "record_no"
    ).facts.select(
        "record_no",
        "booking_id",
        "meeting_id",
        "employee_id",
        col("channel").alias("source"),
        "created_date",
        "booking_timestamp",
        "booking_date",
        "spend",
        "raw_body",
    )


def host_names_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host names that the dashboard parses from the CSV export's membership lists."""
    facts = build_export_facts(_load_export(spark, data_dir), "record_no")
    return explode_hosts(facts).select("record_no", "place", "user_name")


def export_host_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per host, the CSV export entries lost to the dashboard's quote replacement."""
    return audit_host_name_parsing(_load_export(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all six dashboard tabs from the CSV export and return their headline metrics."""
    tabs = reports.refresh_dashboard(
        _load_export(spark, data_dir), new_work_folder(spark, "dashboard")
    )
    return reports.build_headline_metrics(tabs)


def observed_hours_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV export's heatmap cells: all seven weekdays by observed call start hour."""
    slot_counts = materialize(
        time_slots(build_export_facts(_load_export(spark, data_dir)))
    )
    heatmap = weekday_hour_heatmap(slot_counts, hours=None)
    return unpivot_heatmap(overwrite_table(heatmap, new_work_folder(spark, "heatmap")))


def event_log_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all reports from the stored event files in one job and return headline metrics."""
    tables = InputTables(spark, data_dir)
    report_tables = reports.report_event_files(
        tables.read("event_objects"),
        tables.read("channel_map"),
        tables.spend(),
        new_work_folder(spark, "reports"),
    )
    return reports.build_headline_metrics(report_tables)


def webhook_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from raw webhook requests to the channel leaderboard."""
    tables = InputTables(spark, data_dir)
    return webhooks_to_leaderboard(
        tables.read("webhook_deliveries"),
        tables.read("channel_map"),
        tables.spend(),
        new_work_folder(spark, "webhooks-to-leaderboard"),
    )
