"""Queries that populate, profile and clean the event log."""

from pyspark.sql import DataFrame, SparkSession

from callyield.functions.text import exact_column
from callyield.operators import (
    documents,
    event_types,
    fields,
    flatten,
    quality,
    selection,
)
from callyield.plans.cleaning import quarantine_events, remove_redeliveries
from callyield.plans.event_files import (
    compact_event_files,
    load_event_files,
    publish_typed_events,
)
from callyield.plans.ingest import ingest_webhooks, replay_wrapped_bodies
from callyield.session import new_work_folder
from callyield.sources.tables import InputTables


def webhook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all webhook deliveries into a new JSON event log and return its contents."""
    deliveries = InputTables(spark, data_dir).read("webhook_deliveries")
    return ingest_webhooks(deliveries, new_work_folder(spark, "event-log"))


def wrapped_body_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events from bodies that are not valid JSON, and report each one's replay outcome."""
    deliveries = InputTables(spark, data_dir).read("webhook_deliveries")
    return replay_wrapped_bodies(
        deliveries, new_work_folder(spark, "event-log")
    ).select(
        "delivery_id", "place", "outcome", "meeting_id", "event_kind", "booking_id"
    )


def event_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count the JSON files under the event log's prefix."""
    return documents.file_listing(InputTables(spark, data_dir).read("event_objects"))


def event_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all event files into a fully flattened table and return the main fields."""
    objects = InputTables(spark, data_dir).read("event_objects")
    return load_event_files(
        objects, new_work_folder(spark, "flat-events")
    ).table.select(
        "object_key",
        "readable",
        "created_at",
        "created_by",
        exact_column("payload.uri").alias("meeting_id"),
        exact_column("payload.scheduled_event.uri").alias("booking_id"),
        exact_column("payload.scheduled_event.event_type").alias("event_type"),
        exact_column("payload.scheduled_event.start_time").alias("start_time"),
        "n_members",
        "raw_body",
    )


def typed_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a flat, typed event table and return each column's type, value count and total."""
    objects = InputTables(spark, data_dir).read("event_objects")
    table = publish_typed_events(objects, new_work_folder(spark, "typed-events"))
    return flatten.column_totals(table)


def event_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small event files into one table and return its daily manifest."""
    objects = InputTables(spark, data_dir).read("event_objects")
    return compact_event_files(objects, new_work_folder(spark, "compacted-events"))


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.shape_fields(
        documents.event_files(InputTables(spark, data_dir).read("event_objects"))
    )


def event_log_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the fully flattened event files."""
    return fields.table_shape(_fields(spark, data_dir))


def event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift in event files: when each field appears, disappears or changes type."""
    return fields.field_profile(_fields(spark, data_dir))


def event_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five events in the log."""
    return quality.preview_events(InputTables(spark, data_dir).events()).select(
        "place",
        "delivery_id",
        "created_at",
        "meeting_id",
        "booking_id",
        "event_type",
        "payload.scheduled_event.start_time",
    )


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged events per event type, sorted by descending count."""
    return event_types.count_event_types(InputTables(spark, data_dir).events())


def tracked_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged events for only the event types in the channel map."""
    return event_types.count_tracked_event_types(
        InputTables(spark, data_dir).attributed_events()
    )


def unmapped_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event types with no channel mapping, and flag misspellings of paid types."""
    tables = InputTables(spark, data_dir)
    return event_types.unmapped_event_types(tables.events(), tables.read("channel_map"))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the dashboard's channel and host filters."""
    return selection.filter_options(InputTables(spark, data_dir).attributed_events())


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events that are invalid for reporting, and return them with rejection reasons."""
    events = InputTables(spark, data_dir).read("invitee_events")
    result = quarantine_events(events, new_work_folder(spark, "validated-events"))
    return result.rejected.select("delivery_id", "received_at", "reasons")


def redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the log and return each event's first delivery."""
    events = InputTables(spark, data_dir).read("invitee_events")
    return remove_redeliveries(
        events, new_work_folder(spark, "first-deliveries")
    ).select(
        "delivery_id",
        "meeting_id",
        "event_kind",
        "received_at",
        "copies",
        "last_received_at",
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival delay of each day's events, to show when its metrics become reliable."""
    return quality.late_arrival_audit(InputTables(spark, data_dir).events())


def missing_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, events that are implied by other events but were never received."""
    return quality.missing_event_audit(InputTables(spark, data_dir).events())


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour between webhook deliveries, which are likely outages."""
    return quality.find_delivery_gaps(
        InputTables(spark, data_dir).read("invitee_events")
    )


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the full event log to one column per field, named by its dotted path."""
    return flatten.flatten_structs(InputTables(spark, data_dir).read("invitee_events"))
