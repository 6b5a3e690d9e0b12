"""Maintain one current row per meeting, handling duplicate, late and out-of-order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import TimestampType

from callyield.operators.enrich import attribute_channels, canonicalize_events
from callyield.operators.grouping import aggregate_by_id
from callyield.operators.lifecycle import is_cancellation, is_creation
from callyield.operators.selection import drop_missing
from callyield.plans.batches import get_pending_batches
from callyield.schemas import TEXT, struct_type
from callyield.sources.commits import Progress
from callyield.sources.merged_table import MergeOnReadTable

_SCHEMA = struct_type(
    meeting_id=TEXT,
    status=TEXT,
    delivery_id=TEXT,
    booking_id=TEXT,
    start_time=TimestampType(),
    channel=TEXT,
    first_received_at=TimestampType(),
    received_at=TimestampType(),
)
_WINNING_EVENT_COLUMNS = (
    "received_at",
    "delivery_id",
    "status",
    "booking_id",
    "start_time",
    "channel",
)


def _resolve_current_status(rows: DataFrame) -> DataFrame:
    winning_event = F.max(struct(col("status") == "canceled", *_WINNING_EVENT_COLUMNS))
    first_received_at = F.min("first_received_at").alias("first_received_at")
    event_columns = (winning_event[name].alias(name) for name in _WINNING_EVENT_COLUMNS)
    return aggregate_by_id(
        rows, ["meeting_id"], first_received_at, *event_columns
    ).select(*_SCHEMA.names)


def open_meeting_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the merge-on-read meeting table. Batches are appended without reading existing rows."""
    return MergeOnReadTable(spark, path, _SCHEMA, _resolve_current_status)


def upsert_meetings(
    table: MergeOnReadTable,
    events: DataFrame,
    channel_map: DataFrame,
    progress: Progress | None = None,
) -> None:
    """Upsert a batch of events into the meeting table.

    Cancellations take precedence over creations, with ties broken by latest arrival. Taking the
    maximum is order-independent and idempotent, so batches can be reordered or replayed safely.
    """
    status_events = canonicalize_events(
        events.filter(is_creation() | is_cancellation())
    )
    updates = attribute_channels(
        drop_missing(status_events, "meeting_id"), channel_map
    ).withColumns(
        {
            "status": when(is_cancellation(), "canceled").otherwise("active"),
            "start_time": col("booking_timestamp"),
            "first_received_at": col("received_at"),
        }
    )
    table.append(updates, progress)


def update_meetings(
    events: DataFrame, channel_map: DataFrame, output: str, batches: int = 1
) -> DataFrame:
    """Merge the events that are new since the last run into the meeting table, and return it."""
    table = open_meeting_table(events.sparkSession, output)
    for batch in get_pending_batches(events, table, batches):
        upsert_meetings(table, batch.events, channel_map, batch.progress)
    return table.read().drop("received_at")
