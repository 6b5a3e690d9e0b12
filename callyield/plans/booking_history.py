"""A versioned (SCD Type 2) table of each booking's start time and channel.

Events for the same booking may disagree on these, which is why a report can count a booking under
two dates or channels. The history records when each value was valid.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when
from pyspark.sql.types import IntegerType, LongType, TimestampType

from callyield.operators.enrich import attribute_channels, canonicalize_events
from callyield.operators.joins import join_dimension, join_skewed
from callyield.operators.lifecycle import ARRIVAL_ORDER_COLUMNS
from callyield.operators.ordered import (
    SkewAwareGroups,
    detect_group_skew,
    with_running_totals,
    with_next_row,
)
from callyield.operators.selection import drop_missing, drop_null_computed
from callyield.plans.batches import get_pending_batches
from callyield.schemas import TEXT, struct_type
from callyield.session import materialize_table
from callyield.sources.commits import Progress
from callyield.sources.merged_table import MergeOnReadTable

_TRACKED_COLUMNS = ("start_time", "event_type")
_ORDER_COLUMNS = ("seen_at", *ARRIVAL_ORDER_COLUMNS)
_TIMESTAMP = TimestampType()
_OBSERVATIONS_SCHEMA = struct_type(
    booking_id=TEXT,
    start_time=_TIMESTAMP,
    event_type=TEXT,
    seen_at=_TIMESTAMP,
    received_at=_TIMESTAMP,
    delivery_id=TEXT,
)
_VERSIONS_SCHEMA = struct_type(
    booking_id=TEXT,
    version=IntegerType(),
    start_time=_TIMESTAMP,
    event_type=TEXT,
    channel=TEXT,
    valid_from=_TIMESTAMP,
    valid_to=_TIMESTAMP,
    n_rows=LongType(),
    revision=LongType(),
)


def _get_latest_revisions(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy("booking_id").agg(F.max("revision").alias("revision"))
    return join_skewed(versions, latest, latest.columns, "left_semi").select(
        *_VERSIONS_SCHEMA.names
    )


def open_history_table(spark: SparkSession, base_path: str) -> MergeOnReadTable:
    """Open `<base_path>/versions`, where a booking's latest revision supersedes all earlier ones."""
    return MergeOnReadTable(
        spark, f"{base_path}/versions", _VERSIONS_SCHEMA, _get_latest_revisions
    )


def _build_versions(
    observations: DataFrame, booking_groups: SkewAwareGroups
) -> DataFrame:
    """Collapse a booking's consecutive observations with the same start time and event type."""
    has_changed = struct(*(col(f"next.{name}") for name in _TRACKED_COLUMNS)) != struct(
        *_TRACKED_COLUMNS
    )
    is_superseded = col("next").isNotNull() & has_changed
    version = (col("changes") - is_superseded.cast("int") + 1).cast("int")
    with_next = with_next_row(
        observations,
        _ORDER_COLUMNS,
        [*_TRACKED_COLUMNS, "seen_at"],
        within=booking_groups,
    )
    return (
        with_running_totals(
            with_next,
            _ORDER_COLUMNS,
            {"changes": is_superseded.cast("int")},
            within=booking_groups,
        )
        .groupBy("booking_id", *_TRACKED_COLUMNS, version.alias("version"))
        .agg(
            F.min("seen_at").alias("valid_from"),
            F.max(when(is_superseded, col("next.seen_at"))).alias("valid_to"),
            count("*").alias("n_rows"),
        )
    )


def _rebuild_affected_versions(
    observations: MergeOnReadTable, batch: DataFrame
) -> DataFrame:
    """Rebuild all versions of the bookings that appear in `batch`."""
    unmerged = observations.read_unmerged()
    affected_ids = batch.select("booking_id").distinct()
    booking_groups = detect_group_skew(unmerged, "booking_id")

    def filter_affected(df: DataFrame) -> DataFrame:
        return join_dimension(df, affected_ids, "booking_id", "left_semi")

    # Merging after the join reuses its shuffle, but would keep a skewed booking in one task.
    affected_observations = booking_groups.apply(
        unmerged,
        ordinary=lambda df: observations.merge(filter_affected(df)),
        crowded=lambda df: filter_affected(observations.merge(df)),
    )
    return _build_versions(affected_observations, booking_groups)


def merge_into_history(
    events: DataFrame,
    channel_map: DataFrame,
    base_path: str,
    progress: Progress | None = None,
) -> None:
    """Merge a batch of events and rewrite the versions of the affected bookings.

    A late event can split a stored version, so `<base_path>/sightings` keeps a narrow row for every
    event. The merge is idempotent and independent of batch order.
    """
    spark = events.sparkSession
    canonical_events = canonicalize_events(events).withColumns(
        {
            "start_time": col("booking_timestamp"),
            "seen_at": coalesce("created_timestamp", "received_at"),
        }
    )
    valid_events = drop_null_computed(
        drop_missing(canonical_events, "booking_id", "event_type"), "start_time"
    )
    batch = materialize_table(valid_events.select(*_OBSERVATIONS_SCHEMA.names))
    observations = MergeOnReadTable(
        spark, f"{base_path}/sightings", _OBSERVATIONS_SCHEMA, lambda df: df.distinct()
    )
    observations.append(batch)

    history = open_history_table(spark, base_path)
    revision = history.progress().get("revision", 0) + 1
    versions = attribute_channels(
        _rebuild_affected_versions(observations, batch), channel_map
    )
    history.append(
        versions.withColumn("revision", lit(revision)),
        {**(progress or history.progress()), "revision": revision},
        is_merged=True,
    )


def update_booking_history(
    events: DataFrame, channel_map: DataFrame, output: str, batches: int = 1
) -> DataFrame:
    """Incrementally merge new events into the booking history and return the updated history.

    A version is a maximal run of a booking's events with the same start time and event type. Events
    are ordered by event time, falling back to arrival time if it cannot be parsed.
    """
    history = open_history_table(events.sparkSession, output)
    for batch in get_pending_batches(events, history, batches):
        merge_into_history(batch.events, channel_map, output, batch.progress)
    return history.read().drop("revision")
