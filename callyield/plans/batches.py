"""Incremental loading: find the events a table has not loaded yet and split them into batches.

A table tracks which input parts it has loaded rather than a timestamp, so late-arriving events are
never skipped. A part is an input file or, if the input is not a plain file scan, an arrival date
with its exact set of deliveries. A part that changes is reloaded, which is idempotent.
"""

import hashlib
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date, unix_micros, xxhash64

from callyield.functions.times import utc_date
from callyield.sources.commits import Progress
from callyield.sources.merged_table import MergeOnReadTable
from callyield.sources.upsert_table import UpsertTable

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Batch:
    """Events received up to `received_until`, and the progress to commit once they are loaded."""

    events: DataFrame
    received_until: datetime
    progress: Progress = field(default_factory=dict)


def get_high_watermark(table: UpsertTable | MergeOnReadTable) -> datetime | None:
    """Return the latest arrival time loaded into the table, or None before its first batch."""
    watermark = table.progress().get("received_until")
    return datetime.fromisoformat(watermark) if watermark else None


def _is_plain_file_scan(events: DataFrame) -> bool:
    plan = events._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation" and not plan.metadataOutput().isEmpty()


def _parts(events: DataFrame) -> tuple[Column, Column]:
    """Return the key of a row's input part, and an aggregate that identifies the part's version."""
    if _is_plain_file_scan(events):
        # This reads no data columns, and filtering on it prunes files before they are opened.
        metadata_fields = ("file_path", "file_size", "file_modification_time")
        return xxhash64(*(f"_metadata.{name}" for name in metadata_fields)), lit(0)
    checksum = F.sum(xxhash64("delivery_id").cast("decimal(28, 0)"))
    return unix_date(utc_date("received_at")), checksum


def get_pending_batches(
    events: DataFrame, table: UpsertTable | MergeOnReadTable, max_batches: int
) -> list[Batch]:
    """Split events from parts not yet in `table` into up to `max_batches` equal arrival intervals."""
    checkpoint = table.progress()
    received_at = col("received_at")
    loaded_parts = set(checkpoint.get("parts", ()))
    part_key, part_version = _parts(events)
    input_parts = events.groupBy(part_key.alias("part")).agg(part_version).collect()
    pending_parts = {
        f"{key}:{version}": key
        for key, version in input_parts
        if f"{key}:{version}" not in loaded_parts
    }
    if not pending_parts:
        return []
    events = events.filter(part_key.isin(list(pending_parts.values())))
    backlog_hash = hashlib.sha256(" ".join(sorted(pending_parts)).encode()).hexdigest()
    if checkpoint.get("backlog") == backlog_hash:
        events = events.filter(
            received_at > datetime.fromisoformat(checkpoint["backlog_until"])
        )

    arrival_range = events.agg(
        unix_micros(F.min(received_at)), unix_micros(F.max(received_at))
    ).first()
    first_arrival, last_arrival = (
        _EPOCH + timedelta(microseconds=micros) for micros in arrival_range
    )
    start = first_arrival - timedelta(microseconds=1)
    watermark = get_high_watermark(table) or first_arrival
    boundaries = sorted(
        {
            start + (last_arrival - start) * step // max_batches
            for step in range(max_batches + 1)
        }
    )

    def build_progress(until: datetime) -> Progress:
        return {
            "parts": sorted(
                loaded_parts | pending_parts.keys()
                if until == last_arrival
                else loaded_parts
            ),
            "backlog": backlog_hash,
            "backlog_until": until.isoformat(),
            "received_until": max(until, watermark).isoformat(),
        }

    return [
        Batch(
            events.filter((received_at > after) & (received_at <= until)),
            until,
            build_progress(until),
        )
        for after, until in pairwise(boundaries)
    ]
