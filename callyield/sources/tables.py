"""The six input tables, stored as Parquet in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from callyield import schemas
from callyield.operators.enrich import (
    attribute_channels,
    canonicalize_events,
    with_aggregated_spend,
)
from callyield.operators.spend import get_latest_snapshot
from callyield.sources.parquet import read_stream, read_table

TABLE_SCHEMAS = {
    "invitee_events": schemas.INVITEE_EVENTS_SCHEMA,
    "webhook_deliveries": schemas.WEBHOOK_DELIVERIES_SCHEMA,
    "event_objects": schemas.EVENT_OBJECTS_SCHEMA,
    "export_records": schemas.EXPORT_RECORDS_SCHEMA,
    "spend_snapshots": schemas.SPEND_SNAPSHOTS_SCHEMA,
    "channel_map": schemas.CHANNEL_MAP_SCHEMA,
}


@dataclass(frozen=True)
class InputTables:
    """Reader for a directory containing `<name>.parquet` for each table in `TABLE_SCHEMAS`."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self._path(name), TABLE_SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream with its declared schema."""
        return read_stream(self.spark, self._path(name), TABLE_SCHEMAS[name])

    def spend(self) -> DataFrame:
        """Return the latest spend snapshot."""
        return get_latest_snapshot(self.read("spend_snapshots"))

    def events(self) -> DataFrame:
        """Return the event log with its canonical columns."""
        return canonicalize_events(self.read("invitee_events"))

    def attributed_events(self) -> DataFrame:
        """Return `events` enriched with their attributed channel."""
        return attribute_channels(self.events(), self.read("channel_map"))

    def priced_events(self) -> DataFrame:
        """Return `attributed_events` enriched with the spend for their channel and day."""
        return with_aggregated_spend(self.attributed_events(), self.spend())

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
