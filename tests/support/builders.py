"""Builders for small test inputs. All names, addresses and identifiers are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callyield import schemas
from callyield.operators.enrich import attribute_channels, canonicalize_events
from callyield.sources.tables import TABLE_SCHEMAS

CHANNEL_MAP = [
    {"type_uri": "type/social", "channel": "social_ads"},
    {"type_uri": "type/video", "channel": "video_ads"},
    {"type_uri": "type/clip", "channel": "clip_ads"},
]

_id_counter = count(1)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_host(name: str | None, user_uri: str | None = None) -> dict:
    return {"user_uri": user_uri or f"user/{name}", "user_name": name}


def make_event(
    meeting: str | None = "m1",
    booking: str | None = "b1",
    event_type: str | None = "type/social",
    created: str | None = "2024-01-01T10:00:00Z",
    start: str | None = "2024-01-03T09:00:00Z",
    hosts: tuple = ("Ana",),
    *,
    end: str | None = None,
    kind: str | None = schemas.CREATED,
    received: str = "2024-01-01T10:00:01",
    **payload,
) -> dict:
    """Build an event log row with a unique, monotonically increasing delivery_id."""
    scheduled_event = {
        "uri": booking,
        "event_type": event_type,
        "start_time": start,
        "end_time": end,
        "event_memberships": [
            make_host(host) if isinstance(host, str) else host for host in hosts
        ],
    }
    return {
        "delivery_id": f"{next(_id_counter):032x}",
        "received_at": parse_utc(received),
        "event_kind": kind,
        "created_at": created,
        "created_by": "user/owner",
        "payload": {"uri": meeting, "scheduled_event": scheduled_event, **payload},
    }


def make_spend_row(
    spend_date: str | None, channel: str | None, amount, snapshot: str = "2024-01-31"
) -> dict:
    return {
        "snapshot_date": date.fromisoformat(snapshot),
        "spend_date": spend_date and date.fromisoformat(spend_date),
        "channel": channel,
        "spend": None if amount is None else Decimal(str(amount)),
    }


def make_delivery(body: str | None, received: str = "2024-01-01T10:00:01") -> dict:
    return {
        "delivery_id": f"{next(_id_counter):032x}",
        "received_at": parse_utc(received),
        "body": body,
    }


def make_event_object(
    text: str, key: str | None = None, last_modified: str = "2024-01-01T10:00:01"
) -> dict:
    return {
        "object_key": key or f"events/{next(_id_counter):08d}.json",
        "last_modified": parse_utc(last_modified),
        "object_text": text,
    }


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the named input table."""
    return spark.createDataFrame(
        _to_arrow_table(rows, TABLE_SCHEMAS[table_name]), TABLE_SCHEMAS[table_name]
    )


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        _to_arrow_table([dict(zip(schema.names, row)) for row in rows], schema), schema
    )


def make_attributed_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    canonical_df = canonicalize_events(make_table_df(spark, "invitee_events", events))
    return attribute_channels(
        canonical_df, make_table_df(spark, "channel_map", CHANNEL_MAP)
    )


def append_parquet_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append `rows` to the named table in `data_dir` as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, TABLE_SCHEMAS[table_name]),
        table_dir / f"{next(_id_counter):08d}.parquet",
    )
