"""Incrementally update the fact table and its spend without reloading the event history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct
from pyspark.sql.types import DateType, LongType

from callyield.functions.times import utc_date, week_start
from callyield.operators.enrich import (
    attribute_channels,
    canonicalize_events,
    with_aggregated_spend,
)
from callyield.operators.spend import (
    get_snapshot_date_for_run,
    list_snapshot_dates,
    get_snapshot,
)
from callyield.plans.batches import Batch, get_high_watermark, get_pending_batches
from callyield.schemas import TEXT, TOTAL_AMOUNT, struct_type
from callyield.sources.parquet import overwrite_table
from callyield.sources.partitions import (
    in_partitions,
    get_partition_values,
    rebalance_for_write,
)
from callyield.sources.upsert_table import UpsertTable

# Sentinel snapshot date for runs that predate the first snapshot. It matches no spend.
NO_SNAPSHOT = date.min

_SCHEMA = struct_type(
    delivery_id=TEXT,
    booking_id=TEXT,
    channel=TEXT,
    created_date=DateType(),
    booking_date=DateType(),
    spend_rows=LongType(),
    spend=TOTAL_AMOUNT,
    ingest_week=DateType(),
)
_PRICE_KEY_COLUMNS = ("ingest_week", "channel", "created_date")
_PRICE_COLUMNS = ("spend_rows", "spend")
_NON_PRICE_COLUMNS = [name for name in _SCHEMA.names if name not in _PRICE_COLUMNS]


def open_fact_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the fact table: one row per delivery, partitioned by ingest week."""
    return UpsertTable(spark, path, _SCHEMA, "ingest_week")


def _get_pricing_snapshot_date(table: UpsertTable) -> date:
    return date.fromisoformat(
        table.progress().get("snapshot_date", NO_SNAPSHOT.isoformat())
    )


def _read_stored_prices(table: UpsertTable) -> DataFrame:
    """Read stored prices per ingest week, channel and day. The date range bounds the row count."""
    if prices_dir := table.progress().get("prices"):
        return table.spark.read.parquet(f"{table.path}/{prices_dir}").select(
            *_PRICE_KEY_COLUMNS, *_PRICE_COLUMNS
        )
    return (
        table.read_for_update().select(*_PRICE_KEY_COLUMNS, *_PRICE_COLUMNS).distinct()
    )


def _compute_new_prices(
    table: UpsertTable, incoming: DataFrame, spend: DataFrame
) -> DataFrame:
    """Recompute the `_read_stored_prices` lookup, flagging keys with new rows or changed prices."""
    existing = _read_stored_prices(table).select(
        *_PRICE_KEY_COLUMNS, struct(*_PRICE_COLUMNS).alias("was")
    )
    price_keys = (
        existing.unionByName(
            incoming.select(*_PRICE_KEY_COLUMNS).distinct(), allowMissingColumns=True
        )
        .groupBy(*_PRICE_KEY_COLUMNS)
        .agg(F.max("was").alias("was"), bool_or(col("was").isNull()).alias("grows"))
    )
    return with_aggregated_spend(price_keys, spend).withColumn(
        "changes", col("was") != struct(*_PRICE_COLUMNS)
    )


def _get_rows_to_rewrite(
    table: UpsertTable, incoming: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return all rows, without price columns, of partitions with incoming rows or stale prices."""
    if not table.exists():
        return rebalance_for_write(incoming, "ingest_week")
    existing = table.read_for_update().select(*_NON_PRICE_COLUMNS)
    has_new_rows, has_price_changes = (
        in_partitions(
            "ingest_week", get_partition_values(prices.filter(flag), "ingest_week")
        )
        for flag in ("grows", "changes")
    )
    retained_rows = existing.filter(has_new_rows).join(
        incoming, "delivery_id", "left_anti"
    )
    # Partitions with only price changes are copied file by file, without a shuffle.
    rows_to_reprice = existing.filter(has_price_changes & ~has_new_rows)
    return rebalance_for_write(incoming.union(retained_rows), "ingest_week").union(
        rows_to_reprice
    )


def _contains_all_deliveries(table: UpsertTable, incoming: DataFrame) -> bool:
    partition_filter = in_partitions(
        "ingest_week", get_partition_values(incoming, "ingest_week")
    )
    return incoming.join(
        table.read().filter(partition_filter), "delivery_id", "left_anti"
    ).isEmpty()


def load_batch(
    table: UpsertTable,
    batch: Batch,
    channel_map: DataFrame,
    snapshots: DataFrame,
    snapshot_date: date,
) -> None:
    """Upsert a batch of events and reprice the whole table from a single spend snapshot.

    Only weekly partitions with new rows, or with restated or removed prices, are read and
    rewritten. Replaying an earlier run is a no-op, and prices never revert to an older
    snapshot.
    """
    incoming = (
        attribute_channels(canonicalize_events(batch.events), channel_map)
        .withColumn("ingest_week", week_start(utc_date("received_at")))
        .select(*_NON_PRICE_COLUMNS)
    )
    if snapshot_date < (current_snapshot_date := _get_pricing_snapshot_date(table)):
        if _contains_all_deliveries(table, incoming):
            return
        raise ValueError(
            f"{table.path} needs the spend snapshot of {current_snapshot_date} or a newer one"
        )

    spend = get_snapshot(snapshots, snapshot_date)
    saved_progress = table.progress()
    # The commit points to one of two alternating directories, so prices and rows update atomically.
    prices_dir = (
        "prices/b" if saved_progress.get("prices") == "prices/a" else "prices/a"
    )
    prices = overwrite_table(
        _compute_new_prices(table, incoming, spend), f"{table.path}/{prices_dir}"
    )
    pricing_progress = {
        "snapshot_date": snapshot_date.isoformat(),
        "prices": prices_dir,
    }
    rows = with_aggregated_spend(_get_rows_to_rewrite(table, incoming, prices), spend)
    table.replace_partitions(
        rows, {**saved_progress, **batch.progress, **pricing_progress}
    )


def update_facts(
    events: DataFrame,
    channel_map: DataFrame,
    snapshots: DataFrame,
    output: str,
    batches: int = 1,
) -> DataFrame:
    """Update the fact table from the event log and the latest snapshot, and return it.

    A backlog is split into `batches` batches, so an interruption loses at most one. Every batch
    except the last uses the latest snapshot available as of the end of that batch.
    """
    table = open_fact_table(events.sparkSession, output)
    snapshot_dates = list_snapshot_dates(snapshots)
    pending_batches = get_pending_batches(events, table, batches)
    if not pending_batches and (watermark := get_high_watermark(table)):
        pending_batches = [Batch(events.limit(0), watermark)]
    for batch in pending_batches:
        as_of_date = max(
            get_snapshot_date_for_run(batch.received_until),
            _get_pricing_snapshot_date(table),
        )
        eligible_dates = [
            day
            for day in snapshot_dates
            if day <= as_of_date or batch is pending_batches[-1]
        ]
        load_batch(
            table,
            batch,
            channel_map,
            snapshots,
            max(eligible_dates, default=NO_SNAPSHOT),
        )
    return table.read().drop("ingest_week")
