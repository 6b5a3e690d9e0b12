"""Incrementally maintained report tables with exact distinct counts.

Spark does not support exact distinct counts on a stream. These jobs keep one state row per distinct
key, and increment the table's counts for keys first seen in a micro-batch. The state is an
aggregation rather than `dropDuplicates`, because only an aggregation combines the duplicates of a
hot key before the shuffle. It counts rows per key, and a key is new if its count in the batch
equals its running total. No watermark or timeout is involved.

Every job takes a stream, an output table path, a checkpoint location and a trigger interval.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, TimestampType

from callyield.functions.numbers import total_amount
from callyield.functions.times import month_start, utc_date, week_label
from callyield.operators.channels import channel_leaderboard, with_cpb
from callyield.operators.documents import delivery_health
from callyield.operators.enrich import (
    attribute_channels,
    canonicalize_events,
    with_aggregated_spend,
)
from callyield.operators.hosts import explode_selected_hosts
from callyield.operators.lifecycle import is_cancellation, is_creation
from callyield.operators.selection import drop_missing, drop_null_computed
from callyield.schemas import TEXT, TOTAL_AMOUNT, struct_type
from callyield.sources.commits import Progress
from callyield.sources.merged_table import MergeOnReadTable
from callyield.sources.parquet import overwrite_table, read_if_exists
from callyield.sources.upsert_table import UpsertTable
from callyield.streaming.runtime import ExactlyOnceSink, start_update_stream

_HEALTH_COUNT_COLUMNS = (
    "deliveries",
    "n_missing",
    "n_invalid",
    "n_events",
    "n_other",
    "n_bytes",
)
_SEAT_COUNT_COLUMNS = ("seats", "canceled_seats", "active_seats")


def _count_conditions_by_key(
    stream: DataFrame, keys: list[str], *passthrough_cols: str, **conditions: Column
) -> DataFrame:
    """Union each micro-batch's rows, flagged 0/1 per condition, with their keys' running totals."""
    flags = (
        condition.cast("bigint").alias(name) for name, condition in conditions.items()
    )
    flagged_df = stream.select(*keys, *passthrough_cols, *flags)
    totals = flagged_df.groupBy(*keys).agg(
        *(F.sum(name).alias(f"{name}_ever") for name in conditions)
    )
    return totals.unionByName(flagged_df, allowMissingColumns=True)


def _first_occurrence_flag(name: str) -> Column:
    """Aggregate a `_count_conditions_by_key` key: 1 if this batch first meets `name`, else 0."""
    is_first = (F.sum(name) > 0) & (F.sum(name) == F.max(f"{name}_ever"))
    return is_first.cast("bigint").alias(name)


def _build_additive_sink(
    table: UpsertTable,
    keys: list[str],
    metric_cols: Iterable[str],
    aggregate_batch: Callable[[DataFrame], DataFrame],
) -> ExactlyOnceSink:
    """Build a sink that aggregates each micro-batch and adds its `metric_cols` to stored totals."""

    def upsert_batch(batch: DataFrame, progress: Progress) -> None:
        changes = aggregate_batch(batch).persist()
        try:
            table.upsert(
                changes, keys, {name: F.sum(name) for name in metric_cols}, progress
            )
        finally:
            changes.unpersist()

    return ExactlyOnceSink(table, upsert_batch)


def daily_bookings_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table maintained by `start_daily_bookings`."""
    schema = struct_type(
        booking_date=DateType(), source=TEXT, bookings=LongType(), month=DateType()
    )
    return UpsertTable(spark, path, schema, "month")


def start_daily_bookings(
    events: DataFrame,
    channel_map: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain distinct booking counts per start date and channel."""
    distinct_keys = ["booking_date", "channel", "booking_id"]

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        increments = batch.groupBy(*distinct_keys).agg(
            _first_occurrence_flag("bookings")
        )
        return increments.groupBy("booking_date", col("channel").alias("source")).agg(
            F.sum("bookings").alias("bookings"),
            month_start("booking_date").alias("month"),
        )

    facts = attribute_channels(canonicalize_events(events), channel_map)
    valid_facts = drop_null_computed(drop_missing(facts, "channel"), "booking_date")
    counts = _count_conditions_by_key(
        valid_facts, distinct_keys, bookings=col("booking_id").isNotNull()
    )
    table = daily_bookings_table(events.sparkSession, output)
    sink = _build_additive_sink(
        table, ["month", "booking_date", "source"], ["bookings"], aggregate_batch
    )
    return start_update_stream(counts, sink, checkpoint, every)


def host_weekly_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table maintained by `start_host_weekly_meetings`."""
    schema = struct_type(
        user_name=TEXT,
        week=DateType(),
        week_label=TEXT,
        meetings=LongType(),
        month=DateType(),
    )
    return UpsertTable(spark, path, schema, "month")


def start_host_weekly_meetings(
    events: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain distinct meeting counts per host name and week."""
    distinct_keys = ["user_name", "week", "meeting_id"]

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        increments = batch.groupBy(*distinct_keys).agg(
            _first_occurrence_flag("meetings")
        )
        return increments.groupBy("user_name", "week").agg(
            F.sum("meetings").alias("meetings"),
            week_label(col("week")).alias("week_label"),
            month_start("week").alias("month"),
        )

    host_facts = explode_selected_hosts(canonicalize_events(events))
    counts = _count_conditions_by_key(
        host_facts, distinct_keys, meetings=col("meeting_id").isNotNull()
    )
    table = host_weekly_table(events.sparkSession, output)
    merge_keys = ["month", "week", "week_label", "user_name"]
    sink = _build_additive_sink(table, merge_keys, ["meetings"], aggregate_batch)
    return start_update_stream(counts, sink, checkpoint, every)


def read_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    """Read the leaderboard maintained by `start_channel_leaderboard`."""
    schema = struct_type(
        channel=TEXT,
        place=IntegerType(),
        total_bookings=LongType(),
        total_spend=TOTAL_AMOUNT,
        cpb=DoubleType(),
    )
    return read_if_exists(spark, f"{path}/leaderboard", schema)


def start_channel_leaderboard(
    events: DataFrame,
    channel_map: DataFrame,
    spend: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain per-channel totals in `<output>/totals` and rankings in `<output>/leaderboard`."""
    distinct_keys = ["channel", "booking_id"]

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        bookings = batch.groupBy(*distinct_keys).agg(
            _first_occurrence_flag("is_new"),
            F.sum("spend").alias("spend"),
            F.min("received_at").alias("received_at"),
        )
        return bookings.groupBy("channel").agg(
            F.sum("is_new").alias("total_bookings"),
            total_amount("spend").alias("total_spend"),
            F.min(utc_date("received_at")).alias("since"),
        )

    schema = struct_type(
        channel=TEXT,
        total_bookings=LongType(),
        total_spend=TOTAL_AMOUNT,
        since=DateType(),
    )
    totals = UpsertTable(events.sparkSession, f"{output}/totals", schema, "since")
    totals_sink = _build_additive_sink(
        totals, ["channel"], ["total_bookings", "total_spend"], aggregate_batch
    )

    def update_leaderboard(batch: DataFrame, batch_id: int) -> None:
        totals_sink(batch, batch_id)
        overwrite_table(
            channel_leaderboard(with_cpb(totals.read().drop("since"))),
            f"{output}/leaderboard",
        )

    facts = drop_missing(
        attribute_channels(canonicalize_events(events), channel_map), "channel"
    )
    is_booking = col("booking_id").isNotNull()
    counts = _count_conditions_by_key(
        with_aggregated_spend(facts, spend),
        distinct_keys,
        "spend",
        "received_at",
        is_new=is_booking,
    )
    return start_update_stream(counts, update_leaderboard, checkpoint, every)


def delivery_health_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table maintained by `start_delivery_health`."""
    count_fields = dict.fromkeys(_HEALTH_COUNT_COLUMNS, LongType())
    schema = struct_type(window_start=TimestampType(), **count_fields, month=DateType())
    return UpsertTable(spark, path, schema, "month")


def start_delivery_health(
    deliveries: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly `delivery_health` metrics. All are additive, so no state store is needed."""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return delivery_health(batch).withColumn(
            "month", month_start(utc_date("window_start"))
        )

    table = delivery_health_table(deliveries.sparkSession, output)
    sink = _build_additive_sink(
        table, ["month", "window_start"], _HEALTH_COUNT_COLUMNS, aggregate_batch
    )
    return start_update_stream(deliveries, sink, checkpoint, every)


def _aggregate_seat_totals(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _SEAT_COUNT_COLUMNS)
    last_received_at = F.max("last_received_at").alias("last_received_at")
    return rows.groupBy("booking_id").agg(*sums, last_received_at)


def booking_seats_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table to which `start_booking_seats` appends each micro-batch's booking deltas."""
    count_fields = dict.fromkeys(_SEAT_COUNT_COLUMNS, LongType())
    schema = struct_type(
        booking_id=TEXT, **count_fields, last_received_at=TimestampType()
    )
    return MergeOnReadTable(spark, path, schema, _aggregate_seat_totals)


def start_booking_seats(
    events: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain seats per booking. Cancellations are final, even with a late or missing creation."""
    seat_keys = ["booking_id", "meeting_id"]
    table = booking_seats_table(events.sparkSession, output)

    def append_batch(batch: DataFrame, progress: Progress) -> None:
        changes = batch.groupBy(*seat_keys).agg(
            _first_occurrence_flag("seats"),
            _first_occurrence_flag("canceled_seats"),
            F.max("received_at").alias("last_received_at"),
        )
        active_seats = col("seats") - col("canceled_seats")
        table.append(changes.withColumn("active_seats", active_seats), progress)

    seat_events = canonicalize_events(events.filter(is_creation() | is_cancellation()))
    conditions = {"seats": lit(True), "canceled_seats": is_cancellation()}
    counts = _count_conditions_by_key(
        drop_missing(seat_events, *seat_keys), seat_keys, "received_at", **conditions
    )
    return start_update_stream(
        counts, ExactlyOnceSink(table, append_batch), checkpoint, every
    )
