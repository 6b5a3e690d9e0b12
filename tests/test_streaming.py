"""Tests that streaming results match batch queries despite out-of-order input, restarts and replays."""

import json
import os
from collections.abc import Iterator
from pathlib import Path
from unittest.mock import patch

import pytest

from callyield import cli
from callyield.plans.ingest import ingest_webhooks
from callyield.queries.sql import load_expected_sql
from callyield.sources.event_log import read_log
from callyield.sources.tables import InputTables
from callyield.streaming import deliveries, totals
from callyield.streaming.runtime import ExactlyOnceSink
from tests.support.builders import append_parquet_file, make_delivery, make_event
from tests.support.commands import build_cli_args
from tests.support.compare import assert_rows_equal, collect_rows, run_duckdb_sql
from tests.support.odd_tables import EdgeCaseTables


def read_parquet(spark, path):
    return spark.read.parquet(path)


def make_table_reader(open_table):
    return lambda spark, path: open_table(spark, path).read()


def uncommit_last_batch(checkpoint_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash right after the sink wrote the batch."""
    last_batch_id = max(
        int(file.name)
        for file in (checkpoint_dir / "commits").iterdir()
        if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink()


def write_input_batches(input_dir: Path) -> Iterator[None]:
    """Write the static tables, then append edge-case streaming input in two batches, yielding after each."""
    tables = EdgeCaseTables(seed=11).tables()
    streaming_tables = {
        name: tables.pop(name) for name in ("invitee_events", "webhook_deliveries")
    }
    for name, rows in tables.items():
        append_parquet_file(input_dir, name, rows)
    for batch_index in range(2):
        for name, rows in streaming_tables.items():
            append_parquet_file(input_dir, name, rows[batch_index::2])
        yield


def run_stream_with_replay(spark, command: str, base_dir: Path) -> None:
    """Run the stream after each input batch. The second run replays the first run's last micro-batch."""
    for _ in write_input_batches(base_dir):
        cli.main(build_cli_args(command, base_dir, base_dir), spark)
        uncommit_last_batch(base_dir / "checkpoint")


@pytest.mark.parametrize(
    ("command", "read", "statement"),
    [
        ("stream-ingest", read_log, "webhook_ingest"),
        ("stream-facts", read_parquet, "stream_booking_facts"),
        ("stream-quick-cancellations", read_parquet, "stream_quick_cancellations"),
        (
            "stream-daily-bookings",
            make_table_reader(totals.daily_bookings_table),
            "daily_bookings",
        ),
        ("stream-leaderboard", totals.read_leaderboard, "channel_leaderboard"),
        (
            "stream-host-weeks",
            make_table_reader(totals.host_weekly_table),
            "host_weekly_meetings",
        ),
        (
            "stream-health",
            make_table_reader(totals.delivery_health_table),
            "stream_delivery_health",
        ),
        (
            "stream-seats",
            make_table_reader(totals.booking_seats_table),
            "stream_booking_seats",
        ),
    ],
)
def test_stream_is_exactly_once_across_restarts(
    spark, tmp_path, command, read, statement
):
    run_stream_with_replay(spark, command, tmp_path)
    expected = run_duckdb_sql(load_expected_sql(statement), tmp_path)
    assert expected.num_rows > 0
    assert_rows_equal(
        read(spark, f"{tmp_path}/output").select(*expected.column_names),
        collect_rows(expected),
    )


def backdate_second_batch(checkpoint_dir: Path, millis: int) -> None:
    """Set the second batch's timestamp in the offset log to `millis` milliseconds before the first's."""
    first_lines, second_lines = (
        (checkpoint_dir / "offsets" / n).read_text().split("\n") for n in "01"
    )
    timestamp_override = {
        "batchTimestampMs": json.loads(first_lines[1])["batchTimestampMs"] - millis
    }
    second_lines[1] = json.dumps(json.loads(second_lines[1]) | timestamp_override)
    (checkpoint_dir / "offsets" / "1").write_text("\n".join(second_lines))
    (checkpoint_dir / "offsets" / ".1.crc").unlink()


@pytest.mark.parametrize("millis", [0, 1_000])
@pytest.mark.parametrize(
    ("command", "read", "statement"),
    [
        (
            "stream-daily-bookings",
            make_table_reader(totals.daily_bookings_table),
            "daily_bookings",
        ),
        ("stream-leaderboard", totals.read_leaderboard, "channel_leaderboard"),
        (
            "stream-host-weeks",
            make_table_reader(totals.host_weekly_table),
            "host_weekly_meetings",
        ),
        (
            "stream-seats",
            make_table_reader(totals.booking_seats_table),
            "stream_booking_seats",
        ),
    ],
)
def test_stream_tolerates_non_increasing_batch_timestamps(
    spark, tmp_path, command, read, statement, millis
):
    batches = write_input_batches(tmp_path)
    cli_args = build_cli_args(command, tmp_path, tmp_path)
    next(batches)
    cli.main(cli_args, spark)
    next(batches)
    with patch.object(ExactlyOnceSink, "__call__", side_effect=OSError("stopped")):
        with pytest.raises(Exception, match="stopped"):
            cli.main(cli_args, spark)
    backdate_second_batch(tmp_path / "checkpoint", millis)
    cli.main(cli_args, spark)
    expected = run_duckdb_sql(load_expected_sql(statement), tmp_path)
    assert_rows_equal(
        read(spark, f"{tmp_path}/output").select(*expected.column_names),
        collect_rows(expected),
    )


def test_dedup_stream_emits_each_event_once_unmodified(spark, tmp_path):
    run_stream_with_replay(spark, "stream-dedup", tmp_path)
    events_df = InputTables(spark, str(tmp_path)).read("invitee_events")
    deduped_df = spark.read.parquet(f"{tmp_path}/output").select(*events_df.columns)
    dedup_keys = ("payload.uri", "event_kind", "created_at")
    assert_rows_equal(
        deduped_df.select(*dedup_keys),
        events_df.select(*dedup_keys).dropna(subset="uri").distinct(),
    )
    assert deduped_df.exceptAll(events_df).isEmpty()


def test_running_stream_processes_file_with_old_modification_time(
    spark, tmp_path, output
):
    append_parquet_file(tmp_path, "webhook_deliveries", [make_delivery("{}")])
    append_parquet_file(
        tmp_path / "archive", "webhook_deliveries", [make_delivery(None)]
    )
    (old_file,) = (tmp_path / "archive" / "webhook_deliveries.parquet").iterdir()
    os.utime(old_file, (10**9, 10**9))

    stream_df = InputTables(spark, str(tmp_path)).stream("webhook_deliveries")
    query = totals.start_delivery_health(
        stream_df, output, f"{tmp_path}/state", "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        old_file.rename(tmp_path / "webhook_deliveries.parquet" / old_file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    health_df = totals.delivery_health_table(spark, output).read()
    assert collect_rows(health_df, "deliveries", "n_missing") == [(2, 1)]


def test_stream_tolerates_sentinel_timestamps(spark, tmp_path, output):
    for meeting in ("m1", "m2"):
        start_times = ("0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-05:00")
        append_parquet_file(
            tmp_path,
            "invitee_events",
            [make_event(meeting, start=start) for start in start_times],
        )
        stream_df = InputTables(spark, str(tmp_path)).stream("invitee_events")
        totals.start_host_weekly_meetings(
            stream_df, output, f"{tmp_path}/state"
        ).awaitTermination()
    assert collect_rows(totals.host_weekly_table(spark, output).read(), "meetings") == [
        (2,),
        (2,),
    ]


def test_totals_reject_mismatched_checkpoint(spark, tmp_path, output):
    append_parquet_file(tmp_path, "webhook_deliveries", [make_delivery("{}")])
    stream_df = InputTables(spark, str(tmp_path)).stream("webhook_deliveries")
    totals.start_delivery_health(
        stream_df, output, f"{tmp_path}/first"
    ).awaitTermination()
    append_parquet_file(tmp_path, "webhook_deliveries", [make_delivery("{}")])
    for table_path, checkpoint_name in (
        (output, "second"),
        (f"{tmp_path}/other", "first"),
    ):
        with pytest.raises(Exception, match="do not belong together"):
            query = totals.start_delivery_health(
                stream_df, table_path, f"{tmp_path}/{checkpoint_name}"
            )
            query.awaitTermination()


def test_event_log_rejects_mixed_batch_and_streaming_writes(spark, tmp_path):
    append_parquet_file(tmp_path, "webhook_deliveries", [make_delivery("{}")])
    tables = InputTables(spark, str(tmp_path))
    batch_df = tables.read("webhook_deliveries")
    stream_df = tables.stream("webhook_deliveries")

    ingest_webhooks(batch_df, f"{tmp_path}/batch")
    with pytest.raises(ValueError, match="would hide"):
        deliveries.start_webhook_ingest(
            stream_df, f"{tmp_path}/batch", f"{tmp_path}/unused"
        )

    query = deliveries.start_webhook_ingest(
        stream_df, f"{tmp_path}/live", f"{tmp_path}/state"
    )
    query.awaitTermination()
    with pytest.raises(ValueError, match="would not see"):
        ingest_webhooks(batch_df, f"{tmp_path}/live")
