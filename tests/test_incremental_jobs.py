"""Tests that incremental jobs give the same result after out-of-order batches, replays and failures."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from callyield.operators import ordered
from callyield.plans import (
    incremental_facts,
    meeting_status,
    reattribution,
    spend_history,
)
from callyield.plans.batches import Batch, get_high_watermark
from callyield.plans.booking_history import (
    open_history_table,
    merge_into_history,
    update_booking_history,
)
from callyield.plans.erasure import erase_lapsed_bookers
from callyield.queries.sql import load_expected_sql
from callyield.schemas import CANCELED
from callyield.sources.tables import InputTables
from callyield.sources.upsert_table import UpsertTable
from tests.support.builders import (
    CHANNEL_MAP,
    append_parquet_file,
    make_event,
    make_table_df,
    parse_utc,
    make_spend_row,
)
from tests.support.compare import (
    assert_rows_equal,
    read_data_files,
    collect_rows,
    run_duckdb_sql,
    unreadable,
)

DAYS = ("2024-01-01", "2024-01-08", "2024-01-15")
WEEKLY_EVENTS = [
    make_event(created=f"{day}T10:00:00Z", received=f"{day}T10:00:00") for day in DAYS
]
FIRST_SNAPSHOT = [make_spend_row(day, "social_ads", 10, "2024-01-15") for day in DAYS]


def run_incremental_facts(spark, events, snapshots, output, batches=1):
    facts = incremental_facts.update_facts(
        make_table_df(spark, "invitee_events", events),
        make_table_df(spark, "channel_map", CHANNEL_MAP),
        make_table_df(spark, "spend_snapshots", snapshots),
        output,
        batches,
    )
    return collect_rows(facts.orderBy("created_date"), "spend_rows", "spend")


def test_new_snapshot_updates_spend_only_in_affected_partitions(spark, output):
    assert (
        run_incremental_facts(spark, WEEKLY_EVENTS, FIRST_SNAPSHOT, output)
        == [(1, 10)] * 3
    )
    first_week_partition = Path(output, "rows", f"ingest_week={DAYS[0]}")
    files_before = read_data_files(first_week_partition)

    # The first day is unchanged, the second is restated as two rows, and the third is removed.
    restated = [
        make_spend_row(day, "social_ads", 10, "2024-01-16")
        for day in (*DAYS[:2], DAYS[1])
    ]
    assert run_incremental_facts(spark, [], restated, output) == [
        (1, 10),
        (2, 20),
        (0, None),
    ]
    assert files_before and read_data_files(first_week_partition) == files_before


def test_replaying_old_batch_is_noop(spark, output):
    run_incremental_facts(spark, WEEKLY_EVENTS, FIRST_SNAPSHOT, output)
    table = incremental_facts.open_fact_table(spark, output)
    files_before = read_data_files(output)
    incremental_facts.load_batch(
        table,
        Batch(
            make_table_df(spark, "invitee_events", WEEKLY_EVENTS[:1]),
            parse_utc("2024-01-02T00:00:00"),
        ),
        make_table_df(spark, "channel_map", CHANNEL_MAP),
        make_table_df(
            spark,
            "spend_snapshots",
            [make_spend_row(DAYS[0], "social_ads", 99, DAYS[0])],
        ),
        date(2024, 1, 1),
    )
    assert read_data_files(output) == files_before
    assert get_high_watermark(table) == parse_utc("2024-01-15T10:00:00")


def test_missing_snapshot_raises_and_preserves_stored_spend(spark, output):
    run_incremental_facts(spark, WEEKLY_EVENTS[:1], FIRST_SNAPSHOT, output)
    files_before = read_data_files(output)
    with pytest.raises(ValueError, match="snapshot of 2024-01-15"):
        run_incremental_facts(spark, WEEKLY_EVENTS, [], output)
    assert read_data_files(output) == files_before
    assert (
        run_incremental_facts(spark, WEEKLY_EVENTS, FIRST_SNAPSHOT, output, batches=2)
        == [(1, 10)] * 3
    )


@pytest.mark.parametrize("step", ["_commit", "_write_rows"])
def test_fact_load_resumes_after_mid_run_failure(spark, output, step):
    run_incremental_facts(spark, WEEKLY_EVENTS[:1], [], output)
    with patch.object(UpsertTable, step, side_effect=OSError), pytest.raises(OSError):
        run_incremental_facts(spark, WEEKLY_EVENTS, FIRST_SNAPSHOT, output, batches=2)
    assert (
        run_incremental_facts(spark, WEEKLY_EVENTS, FIRST_SNAPSHOT, output)
        == [(1, 10)] * 3
    )


def test_meeting_upsert_handles_out_of_order_and_replayed_batches(
    spark, odd_dir, output
):
    tables = InputTables(spark, odd_dir)
    meeting_table = meeting_status.open_meeting_table(spark, output)
    for bucket in (2, 0, 1, 0):
        batch = tables.read("invitee_events").filter(
            pmod(F.hash("delivery_id"), 3) == bucket
        )
        meeting_status.upsert_meetings(meeting_table, batch, tables.read("channel_map"))
    expected = run_duckdb_sql(load_expected_sql("meeting_status_upsert"), odd_dir)
    assert_rows_equal(
        meeting_table.read().select(*expected.column_names), collect_rows(expected)
    )


def test_meeting_update_without_new_events_is_noop(spark, output):
    inputs = make_table_df(spark, "invitee_events", WEEKLY_EVENTS), make_table_df(
        spark, "channel_map", CHANNEL_MAP
    )
    meeting_status.update_meetings(*inputs, output)
    files_before = read_data_files(output)
    assert meeting_status.update_meetings(*inputs, output).count() == 1
    assert read_data_files(output) == files_before


def update(spark, job: str, events, output: str, batches: int = 1):
    channel_map = make_table_df(spark, "channel_map", CHANNEL_MAP)
    if job == "facts":
        snapshots = make_table_df(spark, "spend_snapshots", FIRST_SNAPSHOT)
        return incremental_facts.update_facts(
            events, channel_map, snapshots, output, batches
        )
    jobs = {
        "meetings": meeting_status.update_meetings,
        "history": update_booking_history,
    }
    return jobs[job](events, channel_map, output, batches)


@pytest.mark.parametrize("source", ["files", "filtered files"])
@pytest.mark.parametrize("job", ["facts", "meetings"])
def test_incremental_run_loads_late_rows_at_or_before_high_watermark(
    spark, tmp_path, job, source
):
    late_event = make_event(kind=CANCELED, received="2024-01-02T00:00:00")
    boundary_event = make_event("tied", received=f"{DAYS[2]}T10:00:00")
    tables = InputTables(spark, str(tmp_path))
    output = f"{tmp_path}/output"
    if source == "files":
        append_parquet_file(tmp_path, "invitee_events", WEEKLY_EVENTS)
        update(spark, job, tables.read("invitee_events"), output)
        append_parquet_file(tmp_path, "invitee_events", [late_event, boundary_event])
        events = tables.read("invitee_events")
    else:
        append_parquet_file(
            tmp_path, "invitee_events", [*WEEKLY_EVENTS, late_event, boundary_event]
        )
        events = tables.read("invitee_events").filter("delivery_id IS NOT NULL")
        update(
            spark,
            job,
            events.filter(col("delivery_id") < late_event["delivery_id"]),
            output,
        )
    rebuilt_df = update(spark, job, events, f"{tmp_path}/rebuilt")
    assert rebuilt_df.count() == {"facts": 5, "meetings": 2}[job]
    assert_rows_equal(update(spark, job, events, output), rebuilt_df)


@pytest.mark.parametrize(
    ("job", "untouched"),
    [("facts", f"rows/ingest_week={DAYS[0]}"), ("meetings", "batches")],
)
def test_small_batch_does_not_read_unaffected_files(spark, tmp_path, job, untouched):
    tables = InputTables(spark, str(tmp_path))
    output = f"{tmp_path}/output"
    append_parquet_file(tmp_path, "invitee_events", WEEKLY_EVENTS)
    update(spark, job, tables.read("invitee_events"), output)
    append_parquet_file(
        tmp_path, "invitee_events", [make_event("new", received=f"{DAYS[2]}T11:00:00")]
    )
    with unreadable(Path(output, untouched)):
        updated_df = update(spark, job, tables.read("invitee_events"), output)
    assert updated_df.count() == {"facts": 4, "meetings": 2}[job]


def test_unchanged_snapshot_does_not_read_or_rewrite_facts(spark, output):
    events = make_table_df(spark, "invitee_events", WEEKLY_EVENTS)
    update(spark, "facts", events, output)
    files_before = read_data_files(Path(output, "rows"))
    with unreadable(Path(output, "rows")):
        update(spark, "facts", events, output)
    assert read_data_files(Path(output, "rows")) == files_before


def test_late_event_splits_history_version_and_replay_is_idempotent(spark, output):
    rescheduled = make_event(
        created="2024-01-05T00:00:00Z", start="2024-02-01T00:00:00Z"
    )
    history = update(
        spark, "history", make_table_df(spark, "invitee_events", WEEKLY_EVENTS), output
    )
    assert collect_rows(history, "version", "valid_to", "n_rows") == [(1, None, 3)]
    for batch in ([rescheduled], [rescheduled, WEEKLY_EVENTS[0]]):
        inputs = make_table_df(spark, "invitee_events", batch), make_table_df(
            spark, "channel_map", CHANNEL_MAP
        )
        merge_into_history(*inputs, output)
        history = open_history_table(spark, output).read()
        assert sorted(collect_rows(history, "version", "valid_to", "n_rows")) == [
            (1, datetime(2024, 1, 5), 1),
            (2, datetime(2024, 1, 8, 10), 1),
            (3, None, 2),
        ]


def test_history_skips_materialization_without_skew(spark, odd_dir, output):
    inputs = map(InputTables(spark, odd_dir).read, ("invitee_events", "channel_map"))
    with patch.object(
        ordered, "materialize", wraps=ordered.materialize
    ) as materialize_spy:
        history = update_booking_history(*inputs, output, batches=9)
    assert materialize_spy.call_count == 0
    assert_rows_equal(
        history,
        collect_rows(
            run_duckdb_sql(load_expected_sql("booking_change_history"), odd_dir)
        ),
    )


def test_splitting_skewed_booking_produces_same_versions(spark, tmp_path):
    skewed_events = [
        make_event(booking="crowded", start=f"{DAYS[n // 4 % 3]}T09:00:00Z")
        for n in range(40)
    ]
    events = make_table_df(spark, "invitee_events", [*WEEKLY_EVENTS, *skewed_events])
    expected = update(spark, "history", events, f"{tmp_path}/whole")
    assert sorted(collect_rows(expected, "version", "n_rows")) == [
        (1, 3),
        *((n, 4) for n in range(1, 11)),
    ]
    with (
        patch.object(ordered, "CROWD_ROWS", 10),
        patch.object(
            ordered, "materialize", wraps=ordered.materialize
        ) as materialize_spy,
    ):
        assert_rows_equal(
            update(spark, "history", events, f"{tmp_path}/sliced"), expected
        )
    assert materialize_spy.called


def test_erasure_removes_pii_from_all_files_and_retains_active_bookers(spark, output):
    # The email addresses and the form reply are synthetic.
    form = [{"question": "Why?", "reply": "private"}]
    cutoff = "2024-01-15T00:00:00"
    expired = [
        make_event(email="gone@example.org", form_entries=form),
        make_event(email=" ", form_entries=form),
    ]
    expired.append(make_event() | {"payload": None, "raw_body": "private"})
    retained = [
        make_event(email=" Back@example.org"),
        make_event(email="back@example.org", received=cutoff),
    ]
    events = make_table_df(spark, "invitee_events", expired + retained)
    for _ in range(2):
        reattribution.store_attributed(
            events, make_table_df(spark, "channel_map", CHANNEL_MAP), output
        )

    result = erase_lapsed_bookers(spark, output, parse_utc(cutoff))
    null_pii_fields = {"email": None, "form_entries": None}
    erased = [
        row | {"payload": row["payload"] | null_pii_fields} for row in expired[:2]
    ]
    erased.append(expired[2] | {"raw_body": None})
    assert_rows_equal(
        result.select(*events.columns),
        make_table_df(spark, "invitee_events", erased + retained),
    )
    assert result.filter("erased").count() == len(expired)
    files_after = read_data_files(output)
    stored_text = str(collect_rows(spark.read.parquet(*map(str, files_after))))
    assert "gone@" not in stored_text and "private" not in stored_text
    erase_lapsed_bookers(spark, output, parse_utc(cutoff))
    assert read_data_files(output) == files_after


def test_attributing_one_day_preserves_other_rows_in_week_partition(spark, output):
    monday = make_event()
    tuesday = make_event(received="2024-01-02T10:00:00")
    for batch in ([monday], [tuesday], [tuesday]):
        inputs = make_table_df(spark, "invitee_events", batch), make_table_df(
            spark, "channel_map", CHANNEL_MAP
        )
        reattribution.store_attributed(*inputs, output)
    expected = make_table_df(spark, "invitee_events", [monday, tuesday])
    stored_df = reattribution.open_attributed_table(spark, output).read()
    assert_rows_equal(stored_df.select(*expected.columns), expected)


def test_spend_history_handles_late_and_replayed_snapshots(spark, odd_dir, output):
    snapshots = InputTables(spark, odd_dir).read("spend_snapshots")
    is_recent = col("snapshot_date") > date(2025, 1, 1)
    spend_history.update_spend_history(snapshots.filter(is_recent), output)
    spend_history.update_spend_history(snapshots, output)
    spend_history.merge_snapshots(snapshots.filter(~is_recent), output)

    history = spend_history.history_table(spark, output).read().drop("spend_month")
    assert_rows_equal(
        history,
        collect_rows(run_duckdb_sql(load_expected_sql("spend_history_merge"), odd_dir)),
    )
    null_key_df = snapshots.filter("channel IS NULL OR spend_date IS NULL")
    assert_rows_equal(spend_history.read_rejected_rows(spark, output), null_key_df)


def test_reattribution_updates_only_channel(spark, output):
    channel_events = [
        make_event(booking=row["channel"], event_type=row["type_uri"])
        for row in CHANNEL_MAP
    ]
    events = make_table_df(spark, "invitee_events", [*channel_events, WEEKLY_EVENTS[1]])
    old_map = make_table_df(spark, "channel_map", CHANNEL_MAP[:2])
    new_map = make_table_df(spark, "channel_map", CHANNEL_MAP[::2])
    reattribution.store_attributed(events, old_map, output)
    second_week_partition = Path(output, "rows", f"ingest_week={DAYS[1]}")
    partition_files_before = read_data_files(second_week_partition)

    report = reattribution.reattribute(new_map, output)
    assert_rows_equal(
        report, [(date(2024, 1, 1), 3, 2, 2, 2), (date(2024, 1, 8), 1, 1, 1, 0)]
    )
    stored_df = reattribution.open_attributed_table(spark, output).read()
    assert_rows_equal(stored_df.select(*events.columns), events)
    assert_rows_equal(
        stored_df.groupBy("channel").count(),
        [("social_ads", 2), (None, 1), ("clip_ads", 1)],
    )
    assert (
        partition_files_before
        and read_data_files(second_week_partition) == partition_files_before
    )

    files_before = read_data_files(output)
    assert collect_rows(
        reattribution.reattribute(new_map, output), "bookings_changed"
    ) == [(0,), (0,)]
    assert read_data_files(output) == files_before
