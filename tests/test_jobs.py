"""Tests for batch job outputs, reports and rerun behavior. All input data is synthetic."""

import ast
import json
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from callyield.operators import channels
from callyield.operators.hosts import host_weekly_meetings
from callyield.plans import cleaning, exports, ingest, reports
from callyield.queries import get_query_catalog
from callyield.queries.sql import with_shared_views
from callyield.schemas import EVENT_DOCUMENT_SCHEMA, EXPORT_FIELDS
from callyield.sources.csv_files import read_csv
from callyield.sources.event_log import read_log
from callyield.sources.tables import InputTables
from tests.support.builders import (
    CHANNEL_MAP,
    make_delivery,
    make_event,
    make_table_df,
    parse_utc,
    make_spend_row,
    make_event_object,
)
from tests.support.compare import (
    assert_rows_equal,
    read_data_files,
    collect_rows,
    run_duckdb_sql,
)

RUN_TIME = parse_utc("2024-02-01T12:00:00")


def to_stored_file(row: dict, **extra_fields) -> dict:
    document = {
        key: value for key, value in row.items() if key in EVENT_DOCUMENT_SCHEMA.names
    }
    return make_event_object(json.dumps(document | extra_fields, indent=1))


@pytest.fixture
def inputs(spark):
    files = [
        to_stored_file(
            make_event("m1", "b1", hosts=["Ana", "D'Arcy"]),
            extra={"tags": [1, {"a": None}]},
        ),
        to_stored_file(
            make_event("m2", "b2", "type/video", hosts=["Ben"]),
            channel="from the document",
        ),
        make_event_object('{"cut'),
    ]
    return (
        make_table_df(spark, "event_objects", files),
        make_table_df(spark, "channel_map", CHANNEL_MAP),
        make_table_df(
            spark, "spend_snapshots", [make_spend_row("2024-01-01", "social_ads", 100)]
        ),
    )


def test_rerun_overwrites_export_and_logs_missing_snapshot(inputs, output, caplog):
    export = exports.export_bookings(*inputs, RUN_TIME, output)
    assert_rows_equal(
        collect_rows(export, "channel", "channel#2", "spend"),
        [
            ("social_ads", None, "100.00"),
            ("video_ads", "from the document", None),
            (None,) * 3,
        ],
    )
    export = exports.export_bookings(*inputs, parse_utc("2024-02-02T12:00:00"), output)
    assert collect_rows(export, "spend") == [(None,)] * 3
    assert "2024-02-01 is missing" in caplog.text


def test_reports_from_event_files_match_reports_from_export(inputs, tmp_path):
    direct_reports = reports.report_event_files(*inputs, f"{tmp_path}/direct")
    export = exports.export_bookings(*inputs, RUN_TIME, f"{tmp_path}/export")
    dashboard = reports.refresh_dashboard(export, f"{tmp_path}/dashboard")
    assert {folder.name for folder in (tmp_path / "direct").iterdir()} == {
        "facts",
        *direct_reports,
    }
    assert direct_reports.keys() - dashboard.keys() == {"host_row_counts"}
    for name, report in dashboard.items():
        assert_rows_equal(report, direct_reports[name])
    assert ("D'Arcy",) in collect_rows(dashboard["host_load_kpis"], "user_name")


def test_dashboard_filters_apply_only_to_their_own_tabs(inputs, tmp_path):
    export = exports.export_bookings(*inputs, RUN_TIME, f"{tmp_path}/export")
    tabs = reports.refresh_dashboard(export, f"{tmp_path}/tabs", ["video_ads"], ["Ana"])
    assert collect_rows(tabs["daily_bookings"], "source") == [("video_ads",)]
    assert collect_rows(tabs["host_load_kpis"], "user_name") == [("Ana",)]
    assert tabs["booking_trend"].count() == tabs["channel_leaderboard"].count() == 2
    assert {("host", "Ben"), ("channel", "social_ads")} < set(
        collect_rows(tabs["filter_options"])
    )
    for unfiltered_tab in ("cumulative_bookings", "time_slots"):
        assert collect_rows(tabs[unfiltered_tab], "bookings") == [(2,)]


def test_dashboard_heatmap_can_exclude_empty_hours(inputs, tmp_path):
    export = exports.export_bookings(*inputs, RUN_TIME, f"{tmp_path}/export")
    tabs = reports.refresh_dashboard(export, f"{tmp_path}/tabs", observed_hours=True)
    assert tabs["weekday_hour_heatmap"].columns == ["day_of_week", "day_no", "h09"]
    assert ("Wednesday", 3, 2) in collect_rows(tabs["weekday_hour_heatmap"])


def test_imports_legacy_export_and_counts_malformed_records(spark, tmp_path):
    header = ",".join(("", *EXPORT_FIELDS[1:]))
    record = "0,kind,2024-01-01,owner,m1,[],b1,type,2024-01-03T09:00:00Z,[],,social_ads,,12.345"
    (tmp_path / "old.csv").write_text(f"{header}\n{record}\n1,cut short\n")
    result = exports.import_export(
        read_csv(spark, f"{tmp_path}/old.csv"), f"{tmp_path}/facts"
    )
    assert result.malformed == 1
    expected = ("b1", date(2024, 1, 1), date(2024, 1, 3), Decimal("12.35"))
    assert collect_rows(
        result.facts, "booking_id", "created_date", "booking_date", "spend"
    ) == [expected]


def test_republished_facts_are_overwritten_and_match_catalog_reports(
    spark, odd_dir, output
):
    tables = InputTables(spark, odd_dir)
    for _ in range(2):
        facts = exports.publish_facts(
            tables.read("invitee_events"),
            tables.read("channel_map"),
            tables.spend(),
            output,
        )
    assert_rows_equal(
        channels.cost_per_booking(facts),
        get_query_catalog()["cost_per_booking"](spark, odd_dir),
    )
    assert_rows_equal(
        host_weekly_meetings(facts),
        get_query_catalog()["host_weekly_meetings"](spark, odd_dir),
    )


def test_events_inside_wrapped_bodies_are_replayed_once(spark, output):
    known_event, missing_event, other_event = (
        json.dumps({"event_kind": kind, "payload": {"uri": meeting}, "note": "} {"})
        for meeting, kind in (("m1", "made"), ("m1", None), ("m2", "made"))
    )
    expected_by_body = {
        f"{missing_event} trailing {other_event}": [(1, "repeat", "m1")],
        f"{known_event}{{}}\n{missing_event}{missing_event}{other_event[:-1]}": [
            *((1, "known", "m1"), (2, "replayed", "m1"), (3, "repeat", "m1"))
        ],
        f'{{"n": NaN}}{other_event}': [(0, "unrecoverable", None)],
        "": [(0, "unrecoverable", None)],
        known_event: [],
        f"[{other_event}]": [],
        None: [],
    }
    delivery_rows = [make_delivery(body) for body in expected_by_body]
    delivery_rows[0]["received_at"] = parse_utc("2024-01-02T00:00:00")
    deliveries = make_table_df(spark, "webhook_deliveries", delivery_rows)
    ingest.ingest_webhooks(deliveries, output)
    files_before = read_data_files(output)
    logged_rows = collect_rows(read_log(spark, output), "document")

    result = ingest.replay_wrapped_bodies(deliveries, output)
    expected = [
        (row["delivery_id"], *outcome)
        for row in delivery_rows
        for outcome in expected_by_body[row["body"]]
    ]
    assert_rows_equal(
        result.select("delivery_id", "place", "outcome", "meeting_id"), expected
    )
    assert_rows_equal(
        collect_rows(read_log(spark, output), "document"),
        [*logged_rows, (missing_event,)],
    )
    files_after = read_data_files(output)
    ingest.replay_wrapped_bodies(deliveries, output)
    assert (
        files_before.items() < files_after.items()
        and read_data_files(output) == files_after
    )


def test_quarantine_splits_input_into_accepted_and_rejected_rows(spark, output):
    valid_event = make_event()
    invalid_events = [
        make_event(meeting=None, hosts=[]),
        make_event(start="TBD", hosts=[]),
    ]
    result = cleaning.quarantine_events(
        make_table_df(spark, "invitee_events", [valid_event, *invalid_events]), output
    )
    assert_rows_equal(
        result.accepted, make_table_df(spark, "invitee_events", [valid_event])
    )
    assert_rows_equal(
        result.rejected.drop("reasons"),
        make_table_df(spark, "invitee_events", invalid_events),
    )
    nonzero_counts = {reason: n for reason, n in result.reason_counts.items() if n}
    assert nonzero_counts == {"no_meeting": 1, "bad_start_time": 1, "no_host": 2}

    cleaning.quarantine_events(
        make_table_df(spark, "invitee_events", [valid_event]), output
    )
    assert not Path(output, "verdict=rejected").exists()


def test_dedup_keeps_earliest_delivery_unchanged(spark, output):
    late_event = make_event(received="2024-01-05T00:00:00", email="late")
    early_event = make_event(email="early")
    events = make_table_df(spark, "invitee_events", [late_event, early_event])
    deduplicated_df = cleaning.remove_redeliveries(events, output)
    assert_rows_equal(
        deduplicated_df.select(*events.columns),
        make_table_df(spark, "invitee_events", [early_event]),
    )


def _parse_user_names(parse, text):
    try:
        entries = parse(text)
    except (ValueError, SyntaxError):
        return []
    if not isinstance(entries, list) or not all(
        isinstance(entry, dict) for entry in entries
    ):
        return []
    return [
        entry["user_name"]
        for entry in entries
        if isinstance(entry.get("user_name"), str)
    ]


def test_host_recovery_matches_row_by_row_parsing(spark, data_dir):
    host_lists_sql = with_shared_views(
        "SELECT field[10] FROM export_fields WHERE field[10] IS NOT NULL"
    )
    full_counts, naive_counts = Counter(), Counter()
    for (text,) in collect_rows(run_duckdb_sql(host_lists_sql, data_dir)):
        full_counts.update(
            _parse_user_names(json.loads, text)
            or _parse_user_names(ast.literal_eval, text)
        )
        naive_counts.update(_parse_user_names(json.loads, text.replace("'", '"')))
    expected = [
        (
            name,
            full_counts[name],
            naive_counts[name],
            full_counts[name] - naive_counts[name],
        )
        for name in full_counts | naive_counts
    ]
    assert full_counts != naive_counts
    assert_rows_equal(
        get_query_catalog()["export_host_recovery"](spark, data_dir), expected
    )
