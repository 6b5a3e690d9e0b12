"""Round-trip tests for every source format. All edge-case strings are synthetic."""

import json
import random
from datetime import date, datetime
from pathlib import Path

import pytest

from callyield.operators.exports import parse_export_records
from callyield.operators.spend import get_snapshot_date_for_run
from callyield.plans.exports import import_export
from callyield.plans.ingest import ingest_webhooks
from callyield.schemas import EVENT_DOCUMENT_SCHEMA, EXPORT_FIELDS
from callyield.sources.csv_files import read_csv, write_csv
from callyield.sources.event_log import read_logged_events
from callyield.sources.spend_files import (
    read_spend_file,
    read_spend_for_run,
    write_spend_files,
)
from tests.support.builders import (
    make_delivery,
    make_table_df,
    parse_utc,
    make_spend_row,
    make_df,
)
from tests.support.compare import assert_rows_equal, read_data_files, collect_rows
from tests.support.odd_tables import EdgeCaseTables


def test_ingest_preserves_valid_json_and_wraps_malformed_bodies(spark, output):
    valid_bodies = [
        '{"a":1,"a":2}',
        " [1]\n",
        "3",
        "null",
        '{"raw_body": "x"}',
        '{\n "a": "\\ud800"\n}',
    ]
    malformed_bodies = [
        "nope",
        "",
        "{'a':1}",
        '{"a":',
        '{"a":1} x',
        '{"a":1}{"b":2}',
        "NaN",
        "1]",
        "\x00\r",
    ]
    deliveries = [
        make_delivery(body) for body in (None, *valid_bodies, *malformed_bodies)
    ]
    log_df = ingest_webhooks(
        make_table_df(spark, "webhook_deliveries", deliveries), output
    ).orderBy("object_key")
    assert [
        (row.outcome, json.loads(row.document), row.raw_body)
        for row in log_df.collect()
    ] == [
        ("missing", {}, None),
        *(("json", json.loads(body), None) for body in valid_bodies),
        *(("wrapped", {"raw_body": body}, body) for body in malformed_bodies),
    ]


def test_valid_json_with_deep_nesting_or_long_numbers_is_not_wrapped(spark, output):
    nested = "[" * 3_000 + "]" * 3_000
    long_number = "9" * 3_000
    valid_bodies = [nested, long_number, f'{{"a": {nested}, "b": {long_number}}}']
    malformed_bodies = [
        nested + "]",
        f"{nested},{nested}",
        f'{nested},"b":1',
        f'{nested}],"b":[1',
    ]
    df = make_table_df(
        spark,
        "webhook_deliveries",
        [make_delivery(body) for body in valid_bodies + malformed_bodies],
    )
    outcomes_df = ingest_webhooks(df, output).orderBy("object_key").select("outcome")
    assert collect_rows(outcomes_df) == [("json",)] * 3 + [("wrapped",)] * 4


def test_events_round_trip_through_event_log(spark, output):
    events = EdgeCaseTables(seed=3).invitee_events(size=90)
    deliveries = [
        {
            **row,
            "body": json.dumps(
                {name: row[name] for name in EVENT_DOCUMENT_SCHEMA.names}
            ),
        }
        for row in events
    ]
    ingest_webhooks(make_table_df(spark, "webhook_deliveries", deliveries), output)
    assert_rows_equal(
        read_logged_events(spark, output),
        make_table_df(spark, "invitee_events", events),
    )


def test_event_log_is_append_only_and_deduplicates_deliveries(spark, output):
    first_batch = [make_delivery("{}"), make_delivery("{}")]
    second_batch = [
        first_batch[1],
        make_delivery("{}"),
        make_delivery("[]", "2024-01-02T00:00:00"),
    ]
    ingest_webhooks(make_table_df(spark, "webhook_deliveries", first_batch), output)
    files_before = read_data_files(output)
    log_df = ingest_webhooks(
        make_table_df(spark, "webhook_deliveries", second_batch), output
    )
    assert log_df.count() == log_df.select("object_key").distinct().count() == 4
    assert files_before.items() < read_data_files(output).items()


def test_arbitrary_text_round_trips_through_csv(spark, output):
    rng = random.Random(4)
    alphabet = ["\r\n", *"a,\"'\n\r\\ \t#é😀\x00\ufeff\u2028"]
    values = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3_000)]
    rows = [*zip(values[::2], values[1::2]), ("long", "x\n" * 100_000), ("null", None)]
    write_csv(make_df(spark, "`a.b` string, c string", rows), output)
    df = read_csv(spark, output)
    assert df.columns == ["a.b", "c", "well_formed"]
    assert_rows_equal(df, [(a or None, b or None, True) for a, b in rows])


def test_read_csv_drops_index_column_and_flags_wrong_field_count(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        b',a,b.c\r\n0,x,"y,z"\r\n1,short\r\n2,long,y,z\r\n'
    )
    df = read_csv(spark, str(tmp_path / "export.csv"))
    assert df.columns == ["a", "b.c", "well_formed"]
    assert_rows_equal(
        df, [("x", "y,z", True), (None, None, False), (None, None, False)]
    )


@pytest.mark.parametrize("bytes_per_task", [10**6, 211])
def test_csv_file_import_matches_record_table_import(spark, tmp_path, bytes_per_task):
    def make_record(n: int, owner: str = "owner", body: str = "") -> str:
        return f'{n},kind,2024-01-01,{owner},m{n},"[1, 2]",b{n},type,,[],{body},social_ads,,1.5'

    # Records embedded in a quoted field look like real rows to a task whose split starts inside it.
    embedded_records = "\n".join(
        make_record(n).replace('"[1, 2]"', "[]") for n in range(90, 99)
    )
    records = [
        *(
            make_record(0),
            '1,kind,2024-01-01,owner,m1,"[1, ',
            make_record(2),
            make_record(3, 'ow"ner'),
            make_record(4),
        ),
        *(make_record(5, body=f'"x\n{embedded_records}\n"'), "6,short"),
        *(make_record(7, body='"a\r\n\r\n""b"""'), '8,"'),
    ]
    header = ",".join(("", *EXPORT_FIELDS[1:]))
    (tmp_path / "old.csv").write_bytes(
        "\r\n".join([header, *records]).encode("utf-8-sig")
    )
    records_df = make_table_df(
        spark, "export_records", [{"csv_text": text} for text in records]
    )
    expected = import_export(parse_export_records(records_df), f"{tmp_path}/from table")
    export_df = read_csv(spark, f"{tmp_path}/old.csv", bytes_per_task)
    actual = import_export(export_df, f"{tmp_path}/from file")
    assert actual.malformed == expected.malformed == 4
    assert_rows_equal(actual.facts, expected.facts)
    assert (export_df.rdd.getNumPartitions() > 1) == (bytes_per_task < 1_000)


@pytest.mark.parametrize(
    ("run_time", "expected"),
    [
        ("2024-01-10T04:59:59", date(2024, 1, 8)),
        ("2024-01-10T05:00:00", date(2024, 1, 9)),
        ("2024-03-11T04:30:00", date(2024, 3, 10)),
        ("2024-11-04T04:30:00", date(2024, 11, 2)),
    ],
)
def test_snapshot_date_is_previous_day_in_new_york(run_time, expected):
    assert get_snapshot_date_for_run(parse_utc(run_time)) == expected


def test_snapshot_date_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        get_snapshot_date_for_run(datetime(2024, 1, 10))


def test_spend_files_are_json_arrays_and_only_target_snapshot_is_read(
    spark, output, caplog
):
    target_rows = [
        make_spend_row("2024-01-09", 'odd "label" ', "-0.01", "2024-01-09")
    ] * 2
    target_rows += [make_spend_row(None, None, None, "2024-01-09")]
    target_rows += [make_spend_row(None, "big", "9999999999999999.99", "2024-01-09")]
    other_rows = [make_spend_row("2024-01-08", "social_ads", 5, "2024-01-08")]
    write_spend_files(
        make_table_df(spark, "spend_snapshots", target_rows + other_rows), output
    )

    other_file = Path(output, "spend_data_2024-01-08.json")
    assert json.loads(other_file.read_text()) == [
        {"date": "2024-01-08", "channel": "social_ads", "spend": 5}
    ]
    other_file.write_text("broken")
    spend_df = read_spend_for_run(spark, output, parse_utc("2024-01-10T12:00:00"))
    assert_rows_equal(spend_df, make_table_df(spark, "spend_snapshots", target_rows))

    assert read_spend_for_run(spark, output, parse_utc("2024-01-11T12:00:00")).isEmpty()
    assert "spend_data_2024-01-10.json is missing" in caplog.text


def test_malformed_spend_file_raises_instead_of_reporting_zero_spend(spark, tmp_path):
    (tmp_path / "spend_data_2024-01-09.json").write_text('[{"spend": 1}, {"sp')
    with pytest.raises(Exception, match="spend_data_2024-01-09.json"):
        read_spend_file(spark, str(tmp_path), date(2024, 1, 9)).collect()
