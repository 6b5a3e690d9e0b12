"""Test column functions on edge-case strings. All inputs, including malformed JSON and CSV, are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import concat_ws, lit, transform

from callyield.functions import csv_text, json_text, memberships, numbers, text, times
from tests.support.compare import evaluate_column_function


def assert_function_outputs(spark, column_fn, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, column_fn, list(cases))))
        == cases
    )


def test_parse_timestamp_accepts_only_rfc_3339(spark):
    invalid_inputs = (
        None,
        "",
        "2024-02-30T10:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T23:59:60Z",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00Z",
        "2024-01-01T10:00:00z",
        "2024-01-01T10:00:00Z\n",
        "2024-01-01T10:00:00.Z",
        "2024-01-01T10:00:00.1234567Z",
        "2024-01-01T10:00:00+0530",
        "2024-01-01T10:00:00+24:00",
        "2024-02-30T10:00:00+20:00",
        "0000-01-01T10:00:00Z",
        "２０２４-01-01T10:00:00Z",
    )
    valid_cases = {
        "2024-02-29T10:00:00Z": datetime(2024, 2, 29, 10),
        "2024-01-01T00:15:00.5+05:30": datetime(2023, 12, 31, 18, 45, 0, 500_000),
        "2024-01-01T10:00:00.123456-00:00": datetime(2024, 1, 1, 10, 0, 0, 123_456),
        "2024-01-01T10:00:00-23:59": datetime(2024, 1, 2, 9, 59),
    }
    assert_function_outputs(
        spark, times.parse_timestamp, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_calendar_fields_use_utc(spark):
    def format_calendar_fields(timestamp_text):
        timestamp = times.parse_timestamp(timestamp_text)
        day = times.utc_date(timestamp)
        week = times.week_label(times.week_start(day))
        return concat_ws(
            " ", times.day_name(times.day_number(day)), times.utc_hour(timestamp), week
        )

    cases = {
        "2025-01-05T23:59:59.999999Z": "Sunday 23 2024-12-30/2025-01-05",
        "2025-01-06T00:00:00Z": "Monday 0 2025-01-06/2025-01-12",
        "1969-12-31T23:59:59.5Z": "Wednesday 23 1969-12-29/1970-01-04",
    }
    assert_function_outputs(spark, format_calendar_fields, cases)


def test_local_date_handles_dst_transitions(spark):
    cases = {
        "2024-03-11T04:30:00Z": date(2024, 3, 11),
        "2024-11-04T04:30:00Z": date(2024, 11, 3),
    }
    assert_function_outputs(
        spark,
        lambda col: times.local_date(times.parse_timestamp(col), "America/New_York"),
        cases,
    )


def test_event_key_uses_utc_and_truncates_fractional_seconds(spark):
    # This local time does not exist in the test session's time zone.
    cases = {"2024-09-29T03:00:05.999999Z": "events/20240929T030005Z_ab.json"}
    assert_function_outputs(
        spark, lambda col: text.event_key(times.parse_timestamp(col), lit("ab")), cases
    )


def test_booker_key_lowercases_only_ascii_and_trims_only_spaces(spark):
    cases = {" Ana@X.example ": "ana@x.example", "ÉA\t": "Éa\t", "  ": None, None: None}
    assert_function_outputs(spark, text.booker_key, cases)


def test_floor_div_rounds_down(spark):
    cases = {"7": 2, "-7": -3, "-6": -2, str(2**62 + 1): (2**62 + 1) // 3}
    assert_function_outputs(
        spark, lambda col: numbers.floor_div(col.cast("bigint"), 3), cases
    )


def _parse_strict_json(candidate: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(candidate, parse_constant=reject_constant)]
    except ValueError:
        return []


def test_json_validation_matches_strict_parser(spark):
    rng = random.Random(1)
    seed_inputs = ['{"a": [1, -2.5e3, "x\\n\\u00e9", null], "a": {"b": true}}']
    seed_inputs += ["[{}, 0]", '"s"', "1", "{}"]
    fuzz_tokens = [
        *"{}[]\",:'\\ \t\n0-.e/\x00\ufeff",
        "NaN",
        "Infinity",
        ',{"__seal__":1}]',
        ",1]",
        "",
    ]
    inputs = list(seed_inputs)
    for _ in range(6_000):
        seed_input = rng.choice(inputs[: len(seed_inputs) * 4])
        position = rng.randrange(len(seed_input) + 1)
        inputs.append(
            seed_input[:position]
            + rng.choice(fuzz_tokens)
            + seed_input[position + rng.randrange(2) :]
        )

    parsed = {candidate: _parse_strict_json(candidate) for candidate in inputs} | {
        None: []
    }
    assert_function_outputs(
        spark,
        json_text.is_json,
        {candidate: bool(value) for candidate, value in parsed.items()},
    )
    object_cases = {
        candidate: bool(value) and isinstance(value[0], dict)
        for candidate, value in parsed.items()
    }
    assert_function_outputs(spark, json_text.is_json_object, object_cases)


def _decode_csv_record(record):
    return transform(csv_text.split_record(record, 3), csv_text.field_value)


def test_csv_records_round_trip(spark):
    rng = random.Random(2)
    values = [
        "".join(rng.choices('a,"\n\r\\ é', k=rng.randrange(5))) for _ in range(1_500)
    ]
    records = [values[start : start + 3] for start in range(0, len(values), 3)]
    records.append(["a", '"x,' * 100_000, "c"])
    cases = {}
    for fields in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        cases[buffer.getvalue().removesuffix("\r\n")] = [
            field or None for field in fields
        ]
    assert_function_outputs(spark, _decode_csv_record, cases)


def test_malformed_csv_records_are_null(spark):
    wrong_field_count = ("a,b", "a,b,c,d", "a,b\n,c", "a,b,c\n")
    malformed_records = (
        *wrong_field_count,
        'a,b,"c',
        'a,b"x,c',
        'a,"b"x,c',
        'a, "b",c',
    )
    assert_function_outputs(spark, _decode_csv_record, dict.fromkeys(malformed_records))


# Each case is (serialized host list, names parsed by the dashboard, names actually in the list).
HOST_LIST_CASES = [
    ("[{'user_name': 'Ana'}, {'x': 1}, {'user_name': ''}]", ["Ana", ""], ["Ana", ""]),
    (' [{"user_name": "Ana"}, {"user_name": null}]', ["Ana"], ["Ana"]),
    ("[{'user_name': 5}, {'user_name': 'Ben'}]", ["Ben"], ["Ben"]),
    ("[{'user_name': \"D'Arcy\"}, {'user_name': 'Ben'}]", [], ["D'Arcy", "Ben"]),
    ("[{'user_name': 'None', 'x': None, 'y': True}]", [], ["None"]),
    (r"[{'user_name': 'A\xa0\U000e0001\\'}]", [], ["A\xa0\U000e0001\\"]),
    (r'[{"user_name": "D\u0027Arcy"}]', ["D'Arcy"], ["D'Arcy"]),
    ('[{"user_name": "Ana"}, null]', [], []),
    ("[{'user_name': 'Ana'}, 'user_name']", [], []),
    ("[{'user_name': 'Ana'}, []]", [], []),
    ("[{'user_name': 'Ana'}] x", [], []),
    ("{'user_name': 'Ana'}", [], []),
    ("[" * 500, [], []),
    ("", [], []),
    (None, [], []),
]


@pytest.mark.parametrize(
    ("reading", "column"),
    [(memberships.host_names_from_text, 1), (memberships.host_names_from_literal, 2)],
)
def test_parses_host_names_from_serialized_lists(spark, reading, column):
    assert_function_outputs(
        spark, reading, {case[0]: case[column] for case in HOST_LIST_CASES}
    )
