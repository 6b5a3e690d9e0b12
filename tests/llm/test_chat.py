"""Test tool-call linking against hand-computed results. All messages, tools and tool results are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col, parse_json

from callyield.llm.chat import TOOL_CALLS, build_conversation_records, link_tool_calls
from callyield.llm.json_schema import find_violations
from tests.llm.support import with_clashing_columns
from tests.support.builders import make_df
from tests.support.compare import (
    assert_rows_equal,
    evaluate_column_function,
    collect_rows,
)

PLAIN_MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "integer"}},
        "required": ["a"],
    }
}


def make_messages_df(spark, messages):
    schema = f"{PLAIN_MESSAGE_SCHEMA}, tool_calls {TOOL_CALLS}, tool_call_id string"
    return with_clashing_columns(make_df(spark, schema, messages))


def make_tool_call(call_id, *dependencies, name="add", arguments='{"a": 1}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(dependencies) or None,
    }


def make_tool_call_message(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", None, list(calls), None


def result(turn, call_id, text="ok", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


def test_serializes_conversation_to_canonical_json_without_python_udfs(
    without_broadcasts, stored_plans
):
    messages = [
        result(3, "x", "é\n"),
        make_tool_call_message(
            1,
            make_tool_call("y", "x"),
            make_tool_call("x", arguments='{ "z": {"b": null, "a": 1.50},\n"a": 2 }'),
        ),
        result(2, "y"),
        (1, 0, "user", 'say "hi"'),
    ]
    records_df = build_conversation_records(
        link_tool_calls(make_messages_df(without_broadcasts, messages), TOOL_SCHEMAS)
    )
    arguments = {"a": 2, "z": {"a": 1.5, "b": None}}
    expected = [
        {"type": "message", "role": "user", "content": 'say "hi"'},
        {"type": "message", "role": "assistant"},
        {"type": "tool_call", "id": "x", "name": "add", "arguments": arguments},
        {"type": "tool_result", "id": "x", "name": "add", "content": "é\n"},
        {"type": "tool_call", "id": "y", "name": "add", "arguments": {"a": 1}},
        {"type": "tool_result", "id": "y", "name": "add", "content": "ok"},
    ]
    expected_json = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert collect_rows(records_df) == [(1, 0, 6, [], expected_json)]
    assert "ShuffledHashJoin" in stored_plans[0]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(stored_plans)
    )


def test_reports_all_validation_errors_without_dropping_entries(spark):
    cases = {
        "fine": (make_tool_call("fine", "earlier"), []),
        "ring1": (make_tool_call("ring1", "ring2"), ["dependency_cycle"]),
        "ring2": (make_tool_call("ring2", "ring1"), ["dependency_cycle"]),
        "behind": (make_tool_call("behind", "ring1"), ["dependency_cycle"]),
        "lost": (make_tool_call("lost", "nowhere"), ["unknown_dependency"]),
        "early": (make_tool_call("early", "open"), ["unknown_dependency"]),
        "tool": (make_tool_call("tool", name="other"), ["unknown_tool"]),
        "text": (
            make_tool_call("text", arguments='{"a": 1} x'),
            ["malformed_arguments"],
        ),
        "type": (make_tool_call("type", arguments='{"a": "1"}'), ["$.a: type"]),
    }
    messages = [
        *(
            make_tool_call_message(
                0, make_tool_call("earlier"), make_tool_call("twice")
            ),
            result(1, "earlier"),
            result(-1, "twice"),
        ),
        make_tool_call_message(2, *(call for call, _ in cases.values())),
        *(result(3, call_id) for call_id in cases),
        *(
            make_tool_call_message(
                4, make_tool_call("open"), make_tool_call("twice"), make_tool_call(None)
            ),
            result(5, "twice"),
        ),
        result(5, "open", conv_id=2),
    ]
    linked_df = link_tool_calls(make_messages_df(spark, messages), TOOL_SCHEMAS)
    actual = [
        (json.loads(entry), problems)
        for entry, problems in collect_rows(linked_df, "entry", "problems")
    ]
    assert len(actual) == len(messages) + len(cases) + 5
    assert_rows_equal(
        [(entry.get("id"), problems) for entry, problems in actual if problems],
        [
            *(
                (call_id, problems)
                for call_id, (_, problems) in cases.items()
                if problems
            ),
            *(("open", ["unanswered_call"]), ("open", ["result_without_call"])),
            *[("twice", ["repeated_call"])] * 2,
            ("twice", ["repeated_result"]),
            ("twice", ["repeated_result", "result_before_call"]),
            (None, ["missing_id", "unanswered_call"]),
        ],
    )


def test_sorts_random_call_graph_topologically(spark):
    rng = random.Random(9)
    calls = [
        make_tool_call(f"c{n}", *(f"c{rng.randrange(n)}" for _ in range(min(n, 2))))
        for n in range(80)
    ]
    messages_df = make_messages_df(
        spark, [make_tool_call_message(0, *rng.sample(calls, len(calls)))]
    )
    linked_rows = collect_rows(
        link_tool_calls(messages_df, TOOL_SCHEMAS).where("step > 0"), "entry", "step"
    )
    step_by_id = {json.loads(entry)["id"]: step for entry, step in linked_rows}
    assert len(set(step_by_id.values())) == 80
    assert all(
        step_by_id[dependency] < step_by_id[call["id"]]
        for call in calls[1:]
        for dependency in call["depends_on"]
    )


def test_long_and_edge_case_conversations_without_tools(spark):
    long_conversation = [(1, turn // 2, "user", f"{turn:03d}") for turn in range(25)]
    edge_cases = [
        (None, None, None, None),
        (None, 0, "user", ""),
        *[(2, 0, "user", "x" * 500_000)] * 2,
    ]
    linked_df = link_tool_calls(
        make_df(spark, PLAIN_MESSAGE_SCHEMA, long_conversation[::-1] + edge_cases), {}
    )
    parts = collect_rows(
        build_conversation_records(linked_df, part_size=10), "conv_id", "part", "record"
    )
    contents = {
        row[:2]: [entry.get("content") for entry in json.loads(row[2])] for row in parts
    }
    assert contents == {
        **{
            (1, n): [text for *_, text in long_conversation[10 * n : 10 * n + 10]]
            for n in range(3)
        },
        (None, 0): [None, ""],
        (2, 0): ["x" * 500_000] * 2,
    }


def test_empty_input_returns_no_records(spark):
    assert build_conversation_records(
        link_tool_calls(make_messages_df(spark, []), TOOL_SCHEMAS)
    ).isEmpty()


def test_validates_nested_json_schemas(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
            "unit": {"enum": ["m", 2]},
            "tags": {
                "maxItems": 2,
                "items": {"type": "string", "minLength": 2, "pattern": "^a"},
            },
        },
    }
    cases = {
        '{"n": 9.0, "unit": 2, "tags": ["ab"]}': [],
        '{"n": null, "tags": "no list"}': [],
        '{"n": 0.5}': ["$.n: type", "$.n: minimum"],
        '{"unit": "2", "more": 1}': [
            "$.n: required",
            "$.unit: enum",
            "$: additionalProperties",
        ],
        '{"n": 1, "tags": ["a", "bb", 3]}': [
            *(
                "$.tags: maxItems",
                "$.tags[]: minLength",
                "$.tags[]: pattern",
                "$.tags[]: type",
            )
        ],
        "[]": ["$: type"],
    }
    violations = evaluate_column_function(
        spark, lambda text: find_violations(parse_json(text), schema), list(cases)
    )
    assert violations == list(cases.values())
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(col("value"), {"oneOf": []})
