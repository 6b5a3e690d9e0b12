"""Canonical JSON serialization of chat logs with tool calls. No Python runs on executors.

Each message is a row of (conv_id, turn, role, text, tool_calls, tool_call_id). `tool_calls` is an
array of (id, name, arguments, depends_on) structs, where `arguments` is a JSON string and
`depends_on` lists the IDs of prerequisite calls. A message with the role `tool` is the result of
the call referenced by `tool_call_id`. Logs without tool calls may omit the last two columns.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    when,
    zeroifnull,
)

from callyield.functions.json_text import is_json
from callyield.llm.json_schema import find_violations
from callyield.llm.scratch import materialize_result
from callyield.operators.joins import join_dimension, join_skewed
from callyield.operators.ordered import with_row_number

TOOL_CALLS = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
_OPTIONAL_COLUMNS = {"tool_calls": TOOL_CALLS, "tool_call_id": "string"}
_CONVERSATION = "conversation"


def _canonical_json(**fields: Column | str) -> Column:
    """Serialize fields as a compact JSON object with sorted keys, omitting nulls."""
    columns = (lit(value).alias(name) for name, value in sorted(fields.items()))
    return to_json(struct(*columns), {"ignoreNullFields": "true"})


def _collect_validation_errors(**conditions: Column) -> Column:
    errors = (when(condition, name) for name, condition in conditions.items())
    return array_compact(array(*errors).cast("array<string>"))


def _call_key(call_id: Column | str) -> Column:
    """Build a conversation-scoped join key for a call. The struct makes `conv_id` null-safe."""
    call_id = col(call_id) if isinstance(call_id, str) else call_id
    return when(call_id.isNotNull(), struct("conv_id", call_id.alias("id"))).alias(
        "key"
    )


def _topological_order(calls: Column) -> Column:
    """Topologically sort a message's calls into (ordered, waiting) using Kahn's algorithm.

    Each iteration moves all calls with no pending dependencies to `ordered`, preserving input
    order. Calls blocked by a cycle remain in `waiting`.
    """

    def append_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return arrays_overlap(
                call["depends_on"], state["waiting"]["id"]
            ).eqNullSafe(True)

        ready_calls = F.filter(state["waiting"], lambda call: ~is_blocked(call))
        next_state = struct(
            concat(state["ordered"], ready_calls).alias("ordered"),
            F.filter(state["waiting"], is_blocked).alias("waiting"),
            (size(ready_calls) > 0).alias("moving"),
        )
        return when(state["moving"], next_state).otherwise(state)

    initial_state = struct(
        F.slice(calls, 1, 0).alias("ordered"),
        calls.alias("waiting"),
        lit(True).alias("moving"),
    )
    return aggregate(calls, initial_state, append_ready_calls)


def _extract_calls(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per call, assigning each an odd `step` within its turn."""
    all_calls = concat("order.ordered", "order.waiting")
    n_ordered = size("order.ordered").alias("n_ordered")
    return (
        messages.withColumn("order", _topological_order(col("tool_calls")))
        .select("conv_id", "turn", n_ordered, all_calls.alias("calls"))
        .select("*", posexplode_outer("calls").alias("rank", "call"))
        .filter(col("call").isNotNull())
        .select(
            *("conv_id", "turn", "call.*", _call_key("call.id")),
            (2 * col("rank") + 1).alias("step"),
            (col("rank") >= col("n_ordered")).alias("cyclic"),
        )
    )


def _summarize_call_links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return a narrow summary with one row per call ID.

    Each row holds the first call and the counts of calls, results and unmet dependencies.
    """
    call_stats = calls.groupBy("key").agg(
        F.min(struct("turn", "step", "name")).alias("first"),
        count("*").alias("n_calls"),
    )
    result_counts = results.groupBy("key").agg(count("*").alias("n_results"))
    dependencies = calls.select(
        "conv_id", "turn", "key", explode("depends_on").alias("needed")
    )
    dependencies = dependencies.select(
        col("key").alias("caller"), "turn", _call_key("needed")
    )
    is_satisfied = col("first").isNotNull() & ~(
        col("first.turn") > col("turn")
    ).eqNullSafe(True)
    unmet_counts = (
        join_skewed(dependencies, call_stats, "key", "left")
        .filter(~is_satisfied)
        .groupBy(col("caller").alias("key"))
        .agg(count("*").alias("n_unmet"))
    )
    links = call_stats.join(result_counts.hint("shuffle_hash"), "key", "left")
    return links.join(unmet_counts.hint("shuffle_hash"), "key", "left")


def _build_call_entries(
    calls: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    raw, parsed = col("arguments"), col("parsed")
    schema_checks = (
        when(col("name") == name, find_violations(parsed, schema))
        for name, schema in tool_schemas.items()
    )
    errors = _collect_validation_errors(
        missing_id=col("id").isNull(),
        repeated_call=col("n_calls") > 1,
        unanswered_call=col("n_results").isNull(),
        unknown_dependency=col("n_unmet") > 0,
        dependency_cycle=col("cyclic"),
        malformed_arguments=parsed.isNull(),
    )
    entry = _canonical_json(
        type="tool_call",
        id=col("id"),
        name=col("name"),
        arguments=parsed,
        raw_arguments=when(parsed.isNull(), raw),
    )
    return calls.withColumn("parsed", when(is_json(raw), try_parse_json(raw))).select(
        *("conv_id", "turn", "step", entry.alias("entry")),
        concat(errors, coalesce(*schema_checks, lit(["unknown_tool"]))).alias(
            "problems"
        ),
    )


def _build_result_entries(results: DataFrame) -> DataFrame:
    call = col("first")
    is_orphaned = col("first").isNull()
    entry = _canonical_json(
        type="tool_result",
        id=col("tool_call_id"),
        name=call["name"],
        content=col("text"),
    )
    errors = _collect_validation_errors(
        result_without_call=is_orphaned,
        repeated_result=col("n_results") > 1,
        result_before_call=col("turn") < call["turn"],
    )
    return results.withColumn("problems", errors).select(
        "conv_id",
        when(is_orphaned, col("turn")).otherwise(call["turn"]).alias("turn"),
        zeroifnull(call["step"] + 1).alias("step"),
        entry.alias("entry"),
        "problems",
    )


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Link tool calls to their results and emit a canonical JSON entry per message, call and result.

    Returns (conv_id, turn, step, entry, problems). When sorted by (turn, step), each message is
    followed by its calls in dependency order, and each call is immediately followed by its result.
    `tool_schemas` maps each tool name to the JSON Schema for its arguments.

    Invalid entries are retained, with their validation errors in `problems`. Calls in or downstream
    of a cycle sort last in their turn. Orphaned results keep their own turn, and results for a
    duplicate ID are linked to its first call. Null fields are omitted from the JSON, null turns sort
    first, and all rows with a null `conv_id` form one conversation. Rows are not deduplicated.
    """
    missing_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in _OPTIONAL_COLUMNS.items()
        if name not in messages.columns
    }
    messages = messages.withColumns(missing_columns).select(
        "conv_id", "turn", "role", "text", *_OPTIONAL_COLUMNS
    )
    is_result = col("role").eqNullSafe("tool")
    calls = _extract_calls(messages)
    results = messages.filter(is_result).select("*", _call_key("tool_call_id"))
    links = materialize_result(_summarize_call_links(calls, results)).hint(
        "shuffle_hash"
    )
    message_entry = _canonical_json(
        type="message", role=col("role"), content=col("text")
    )
    return (
        messages.filter(~is_result)
        .select("conv_id", "turn", lit(0).alias("step"), message_entry.alias("entry"))
        .withColumn("problems", _collect_validation_errors())
        .unionByName(
            _build_call_entries(join_dimension(calls, links, "key"), tool_schemas)
        )
        .unionByName(_build_result_entries(join_dimension(results, links, "key")))
    )


def build_conversation_records(entries: DataFrame, part_size: int = 512) -> DataFrame:
    """Aggregate each conversation's linked entries into an ordered JSON array.

    Returns (conv_id, part, n_entries, problems, record). Conversations with more than `part_size`
    entries are split into parts numbered from 0, so no task collects an unbounded group. Ties are
    broken by entry text.
    """
    sort_columns = ["turn", "step", "entry", "problems"]
    entries = materialize_result(entries).withColumn(_CONVERSATION, struct("conv_id"))
    entry_counts = entries.groupBy(_CONVERSATION).count()
    oversized_keys = materialize_result(
        entry_counts.filter(col("count") > part_size).drop("count")
    )
    parts = join_dimension(entries, oversized_keys, _CONVERSATION, "left_anti")
    parts = parts.withColumn("part", lit(0).cast("bigint"))
    if not oversized_keys.isEmpty():
        numbered_entries = with_row_number(
            join_dimension(entries, oversized_keys, _CONVERSATION, "left_semi"),
            ["conv_id", *sort_columns],
        )
        start_offsets = numbered_entries.groupBy(_CONVERSATION).agg(
            F.min("place").alias("start")
        )
        part_index = expr(f"(place - start) DIV {part_size:d}")
        split_entries = join_skewed(
            numbered_entries, start_offsets, _CONVERSATION
        ).withColumn("part", part_index)
        parts = parts.unionByName(split_entries.select(parts.columns))
    sorted_entries = sort_array(collect_list(struct(*sort_columns)))
    return parts.groupBy("conv_id", "part").agg(
        count("*").alias("n_entries"),
        flatten(sorted_entries["problems"]).alias("problems"),
        concat(lit("["), array_join(sorted_entries["entry"], ","), lit("]")).alias(
            "record"
        ),
    )
