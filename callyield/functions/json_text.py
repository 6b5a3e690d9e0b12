"""Strict JSON validation and webhook document parsing.

Spark's JSON functions stop after the first value, so they accept concatenated documents and
trailing text. These validators parse the array `[<text>, <checksum>]` instead, where the checksum
is a hash of the text. The checksum is the second element only if the text is exactly one value.
Input cannot close the array early with a forged checksum, as it would have to contain its own hash.
"""

import json
import re
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    octet_length,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from callyield.schemas import MEMBERSHIP_SCHEMA, TEXT, build_event_document_schema

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}
_OBJECT_START_PATTERN = re.compile(r"[ \t\n\r]*(?=\{)")


def read_json(text: Column, schema: DataType | str) -> Column:
    """Parse text using `from_json` with non-standard syntax and size limits disabled."""
    # Spark writes malformed input to the corrupt record column, so it must not match a schema field.
    field_names = schema.names if isinstance(schema, StructType) else []
    corrupt_record_col = "_" * (1 + max(map(len, field_names), default=0))
    return from_json(
        text, schema, {**_OPTIONS, "columnNameOfCorruptRecord": corrupt_record_col}
    )


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _wrap_with_checksum(text: Column, prefix: str = "", suffix: str = "") -> Column:
    return concat(lit("["), text, lit(f",{prefix}"), _checksum(text), lit(f"{suffix}]"))


def is_json(text: Column) -> Column:
    """Check whether text is exactly one RFC 8259 value, ignoring whitespace. False for null."""
    values = read_json(_wrap_with_checksum(text), "array<string>")
    # The parser can skip values nested beyond 1,000 levels, but cannot copy them. Only a single
    # value is valid both as an object member's value and as the contents of an array.
    is_deep_value = octet_length(text) > 1_000
    for prefix, suffix in (('{"a":', "}"), ('{"a":[', "]}")):
        is_deep_value &= is_json_object(concat(lit(prefix), text, lit(suffix)))
    return get(values, 1).eqNullSafe(_checksum(text)) | is_deep_value.eqNullSafe(True)


def is_json_object(text: Column) -> Column:
    """Check whether text is exactly one JSON object. Cheaper than `is_json`, which copies values."""
    wrapped = _wrap_with_checksum(text, '{"__seal__":', "}")
    objects = read_json(wrapped, "array<struct<__seal__: string>>")
    return get(objects, 1)["__seal__"].eqNullSafe(_checksum(text)) & text.rlike(
        r"\A\s*\{"
    )


def infer_object_schema(text: Column) -> Column:
    """Return `schema_of_variant` if text is exactly one JSON object, else null. Parses only once."""

    def infer_schema(wrapped: Column) -> Column:
        is_single_value = try_variant_get(wrapped, "$[1]", "string") == _checksum(text)
        return when(
            is_single_value, schema_of_variant(variant_get(wrapped, "$[0]", "variant"))
        )

    parsed = try_parse_json(when(text.rlike(r"\A\s*\{"), _wrap_with_checksum(text)))
    return transform(array(parsed), infer_schema)[0]


def _reject_non_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _extract_leading_objects(text: str) -> list[str]:
    decoder = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=_reject_non_json_constant
    )
    objects, end = [], 0
    with suppress(ValueError, RecursionError):
        while whitespace := _OBJECT_START_PATTERN.match(text, end):
            _, end = decoder.raw_decode(text, whitespace.end())
            objects.append(text[whitespace.end() : end])
    return objects


def extract_leading_objects(text: Column) -> Column:
    """Extract complete JSON objects from the start of text, stopping at any other content.

    Uses a Python UDF because no built-in reports where a value ends. Apply it only to small inputs.
    """

    @arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        objects = map(_extract_leading_objects, texts.fill_null("").to_pylist())
        return pa.array(objects, pa.list_(pa.string()))

    return split(text)


def parse_event(document: Column) -> Column:
    """Parse a valid JSON document with the event schema, leaving hosts as raw JSON strings.

    A type mismatch nulls only the affected field, except that string fields accept any value as its
    JSON text. Pass the payload to `parse_hosts` to parse the hosts.
    """
    return read_json(document, build_event_document_schema(membership=TEXT))


def parse_hosts(payload: Column) -> Column:
    """Parse each host in a payload separately, so a malformed entry does not null the array."""
    hosts = transform(
        payload["scheduled_event"]["event_memberships"],
        lambda entry: read_json(entry, MEMBERSHIP_SCHEMA),
    )
    return payload.withField("scheduled_event.event_memberships", hosts)


def member_count(document: Column, hosts_json: Column) -> Column:
    """Count the entries in `hosts_json`, a valid document's raw host list. Null if not an array."""
    schema = "payload struct<scheduled_event: struct<event_memberships: array<string>>>"
    parsed = read_json(document, schema)["payload"]["scheduled_event"][
        "event_memberships"
    ]
    # Once extracted as text, an array is indistinguishable from a string-encoded array. Reparse
    # only the documents that might contain such a string.
    needs_reparse = (
        document.contains('"[') | document.contains('" ') | document.contains('"\\')
    )
    return when(needs_reparse, array_size(parsed)).otherwise(
        json_array_length(hosts_json)
    )
