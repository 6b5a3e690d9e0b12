"""Host extraction from typed or serialized membership lists."""

import ast
import json
import warnings
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    flatten,
    lit,
    replace,
    schema_of_variant,
    transform,
    udf,
    when,
)

from callyield.functions.json_text import is_json, read_json


def host_names(memberships: Column) -> Column:
    """Return host display names, preserving order and duplicates. Never null."""
    return coalesce(array_compact(memberships["user_name"]), array())


def host_accounts(memberships: Column) -> Column:
    """Return the distinct account URIs in a membership list. Never null."""
    return coalesce(array_distinct(array_compact(memberships["user_uri"])), array())


def host_names_from_text(text: Column) -> Column:
    """Extract host names from a serialized list using the dashboard's parsing rule. Never null.

    All single quotes are replaced with double quotes, and the result must be a JSON array of
    objects. A single `None` or a name containing an apostrophe therefore yields an empty array.
    """

    def extract_name(entry: Column) -> Column:
        name = entry["user_name"]
        name_array = when(
            schema_of_variant(name) == "STRING", array(name.cast("string"))
        )
        # A null entry is not an object. Return null so that `flatten` nulls the whole array.
        return when(entry.isNotNull(), name_array.otherwise(array()))

    normalized = replace(text, lit("'"), lit('"'))
    is_array = normalized.rlike(r"\A\s*\[") & is_json(normalized)
    entries = read_json(when(is_array, normalized), "array<struct<user_name: variant>>")
    return coalesce(flatten(transform(entries, extract_name)), array())


def host_names_from_literal(text: Column) -> Column:
    """Extract host names from a list of objects serialized as JSON or a Python literal. Never null.

    Uses a Python UDF to support all Python escape sequences. Deduplicate the input strings first.
    """

    @udf("array<string>", useArrow=True)
    def read_names(literal: str | None) -> list[str]:
        entries = None
        # Use `int` to reject NaN and Infinity, which are not valid JSON.
        for parse in (partial(json.loads, parse_constant=int), ast.literal_eval):
            try:
                with warnings.catch_warnings(action="ignore", category=SyntaxWarning):
                    entries = parse((literal or "").strip())
                break
            except (ValueError, TypeError, SyntaxError, MemoryError, RecursionError):
                continue
        if not isinstance(entries, list) or not all(
            isinstance(entry, dict) for entry in entries
        ):
            return []
        names = (entry.get("user_name") for entry in entries)
        return [
            name.encode(errors="replace").decode()
            for name in names
            if isinstance(name, str)
        ]

    return read_names(text)
