"""Compile a JSON Schema into a column expression that lists a value's schema violations."""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    to_json,
    transform,
    when,
)

# Patterns that match the start of each type's canonical JSON text.
_TYPE_PATTERNS = {
    "array": r"\[",
    "boolean": "[tf]",
    "integer": r"-?[0-9]+(?:\.0)?$",
    "null": "n",
    "number": "[-0-9]",
    "object": r"\{",
    "string": '"',
}
_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "required",
        "properties",
        "additionalProperties",
        "items",
        "minItems",
        "maxItems",
    ),
    *("$schema", "title", "description", "default", "examples", "format"),
}


def _has_type(value: Column, *types: str) -> Column:
    return to_json(value).rlike(
        f"^(?:{'|'.join(_TYPE_PATTERNS[name] for name in types)})"
    )


def _cast_if_type(value: Column, json_type: str, spark_type: str) -> Column:
    """Cast `value` to `spark_type`, or return null if its JSON type is not `json_type`."""
    return when(_has_type(value, json_type), value.try_cast(spark_type))


def _check_keywords(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    if types := schema.get("type"):
        yield "type", ~_has_type(value, *([types] if isinstance(types, str) else types))
    if "enum" in schema:
        allowed = [
            to_json(parse_json(lit(json.dumps(option)))) for option in schema["enum"]
        ]
        yield "enum", ~to_json(value).isin(allowed)
    text = _cast_if_type(value, "string", "string")
    if "pattern" in schema:
        yield "pattern", ~text.rlike(schema["pattern"])
    for min_keyword, max_keyword, actual in (
        ("minimum", "maximum", _cast_if_type(value, "number", "double")),
        ("minLength", "maxLength", length(text)),
        ("minItems", "maxItems", array_size(value.try_cast("array<variant>"))),
    ):
        if min_keyword in schema:
            yield min_keyword, actual < schema[min_keyword]
        if max_keyword in schema:
            yield max_keyword, actual > schema[max_keyword]


def find_violations(value: Column, schema: Mapping | bool, path: str = "$") -> Column:
    """Validate the variant `value` against `schema`, returning an array of `path: keyword` errors.

    A missing value has no violations. Unsupported keywords raise `ValueError` so that they are not
    silently ignored.
    """
    if isinstance(schema, bool):
        schema = {} if schema else {"enum": []}
    if unsupported := schema.keys() - _KEYWORDS:
        raise ValueError(
            f"Unsupported JSON Schema keywords at {path}: {sorted(unsupported)}"
        )

    fields = value.try_cast("map<string, variant>")
    properties = schema.get("properties", {})
    checks = {
        f"{path}: {keyword}": failed
        for keyword, failed in _check_keywords(value, schema)
    }
    for name in schema.get("required", ()):
        checks[f"{path}.{name}: required"] = ~map_contains_key(fields, name)
    messages = (
        when(value.isNotNull() & failed, message) for message, failed in checks.items()
    )
    violations = [array_compact(array(*messages).cast("array<string>"))]
    for name, subschema in properties.items():
        violations.append(find_violations(fields[name], subschema, f"{path}.{name}"))

    def validate_each(
        values: Column, subschema: Mapping | bool, child_path: str
    ) -> Column:
        nested = flatten(
            transform(values, lambda x: find_violations(x, subschema, child_path))
        )
        return coalesce(array_distinct(nested), array())

    if "items" in schema:
        violations.append(
            validate_each(
                value.try_cast("array<variant>"), schema["items"], f"{path}[]"
            )
        )
    additional = map_values(
        map_filter(fields, lambda name, _: ~name.isin(list(properties)))
    )
    match schema.get("additionalProperties", True):
        case False:
            violation = when(
                array_size(additional) > 0, f"{path}: additionalProperties"
            )
            violations.append(array_compact(array(violation)))
        case Mapping() as subschema:
            violations.append(validate_each(additional, subschema, f"{path}.*"))
    return concat(*violations)
