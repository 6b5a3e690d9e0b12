"""Strict parsing of CSV records stored in string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
FIELD_PATTERN = rf'{UNCLOSED_FIELD_PATTERN}"|[^",\r\n]*+'


def split_record(text: Column, n_fields: int) -> Column:
    """Split an RFC 4180 record into fields, preserving their quotes.

    Returns null unless the record is well formed and has exactly `n_fields` fields. `from_csv` is
    unsuitable here because it silently repairs stray and unclosed quotes.
    """

    def validate_fields(fields: Column) -> Column:
        is_full_match = octet_length(array_join(fields, ",")) == octet_length(text)
        return when((array_size(fields) == n_fields) & is_full_match, fields)

    # Each match is anchored to the previous one, so matching stops at the first malformed field.
    matched_fields = regexp_extract_all(
        concat(text, lit(",")), lit(rf"\G({FIELD_PATTERN}),"), 1
    )
    return transform(array(matched_fields), validate_fields)[0]


def field_value(field: Column) -> Column:
    """Unquote and unescape a field from `split_record`, returning null if it is empty."""
    unquoted = substring(field, 2, length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )
