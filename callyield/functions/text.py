"""String normalization and event storage key helpers."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    timestamp_add,
    translate,
    trim,
    unix_seconds,
    when,
)

EVENT_PREFIX = "events/"
EVENT_SUFFIX = ".json"


def exact_column(*names: str) -> Column:
    """Reference a column or nested field, quoting each name so that dots are treated literally."""
    escaped = (name.replace("`", "``") for name in names)
    return col(".".join(f"`{name}`" for name in escaped))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def booker_key(email: Column) -> Column:
    """Return the trimmed, ASCII-lowercased email that identifies a booker, or null if blank."""
    trimmed = trim(email)
    return when(trimmed != "", ascii_lower(trimmed))


def normalize_uri(uri: Column) -> Column:
    """Fix common URI typos by lowercasing ASCII and stripping trailing spaces and slashes."""
    return ascii_lower(regexp_replace(uri, r"[ /]+\z", ""))


def event_key(received_at: Column, delivery_id: Column) -> Column:
    """Build a delivery's event log key: `events/<yyyyMMddTHHmmssZ>_<delivery id>.json`, in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = timestamp_add("SECOND", unix_seconds(received_at), epoch).cast(
        "string"
    )
    key_timestamp = translate(utc_timestamp, " -:", "T")
    return concat(
        lit(EVENT_PREFIX), key_timestamp, lit("Z_"), delivery_id, lit(EVENT_SUFFIX)
    )


def is_event_key(key: Column) -> Column:
    """Check whether an object key belongs to the event log (case-sensitive, at any path depth)."""
    return key.startswith(EVENT_PREFIX) & key.endswith(EVENT_SUFFIX)
