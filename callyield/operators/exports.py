"""Build the rows of the CSV export, and parse exported records back into facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    replace,
    stack,
    struct,
    transform,
)

from callyield.functions.csv_text import field_value, split_record
from callyield.functions.memberships import (
    host_names_from_literal,
    host_names_from_text,
)
from callyield.functions.text import exact_column
from callyield.functions.times import parse_date, parse_timestamp, utc_date
from callyield.operators.enrich import attribute_channels, join_spend
from callyield.operators.flatten import flatten_documents
from callyield.schemas import AMOUNT, EXPORT_FIELDS

_SCHEDULED_EVENT_PATH = "payload.scheduled_event"
_MEMBERSHIPS_PATH = f"{_SCHEDULED_EVENT_PATH}.event_memberships"


def build_export_rows(
    files: DataFrame, channel_map: DataFrame, spend: DataFrame
) -> DataFrame:
    """Flatten the event files and append `created_date`, `channel`, `date` and `spend`.

    There is one row per event and matching spend row. Apostrophes in the host list are written as
    JSON escapes, so that the dashboard's parser does not drop any hosts.
    """
    added_columns = ("created_date", "channel", "date", "spend")
    flattened = (
        flatten_documents(files, reserved=[*added_columns, "well_formed"])
        .withColumn(
            _MEMBERSHIPS_PATH,
            replace(exact_column(_MEMBERSHIPS_PATH), lit("'"), lit(r"\u0027")),
        )
        .drop("last_modified", "object_text", "readable")
    )
    events = flattened.select(
        struct("*").alias("fields"),
        exact_column(f"{_SCHEDULED_EVENT_PATH}.event_type").alias("event_type"),
        utc_date(parse_timestamp(col("created_at"))).alias("created_date"),
    )
    with_spend = join_spend(attribute_channels(events, channel_map), spend)
    return with_spend.withColumnRenamed("spend_date", "date").select(
        "fields.*", *added_columns
    )


def parse_export_records(records: DataFrame) -> DataFrame:
    """Parse `csv_text` into the export fields and `well_formed`. Malformed records yield nulls."""
    fields = col("_fields")
    values = (
        field_value(fields[index]).alias(name)
        for index, name in enumerate(EXPORT_FIELDS)
    )
    return (
        records.withColumn("_fields", split_record(col("csv_text"), len(EXPORT_FIELDS)))
        .select("*", fields.isNotNull().alias("well_formed"), *values)
        .drop("csv_text", "_fields", "row_index")
    )


def build_export_facts(export: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert an export's string fields to typed canonical facts, keeping `passthrough_columns`."""
    # Older exports have no created_date. They truncate created_at to a date instead.
    created_column = (
        "created_date" if "created_date" in export.columns else "created_at"
    )
    names = host_names_from_text(exact_column(_MEMBERSHIPS_PATH))
    return export.select(
        *passthrough_columns,
        exact_column(f"{_SCHEDULED_EVENT_PATH}.uri").alias("booking_id"),
        exact_column("payload.uri").alias("meeting_id"),
        col("created_by").alias("employee_id"),
        "channel",
        parse_date(col(created_column)).alias("created_date"),
        parse_timestamp(exact_column(f"{_SCHEDULED_EVENT_PATH}.start_time")).alias(
            "booking_timestamp"
        ),
        transform(names, lambda name: struct(name.alias("user_name"))).alias(
            "memberships"
        ),
        col("spend").try_cast(AMOUNT).alias("spend"),
        "raw_body",
    ).withColumn("booking_date", utc_date("booking_timestamp"))


def audit_host_name_parsing(export: DataFrame) -> DataFrame:
    """Count each host name's entries in the export, and how many the dashboard parses or drops.

    The same host lists recur on many rows, so they are deduplicated before parsing.
    """
    host_lists = export.groupBy(exact_column(_MEMBERSHIPS_PATH).alias("text")).agg(
        count("*").alias("n")
    )
    text = col("text")
    n = col("n")
    zero = lit(0).cast("bigint")
    parse_results = stack(
        lit(2),
        host_names_from_literal(text),
        n,
        zero,
        host_names_from_text(text),
        zero,
        n,
    )
    return (
        host_lists.select(parse_results.alias("names", "full", "seen"))
        .select(explode("names").alias("user_name"), "full", "seen")
        .groupBy("user_name")
        .agg(
            F.sum("full").alias("full_entries"),
            F.sum("seen").alias("dashboard_entries"),
        )
        .withColumn("lost_entries", col("full_entries") - col("dashboard_entries"))
    )
