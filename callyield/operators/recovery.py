"""Event recovery from request bodies that contain malformed JSON."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode_outer, struct, when, zeroifnull

from callyield.functions.json_text import extract_leading_objects, parse_event
from callyield.operators.documents import VALID, WRAPPED, with_outcome
from callyield.operators.grouping import aggregate_by_id
from callyield.operators.joins import join_dimension
from callyield.operators.lifecycle import arrival_order_struct
from callyield.operators.selection import drop_missing, drop_null_computed
from callyield.session import materialize_table, distribute_package


def _with_event_identity(df: DataFrame, json_column: str) -> DataFrame:
    """Add the event's IDs and `identity`, a deduplication key shared by all its deliveries."""
    return df.withColumn("event", parse_event(col(json_column))).select(
        *df.columns,
        col("event.payload.uri").alias("meeting_id"),
        "event.event_kind",
        col("event.payload.scheduled_event.uri").alias("booking_id"),
        struct("event.payload.uri", "event.event_kind").alias("identity"),
    )


def recover_events(deliveries: DataFrame) -> DataFrame:
    """Return one row per leading event in a wrapped body, with `document`, `place` and `outcome`.

    An event is a complete JSON object with a meeting ID; malformed JSON is not repaired. It is
    `known` if a valid body has the same meeting and kind. Otherwise its first occurrence is
    `replayed` and duplicates are `repeat`. A wrapped body with no events yields a single
    `unrecoverable` row with `place` 0.
    """
    distribute_package(deliveries.sparkSession)
    bodies = with_outcome(deliveries)
    outcome = col("outcome")
    events = F.filter(
        "objects", lambda text: parse_event(text)["payload"]["uri"].isNotNull()
    )
    extracted = (
        bodies.filter(outcome == WRAPPED)
        .withColumn("objects", extract_leading_objects(col("body")))
        .select(
            "delivery_id",
            "received_at",
            posexplode_outer(events).alias("place", "document"),
        )
        .withColumn("place", zeroifnull(col("place") + 1))
    )
    candidates = materialize_table(_with_event_identity(extracted, "document"))
    first_arrival = F.min(arrival_order_struct("place")).alias("first")
    recovered = drop_missing(candidates, "document")
    first_arrivals = materialize_table(
        aggregate_by_id(recovered, ["identity"], first_arrival)
    )
    valid_keys = _with_event_identity(bodies.filter(outcome == VALID), "body").select(
        "identity"
    )
    known_keys = join_dimension(
        drop_null_computed(valid_keys, "identity"),
        first_arrivals,
        "identity",
        "left_semi",
    )
    status_lookup = first_arrivals.join(
        known_keys.distinct().withColumn("known", lit(True)), "identity", "left"
    )
    outcome = (
        when(col("place") == 0, "unrecoverable")
        .when(col("known"), "known")
        .when(arrival_order_struct("place") == col("first"), "replayed")
        .otherwise("repeat")
    )
    with_status = join_dimension(
        candidates, materialize_table(status_lookup), "identity"
    )
    return with_status.withColumn("outcome", outcome).drop("identity", "first", "known")
