"""Webhook ingestion into the event log, and the end-to-end leaderboard pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, md5

from callyield.operators.channels import channel_leaderboard, cost_per_booking
from callyield.operators.documents import log_records
from callyield.operators.enrich import (
    FACT_COLUMNS,
    attribute_channels,
    canonicalize_events,
    with_aggregated_spend,
)
from callyield.operators.recovery import recover_events
from callyield.sources.event_log import append_to_log, read_log, read_logged_events
from callyield.sources.parquet import overwrite_table


def ingest_webhooks(deliveries: DataFrame, output: str) -> DataFrame:
    """Append a batch of deliveries to the log, skipping duplicates, and return the full log."""
    append_to_log(log_records(deliveries), output)
    return read_log(deliveries.sparkSession, output)


def replay_wrapped_bodies(deliveries: DataFrame, output: str) -> DataFrame:
    """Append events found only inside wrapped bodies to the log, without duplicates.

    A replayed event keeps its arrival time and gets a deterministic ID from its delivery ID and
    position in the body, so the job is idempotent. Returns the result of `recover_events`.
    """
    recovered = recover_events(deliveries)
    replayed = recovered.filter(col("outcome") == "replayed").select(
        md5(concat_ws("#", "delivery_id", "place")).alias("delivery_id"),
        "received_at",
        col("document").alias("body"),
    )
    append_to_log(log_records(replayed), output)
    return recovered


def webhooks_to_leaderboard(
    deliveries: DataFrame, channel_map: DataFrame, spend: DataFrame, output: str
) -> DataFrame:
    """Run the `log`, `facts` and `leaderboard` stages, each reading the previous stage's output.

    Safe to rerun after an interruption: only missing deliveries are appended to the log, and both
    tables are overwritten.
    """
    append_to_log(log_records(deliveries), f"{output}/log")
    events = canonicalize_events(
        read_logged_events(deliveries.sparkSession, f"{output}/log")
    )
    enriched = with_aggregated_spend(attribute_channels(events, channel_map), spend)
    facts = overwrite_table(
        enriched.select("delivery_id", *FACT_COLUMNS, "spend_rows"), f"{output}/facts"
    )
    costs = cost_per_booking(facts, count("*").alias("deliveries"))
    return overwrite_table(channel_leaderboard(costs), f"{output}/leaderboard")
