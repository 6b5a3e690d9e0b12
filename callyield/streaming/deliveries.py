"""Streaming jobs for webhook deliveries. Both are stateless apart from their checkpoints."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from callyield.operators.documents import log_records, parse_documents
from callyield.operators.enrich import FACT_COLUMNS, booking_facts
from callyield.sources.event_log import build_log_stream_writer
from callyield.streaming.runtime import start, start_append_stream


def start_webhook_ingest(
    deliveries: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append each delivery in the stream to the JSON event log exactly once."""
    writer = build_log_stream_writer(log_records(deliveries), output)
    return start(deliveries.sparkSession, writer, checkpoint, every)


def start_booking_facts(
    deliveries: DataFrame,
    channel_map: DataFrame,
    spend: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich each delivery with channel and spend, and append it to the fact table exactly once.

    `channel_map` and `spend` are static: restart the stream to pick up changes.
    """
    facts = booking_facts(parse_documents(deliveries, "body"), channel_map, spend)
    return start_append_stream(
        facts.select("delivery_id", *FACT_COLUMNS), output, checkpoint, every
    )
