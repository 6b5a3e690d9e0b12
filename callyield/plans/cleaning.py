"""Event log cleaning jobs: quarantine invalid rows and deduplicate redeliveries."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, when

from callyield.operators.lifecycle import ARRIVAL_ORDER_COLUMNS, deduplicate_deliveries
from callyield.operators.quality import get_defect_conditions, with_defect_reasons
from callyield.sources.parquet import overwrite_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineResult:
    """Accepted and rejected events, with row counts per rejection reason."""

    accepted: DataFrame
    rejected: DataFrame
    reason_counts: dict[str, int]


def quarantine_events(events: DataFrame, output: str) -> QuarantineResult:
    """Split events, whole, into the tables `<output>/verdict=accepted` and `verdict=rejected`.

    One pass writes both, so they always come from the same run and together are exactly the input.
    """
    reasons = col("reasons")
    verdict = col("verdict")
    observation = Observation()
    validated = (
        with_defect_reasons(events)
        .withColumn("verdict", when(reasons == "", "accepted").otherwise("rejected"))
        .observe(
            observation,
            *(
                count_if(reasons.contains(name)).alias(name)
                for name in get_defect_conditions()
            )
        )
    )
    written = overwrite_table(validated, output, "verdict")
    log.info("Rejected rows by reason: %s", observation.get)
    return QuarantineResult(
        accepted=written.filter(verdict == "accepted").drop("verdict", "reasons"),
        rejected=written.filter(verdict == "rejected").drop("verdict"),
        reason_counts=observation.get,
    )


def remove_redeliveries(events: DataFrame, output: str) -> DataFrame:
    """Write each event's first delivery in full, with its delivery count and last arrival time."""
    extra_columns = [
        name
        for name in events.columns
        if name not in (*ARRIVAL_ORDER_COLUMNS, "event_kind")
    ]
    keyed_events = events.withColumn("meeting_id", col("payload.uri"))
    return overwrite_table(deduplicate_deliveries(keyed_events, *extra_columns), output)
