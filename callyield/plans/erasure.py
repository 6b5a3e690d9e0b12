"""Erase the personal data (PII) of inactive bookers. No report uses these fields."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from callyield.functions.text import booker_key
from callyield.functions.times import utc_date, week_start
from callyield.operators.joins import join_dimension
from callyield.operators.selection import get_distinct_values
from callyield.plans.reattribution import open_attributed_table
from callyield.session import materialize_table
from callyield.sources.partitions import (
    in_partitions,
    get_partition_values,
    rebalance_for_write,
)

log = logging.getLogger(__name__)

_PAYLOAD_FIELDS = ("email", "form_entries")


def erase_lapsed_bookers(
    spark: SparkSession, output: str, cutoff: datetime
) -> DataFrame:
    """Null out the email, form entries and raw body of bookers last seen before `cutoff`, in place.

    `output` is the event table maintained by `store_attributed`. Rows without a booker expire based
    on their own arrival time. Only weekly partitions with PII to erase are rewritten, so a rerun is
    a no-op. Returns the table with an `erased` flag for expired rows, even those that had no PII.
    """
    if cutoff.tzinfo is None:
        raise ValueError(f"The cutoff {cutoff} needs a time zone")
    table = open_attributed_table(spark, output)
    booker = booker_key(col("payload.email"))
    is_before_cutoff = col("received_at") < cutoff
    week = col("ingest_week")
    cutoff_week = week_start(utc_date(lit(cutoff)))
    existing = table.read_for_update().withColumn("booker", booker)
    active_bookers = get_distinct_values(
        existing.filter((week >= cutoff_week) & ~is_before_cutoff), "booker"
    )
    active_bookers = materialize_table(
        active_bookers.withColumn("is_active", lit(True))
    )
    candidates = join_dimension(
        existing.filter(week <= cutoff_week), active_bookers, "booker"
    )

    is_expired = is_before_cutoff & col("is_active").isNull()
    payload = col("payload")
    has_pii = col("raw_body").isNotNull()
    for name in _PAYLOAD_FIELDS:
        payload = payload.withField(name, when(~is_expired, col(f"payload.{name}")))
        has_pii |= col(f"payload.{name}").isNotNull()
    if affected_weeks := get_partition_values(
        candidates.filter(is_expired & has_pii), "ingest_week"
    ):
        redacted = candidates.filter(
            in_partitions("ingest_week", affected_weeks)
        ).withColumns(
            {"payload": payload, "raw_body": when(~is_expired, col("raw_body"))}
        )
        table.replace_partitions(rebalance_for_write(redacted, "ingest_week"))
    log.info("Erased personal data in %d weeks", len(affected_weeks))
    return table.read().withColumn("erased", is_before_cutoff & booker.isNull())
