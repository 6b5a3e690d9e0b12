"""Approximate aggregates and sampling, for when exact reports are too slow for exploration.

Distinct counts use Theta sketches. These retain the smallest hashes, so they are exact for small
groups, and estimates are unaffected by duplicates, row order or partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lit,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from callyield.functions.text import booker_key
from callyield.functions.times import utc_date
from callyield.operators.enrich import label_unmapped
from callyield.operators.joins import join_dimension
from callyield.operators.lifecycle import is_creation
from callyield.operators.selection import drop_missing, drop_null_computed

# A sketch keeps 2**14 hashes: 128 KiB at most, for a standard error of 0.8%.
SKETCH_BITS = 14

# Every scan task emits a partial sketch for a hot key. Spread the merge over this many tasks.
_MERGE_FAN_IN = 256


def _sketch_by(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Group by `keys` and build a Theta `sketch` of the non-null values in `column`."""
    # Hash the values first, because sketches ignore empty strings.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return (
        df.withColumn("branch", spark_partition_id() % _MERGE_FAN_IN)
        .groupBy(*keys, "branch")
        .agg(theta_sketch_agg(hashed, SKETCH_BITS).alias("sketch"))
        .groupBy(*keys)
        .agg(theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    )


def approx_daily_bookings(facts: DataFrame) -> DataFrame:
    """Return (booking_date, source, approx_bookings). Only sketches are shuffled, not IDs."""
    dated = drop_null_computed(drop_missing(facts, "channel"), "booking_date")
    return _sketch_by(dated, ["booking_date", "channel"], "booking_id").select(
        "booking_date",
        col("channel").alias("source"),
        theta_sketch_estimate("sketch").alias("approx_bookings"),
    )


def build_daily_booker_sketches(events: DataFrame) -> DataFrame:
    """Build a `sketch` of distinct bookers per `channel` and `ingest_date`."""
    creations = label_unmapped(events.filter(is_creation())).withColumns(
        {
            "booker": booker_key(col("payload.email")),
            "ingest_date": utc_date("received_at"),
        }
    )
    return _sketch_by(
        drop_missing(creations, "booker"), ["channel", "ingest_date"], "booker"
    )


def estimate_distinct_bookers() -> Column:
    """Return an aggregate that estimates distinct bookers from `build_daily_booker_sketches`."""
    return theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS))


def estimate_rolling_bookers(sketches: DataFrame, days: int = 28) -> DataFrame:
    """For each daily booker sketch, estimate its channel's distinct bookers in trailing `days`."""
    keys = ["channel", "ingest_date"]
    window_end_date = explode(
        sequence("ingest_date", date_add("ingest_date", days - 1))
    )
    contributions = sketches.withColumn("ingest_date", window_end_date)
    return (
        join_dimension(contributions, sketches.select(*keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(estimate_distinct_bookers().alias(f"approx_bookers_{days}d"))
    )


def booking_sample(
    events: DataFrame, downsample_factor: int = 20, seed: int = 0
) -> DataFrame:
    """Sample all rows of 1 in `downsample_factor` bookings, adding a `weight` to rescale counts.

    Sampling is by hash of the booking ID, so a sampled booking stays sampled as the log grows.
    """
    uniform = xxhash64(lit(seed), "booking_id") / 2.0**64 + 0.5
    sampled = drop_missing(events, "booking_id").filter(
        uniform <= 1 / downsample_factor
    )
    return sampled.withColumn("weight", lit(downsample_factor))
