"""Spend snapshot selection and aggregation.

Snapshots overlap and restate each other, so a report always takes its spend from exactly one.
"""

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from callyield.functions.numbers import total_amount
from callyield.operators.selection import drop_missing

# Time zone that defines the spend feed's day boundaries.
SPEND_TIME_ZONE = "America/New_York"


def get_snapshot_date_for_run(
    run_time: datetime, time_zone: str = SPEND_TIME_ZONE
) -> date:
    """Return a run's snapshot date: the day before the run date in the feed's time zone."""
    if run_time.tzinfo is None:
        raise ValueError(f"The run time {run_time} needs a time zone")
    return run_time.astimezone(ZoneInfo(time_zone)).date() - timedelta(days=1)


def list_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the snapshot dates, oldest first. There is at most one snapshot per calendar day."""
    return sorted(
        day for (day,) in snapshots.select("snapshot_date").distinct().collect()
    )


def get_snapshot(snapshots: DataFrame, snapshot_date: date) -> DataFrame:
    """Return the rows of the snapshot for `snapshot_date`, if it exists."""
    return snapshots.filter(
        col("snapshot_date") == lit(snapshot_date.isoformat()).cast("date")
    )


def get_snapshots_until(snapshots: DataFrame, end_date: date) -> DataFrame:
    """Return the rows of all snapshots dated on or before `end_date`."""
    return snapshots.filter(
        col("snapshot_date") <= lit(end_date.isoformat()).cast("date")
    )


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    latest_date = snapshots.agg(F.max("snapshot_date")).scalar()
    return snapshots.filter(col("snapshot_date") == latest_date)


def daily_spend(spend: DataFrame, *extra_keys: str) -> DataFrame:
    """Count rows and sum spend per channel and spend_date. The sum is null if all amounts are."""
    return spend.groupBy("channel", "spend_date", *extra_keys).agg(
        count("*").alias("spend_rows"), F.sum("spend").alias("spend")
    )


def aggregate_valid_daily_spend(spend: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute `daily_spend` over rows with a non-null channel, date and amount."""
    return daily_spend(
        drop_missing(spend, "channel", "spend_date", "spend"), *extra_keys
    )


def sum_spend_by_channel(spend: DataFrame) -> DataFrame:
    """Return (channel, total_spend), counting each spend row once."""
    return (
        drop_missing(spend, "channel")
        .groupBy("channel")
        .agg(total_amount("spend").alias("total_spend"))
    )
