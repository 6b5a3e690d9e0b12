"""Queries on ad spend and cost per booking."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from callyield.operators import channels, costs, trends
from callyield.operators.spend import get_snapshot_date_for_run
from callyield.plans.spend_history import update_spend_history
from callyield.session import new_work_folder
from callyield.sources.spend_files import (
    read_spend_for_run,
    spend_file_name,
    write_spend_files,
)
from callyield.sources.tables import InputTables

# Run times replayed by `spend_snapshot_load`: near midnight and DST changes in the feed's time zone.
AUDITED_RUN_TIMES = (
    "2024-11-04T04:30:00Z",
    "2025-01-01T04:59:59Z",
    "2025-01-01T05:00:00Z",
    "2025-03-10T04:30:00Z",
    "2025-04-02T03:30:00Z",
)


def cost_per_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's cost per booking by channel, counting daily spend once per event row."""
    return channels.cost_per_booking(InputTables(spark, data_dir).priced_events())


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total bookings, total spend and the average cost per booking."""
    return channels.overall_kpis(cost_per_booking(spark, data_dir))


def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by bookings, with their spend and cost per booking."""
    return channels.channel_leaderboard(cost_per_booking(spark, data_dir))


def cost_per_booking_spend_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual cost per booking by channel, counting each spend row once."""
    tables = InputTables(spark, data_dir)
    return channels.cost_per_booking_spend_once(
        tables.attributed_events(), tables.spend()
    )


def rolling_cost_per_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's daily spend, new bookings and trailing seven-day cost per booking."""
    tables = InputTables(spark, data_dir)
    return costs.rolling_cost_per_booking(tables.attributed_events(), tables.spend())


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the spend feed with the events, and measure the discrepancy in dashboard spend."""
    tables = InputTables(spark, data_dir)
    return costs.spend_reconciliation(tables.attributed_events(), tables.spend())


def net_cost_per_meeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's cancellation rate and cost per non-canceled meeting."""
    tables = InputTables(spark, data_dir)
    return costs.net_cost_per_meeting(tables.attributed_events(), tables.spend())


def campaign_spend_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate daily spend across that day's new bookings, and sum it by campaign tag."""
    tables = InputTables(spark, data_dir)
    return costs.campaign_spend_allocation(tables.attributed_events(), tables.spend())


def report_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill cost per booking as of each past daily run."""
    tables = InputTables(spark, data_dir)
    return costs.cost_report_history(
        tables.attributed_events(), tables.read("spend_snapshots")
    )


def spend_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each channel's spend with its new bookings zero to seven days later."""
    tables = InputTables(spark, data_dir)
    daily_counts = trends.count_daily_new_bookings(tables.attributed_events())
    return trends.spend_lag_correlation(
        daily_counts, tables.spend(), tables.read("channel_map")
    )


def spend_history_merge(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Merge overlapping spend snapshots into one history; the latest snapshot takes precedence."""
    snapshots = InputTables(spark, data_dir).read("spend_snapshots")
    return update_spend_history(
        snapshots, new_work_folder(spark, "spend-history"), batches
    )


def spend_snapshot_load(
    spark: SparkSession, data_dir: str, run_times: Sequence[str] = AUDITED_RUN_TIMES
) -> DataFrame:
    """Write the snapshots as dated files, then load the matching file for each run time."""
    spend_dir = new_work_folder(spark, "spend-files")
    write_spend_files(InputTables(spark, data_dir).read("spend_snapshots"), spend_dir)
    run_snapshots = (
        read_spend_for_run(spark, spend_dir, run_time).select(
            lit(run_time).alias("as_of"),
            lit(spend_file_name(get_snapshot_date_for_run(run_time))).alias(
                "file_name"
            ),
            "spend_date",
            "channel",
            "spend",
        )
        for run_time in map(datetime.fromisoformat, run_times)
    )
    return reduce(DataFrame.union, run_snapshots)
