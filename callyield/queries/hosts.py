"""Queries on host workload, schedules and co-hosting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callyield.operators import cohosts, hosts, schedules
from callyield.operators.selection import Selection
from callyield.sources.tables import InputTables

# Saved host filter for the meeting load tab.
WATCHED_HOSTS = ("Intake Desk", "Norun D'Loparvek", "Vüdün Poliquor", "Nobody Here")


def host_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per event and named host, with the week of the call."""
    return hosts.explode_hosts(InputTables(spark, data_dir).events()).select(
        "delivery_id",
        "place",
        "user_name",
        "meeting_id",
        "booking_id",
        col("booking_timestamp").alias("meeting_date"),
        "week",
    )


def host_weekly_meetings(
    spark: SparkSession, data_dir: str, selection: Selection = None
) -> DataFrame:
    """Count distinct meetings per host and week."""
    return hosts.host_weekly_meetings(InputTables(spark, data_dir).events(), selection)


def host_load_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = None
) -> DataFrame:
    """Compute the average, total, maximum and minimum of each host's weekly meeting counts."""
    return hosts.host_load_kpis(host_weekly_meetings(spark, data_dir, selection))


def host_load_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly load KPIs for `WATCHED_HOSTS` only."""
    return host_load_kpis(spark, data_dir, WATCHED_HOSTS)


def host_idle_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's load over the full calendar, including idle weeks."""
    return hosts.compute_host_idle_weeks(host_weekly_meetings(spark, data_dir))


def host_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event rows per host, in descending order."""
    return hosts.host_row_counts(InputTables(spark, data_dir).events())


def top_hosts_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest hosts per channel and week."""
    return hosts.top_hosts_by_channel(InputTables(spark, data_dir).attributed_events())


def host_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find display names shared by multiple accounts, and accounts with multiple names."""
    return hosts.host_name_conflicts(InputTables(spark, data_dir).events())


def host_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uncanceled calls that overlap another call of the same account."""
    return schedules.find_double_bookings(
        schedules.get_active_host_calls(InputTables(spark, data_dir).events())
    )


def host_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily time in calls and peak number of concurrent calls."""
    return schedules.compute_busy_time(
        schedules.get_active_host_calls(InputTables(spark, data_dir).events())
    )


def cohost_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of accounts that co-host calls, with their association strength."""
    return cohosts.cohost_pairs(InputTables(spark, data_dir).events())


def cohost_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into teams connected by shared calls, with each team's meeting count."""
    return cohosts.cohost_teams(InputTables(spark, data_dir).events())
