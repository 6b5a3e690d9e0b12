"""Queries on booker journeys and meeting lifecycles."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from callyield.models.markov import markov_attribution
from callyield.operators import estimates, journeys, lifecycle
from callyield.plans.booking_history import update_booking_history
from callyield.plans.erasure import erase_lapsed_bookers
from callyield.plans.meeting_status import update_meetings
from callyield.plans.reattribution import store_attributed
from callyield.schemas import CHANNEL_MAP_SCHEMA
from callyield.session import new_work_folder
from callyield.sources.parquet import create_empty_df, overwrite_table
from callyield.sources.tables import InputTables

# Default erasure cutoff. Bookers with no activity since this time are considered lapsed.
ERASURE_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)


def touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution for each channel."""
    return journeys.touch_attribution(InputTables(spark, data_dir).attributed_events())


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each channel by its removal effect on the probability of an uncanceled meeting."""
    return markov_attribution(InputTables(spark, data_dir).attributed_events())


def booker_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention of bookers by acquisition channel."""
    return journeys.booker_cohorts(InputTables(spark, data_dir).attributed_events())


def cost_per_new_booker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost per first-time booker by channel and month."""
    tables = InputTables(spark, data_dir)
    return journeys.cost_per_new_booker(tables.attributed_events(), tables.spend())


def approx_rolling_bookers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trailing 28-day distinct bookers per channel from stored daily sketches."""
    sketches = estimates.build_daily_booker_sketches(
        InputTables(spark, data_dir).attributed_events()
    )
    return estimates.estimate_rolling_bookers(
        overwrite_table(sketches, new_work_folder(spark, "booker-sketches"))
    )


def reschedule_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each meeting to the root of its reschedule chain and credit the root's channel."""
    return lifecycle.reschedule_chains(InputTables(spark, data_dir).attributed_events())


def meeting_status_upsert(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert the event log in batches and return the current row for each meeting."""
    tables = InputTables(spark, data_dir)
    path = new_work_folder(spark, "meetings")
    return update_meetings(
        tables.read("invitee_events"), tables.read("channel_map"), path, batches
    )


def booking_change_history(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Incrementally build the version history of each booking's start time and channel."""
    tables = InputTables(spark, data_dir)
    events = tables.read("invitee_events")
    path = new_work_folder(spark, "booking-history")
    return update_booking_history(events, tables.read("channel_map"), path, batches)


def booker_data_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = ERASURE_CUTOFF
) -> DataFrame:
    """Erase lapsed bookers' PII in a copy of the events and return each event's remaining PII."""
    path = new_work_folder(spark, "erased-events")
    events = InputTables(spark, data_dir).read("invitee_events")
    store_attributed(events, create_empty_df(spark, CHANNEL_MAP_SCHEMA), path)
    return erase_lapsed_bookers(spark, path, cutoff).select(
        "delivery_id",
        "erased",
        col("payload.uri").alias("meeting_id"),
        "payload.email",
        array_size("payload.form_entries").alias("n_form_entries"),
        "raw_body",
    )
