"""Queries that fit a model."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from callyield.models import (
    cancellation,
    channel_inference,
    forecast,
    host_patterns,
    marketing_mix,
    spend_response,
    survival,
)
from callyield.operators.trends import count_daily_new_bookings
from callyield.session import new_work_folder
from callyield.sources.tables import InputTables

# Default cutoffs between training and scoring data.
CANCELLATION_CUTOFF = datetime(2025, 2, 1, tzinfo=UTC)
CHANNEL_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)


def spend_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's incremental bookings per unit of daily spend."""
    tables = InputTables(spark, data_dir)
    daily_bookings = count_daily_new_bookings(tables.attributed_events())
    return spend_response.spend_response_fit(
        daily_bookings, tables.spend(), tables.read("channel_map")
    )


def bookings_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each channel's new bookings for a four-week holdout from history and spend."""
    tables = InputTables(spark, data_dir)
    daily_bookings = count_daily_new_bookings(tables.attributed_events())
    return forecast.bookings_forecast(daily_bookings, tables.spend())


def marketing_mix_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each channel's spend response curve and recommend a reallocation of the same budget."""
    tables = InputTables(spark, data_dir)
    curves = marketing_mix.fit_response_curves(tables.events(), tables.spend())
    return marketing_mix.recommend_budget(curves)


def cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = CANCELLATION_CUTOFF
) -> DataFrame:
    """Train and save a model on earlier meetings, then score new meetings' cancellation risk."""
    events = InputTables(spark, data_dir).attributed_events()
    model_path = new_work_folder(spark, "cancellation-model")
    cancellation.train_cancellation_model(events, cutoff, model_path)
    return cancellation.score_cancellation_risk(events, cutoff, model_path)


def cancellation_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each channel's meetings not yet canceled, by days since booking."""
    return survival.cancellation_survival(
        InputTables(spark, data_dir).attributed_events()
    )


def unmapped_channel_inference(
    spark: SparkSession, data_dir: str, cutoff: datetime = CHANNEL_CUTOFF
) -> DataFrame:
    """Infer the channel of unmapped or new meetings from their UTM tags."""
    return channel_inference.infer_channels(
        InputTables(spark, data_dir).attributed_events(), cutoff
    )


def host_schedule_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster host accounts into four schedule patterns by call start hour."""
    return host_patterns.cluster_hosts(InputTables(spark, data_dir).events())
