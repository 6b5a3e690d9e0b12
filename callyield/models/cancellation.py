"""Predict a meeting's cancellation probability from features available at booking time."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, log1p, when

from callyield.functions.times import MICROS_PER_HOUR, micros_between
from callyield.operators.lifecycle import is_cancellation, get_new_meetings
from callyield.schemas import UNMAPPED
from callyield.session import materialize

NUM_HASHED_FEATURES = 1_024
REG_PARAM = 0.001


def _feature_columns() -> dict[str, Column]:
    """Return the features of a creation event. All are low-cardinality and may be null."""
    lead_days = micros_between("created_timestamp", "booking_timestamp") / (
        24 * MICROS_PER_HOUR
    )
    return {
        "channel": coalesce("channel", lit(UNMAPPED)),
        "log_lead": when(lead_days >= 0, F.round(log1p(lead_days), 1)),
        "lead_unknown": ~(lead_days >= 0).eqNullSafe(True),
        "form_filled": (array_size("payload.form_entries.question") > 0).eqNullSafe(
            True
        ),
        "is_reschedule": col("payload.old_invitee").isNotNull(),
    }


def _build_meeting_features(events: DataFrame, *columns: str) -> DataFrame:
    features = (feature.alias(name) for name, feature in _feature_columns().items())
    return get_new_meetings(events, *features, *columns, canceled=is_cancellation())


def train_cancellation_model(
    events: DataFrame, cutoff: datetime, model_path: str
) -> None:
    """Fit a logistic regression to the attributed events received before `cutoff`, and save it.

    Calls that start at or after `cutoff` are excluded, since they may still be canceled. Meetings
    with identical features and label are aggregated into one weighted row, which limits the
    training set to about a thousand rows per channel regardless of the size of the event log.
    """
    feature_names = list(_feature_columns())
    meetings = _build_meeting_features(
        events.filter(col("received_at") < cutoff), "booking_timestamp"
    )
    labeled = meetings.filter(~(col("booking_timestamp") >= cutoff).eqNullSafe(True))
    weighted_rows = labeled.groupBy(
        *feature_names, col("canceled").cast("double").alias("label")
    ).count()
    # Add one featureless pseudo-observation per class so the fit is defined for any input.
    prior = events.sparkSession.range(2).selectExpr(
        "double(id) AS label", "1L AS count"
    )
    # A single sorted partition fixes the solver's summation order, making training deterministic.
    training = weighted_rows.unionByName(prior, allowMissingColumns=True).repartition(1)
    training = materialize(training.sortWithinPartitions(*training.columns))
    stages = [
        FeatureHasher(
            inputCols=feature_names,
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        LogisticRegression(weightCol="count", regParam=REG_PARAM),
    ]
    Pipeline(stages=stages).fit(training).write().overwrite().save(model_path)


def score_cancellation_risk(
    events: DataFrame, since: datetime, model_path: str
) -> DataFrame:
    """Score meetings created at or after `since` with the saved model.

    Returns (meeting_id, canceled, risk).
    """
    meetings = _build_meeting_features(events).filter(col("received_at") >= since)
    scored = PipelineModel.load(model_path).transform(meetings)
    return scored.select(
        "meeting_id", "canceled", vector_to_array("probability")[1].alias("risk")
    )
