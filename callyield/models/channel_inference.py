"""Infer a meeting's channel from its UTM tags.

The estimate for a source and campaign is smoothed over three levels: overall channel frequencies,
counts for each individual tag, and counts for the exact pair. Each level is the prior for the next,
so rare and unseen tags back off to the more general estimate.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    collect_list,
    lit,
    map_entries,
    map_from_entries,
    map_values,
    sort_array,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
    zeroifnull,
)

from callyield.operators.joins import join_dimension, join_skewed
from callyield.operators.lifecycle import get_new_meetings
from callyield.operators.selection import drop_missing
from callyield.session import materialize, materialize_table

# Strength of each prior, as a pseudo-count of meetings.
PRIOR_WEIGHT = 20.0

_UTM_COLUMNS = ["utm_source", "utm_campaign"]


def _sum_map_values(map_col: Column) -> Column:
    return zeroifnull(aggregate(map_values(map_col), lit(0.0), lambda acc, x: acc + x))


def _posterior(prior_col: str, counts_col: str) -> Column:
    """Compute posterior channel probabilities from unnormalized prior weights and observed counts."""
    weights = col(prior_col)
    counts = col(counts_col)

    def smoothed_probability(channel: Column, weight: Column) -> Column:
        pseudo_count = PRIOR_WEIGHT * weight / _sum_map_values(weights)
        observed_count = zeroifnull(try_element_at(counts, channel))
        return (pseudo_count + observed_count) / (
            PRIOR_WEIGHT + _sum_map_values(counts)
        )

    return transform_values(weights, smoothed_probability)


def _predict_channel_by_tags(tag_counts: DataFrame) -> DataFrame:
    """Predict the most likely channel for each tag pair with a null `label` in `tag_counts`."""
    training = drop_missing(tag_counts, "label")

    def count_labels_by(tags: list[str], name: str) -> DataFrame:
        totals = training.groupBy(*tags, "label").agg(F.sum("count").alias("n"))
        per_channel = sort_array(collect_list(struct("label", "n")))
        return totals.groupBy(*tags).agg(map_from_entries(per_channel).alias(name))

    pairs = tag_counts.filter(col("label").isNull()).select(*_UTM_COLUMNS)
    for tags, name in (
        (_UTM_COLUMNS[:1], "source"),
        (_UTM_COLUMNS[1:], "campaign"),
        (_UTM_COLUMNS, "pair"),
    ):
        pairs = join_skewed(pairs, count_labels_by(tags, name), tags, "left")

    def naive_bayes_weight(channel: Column, overall: Column) -> Column:
        return col("source")[channel] * col("campaign")[channel] / overall

    def sort_key(entry: Column) -> Column:
        return struct((-entry["value"]).alias("doubt"), entry["key"].alias("channel"))

    return (
        pairs.withColumn("overall", count_labels_by([], "overall").scalar())
        .withColumns(
            {name: _posterior("overall", name) for name in ("source", "campaign")}
        )
        .withColumn("combined", transform_values("overall", naive_bayes_weight))
        .withColumn("likelihood", _posterior("combined", "pair"))
        .withColumn("best", array_min(transform(map_entries("likelihood"), sort_key)))
        .selectExpr(
            *_UTM_COLUMNS,
            "best.channel AS predicted_channel",
            "-best.doubt AS confidence",
        )
    )


def infer_channels(events: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Return (meeting_id, mapped_channel, predicted_channel, confidence) for non-training meetings.

    The training set consists of the mapped meetings first created before `training_cutoff`.
    """
    # Wrap each tag in an array to make the join keys null-safe.
    tags = (array(f"payload.tracking.{tag}").alias(tag) for tag in _UTM_COLUMNS)
    label = when(col("received_at") < training_cutoff, col("channel"))
    meetings = materialize_table(
        get_new_meetings(events, "channel", *tags).select(
            "meeting_id",
            col("channel").alias("mapped_channel"),
            label.alias("label"),
            *_UTM_COLUMNS,
        )
    )
    tag_counts = materialize(meetings.groupBy(*_UTM_COLUMNS, "label").count())
    predictions = materialize_table(_predict_channel_by_tags(tag_counts))
    return join_dimension(
        meetings.filter(col("label").isNull()), predictions, _UTM_COLUMNS
    ).select("meeting_id", "mapped_channel", "predicted_channel", "confidence")
