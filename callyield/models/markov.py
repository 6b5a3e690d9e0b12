"""Channel attribution by removal effect in a first-order Markov chain of booker journeys."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from callyield.operators.journeys import get_touchpoints
from callyield.operators.lifecycle import ARRIVAL_ORDER_COLUMNS, is_cancellation
from callyield.operators.ordered import with_next_row

_RESULT_SCHEMA = pa.schema(
    {
        "channel": pa.string(),
        "removal_effect": pa.float64(),
        "credit_share": pa.float64(),
    }
)


def count_channel_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between consecutive touchpoints as (channel, next_channel, n, kept).

    `next_channel` is null at the end of a journey. `kept` counts conversions, defined as journeys
    that end without a cancellation.
    """
    touchpoints = get_touchpoints(events, canceled=is_cancellation()).drop("meeting_id")
    has_next = col("next.booker").eqNullSafe(col("booker"))
    return (
        with_next_row(
            touchpoints, ["booker", *ARRIVAL_ORDER_COLUMNS], ["booker", "channel"]
        )
        .groupBy("channel", when(has_next, col("next.channel")).alias("next_channel"))
        .agg(
            count("*").alias("n"), count_if(~has_next & ~col("canceled")).alias("kept")
        )
    )


def markov_attribution(events: DataFrame) -> DataFrame:
    """Compute each channel's removal effect and its share of the total removal effect.

    The removal effect is the fraction of conversions lost without the channel. The chain has one
    state per channel, so its size is bounded by the channel map.
    """
    transitions = count_channel_transitions(events).collect()
    channels = sorted({row.channel for row in transitions})
    channel_index = {channel: i for i, channel in enumerate(channels)}
    transition_counts = np.zeros((len(channels), len(channels)))
    visits = np.zeros(len(channels))
    conversions = np.zeros(len(channels))
    for row in transitions:
        visits[channel_index[row.channel]] += row.n
        conversions[channel_index[row.channel]] += row.kept
        if row.next_channel is not None:
            transition_counts[
                channel_index[row.channel], channel_index[row.next_channel]
            ] = row.n

    effects = shares = [None] * len(channels)
    if conversions.any():
        start_counts = visits - transition_counts.sum(axis=0)
        expected_visits = np.linalg.inv(
            np.eye(len(channels)) - transition_counts / visits[:, None]
        )
        conversion_probs = expected_visits @ (conversions / visits)
        expected_reach = start_counts @ expected_visits / expected_visits.diagonal()
        # Removing a channel loses exactly the journeys that reach it and would then convert.
        removal_effects = (
            expected_reach * conversion_probs / (start_counts @ conversion_probs)
        )
        effects = removal_effects.tolist()
        shares = (removal_effects / removal_effects.sum()).tolist()
    result = pa.table([channels, effects, shares], schema=_RESULT_SCHEMA)
    return events.sparkSession.createDataFrame(result)
