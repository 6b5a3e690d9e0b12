"""Marketing mix modeling and budget allocation.

    daily new bookings = weekday baseline + sum over channels of ceiling * a / (a + h)

Here `a` is the adstock, a moving average of channel spend that models carryover into later days,
and `h` is the half-saturation spend (Jin, Wang, Sun, Chan and Koehler, 2017). The target is total
bookings, so a channel does not need its own event type.

Spark aggregates the event log to one row per day. Bootstrap replicates are then fitted in parallel,
each with randomly reweighted weeks. The spread across replicates measures uncertainty, and their
mean response curves determine the budget allocation.
"""

from itertools import pairwise, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    trim,
    unix_date,
)

from callyield.functions.text import ascii_lower
from callyield.functions.times import MAX_GAP_DAYS
from callyield.operators.lifecycle import get_new_bookings
from callyield.operators.spend import aggregate_valid_daily_spend
from callyield.session import materialize, distribute_package

# Candidate curve parameters: (daily carryover, half saturation as a multiple of mean spend).
CURVE_PARAM_GRID = tuple(product((0.0, 0.2, 0.4, 0.6, 0.8), (0.5, 1.0, 2.0, 4.0)))
BACKFIT_ITERATIONS = 25

# A channel that reports on at least this fraction of days is considered always on, so its gaps are
# treated as missing data rather than zero spend.
ALWAYS_ON_THRESHOLD = 0.75

# The maximum relative spend change for which the curves are trusted, and the steps in that range.
MAX_SPEND_SHIFT = 0.5
ALLOCATION_STEPS = 100

_CURVE_SCHEMA = (
    "replicate int, channel string, daily_spend double, carry_over double, "
    "half_saturation double, ceiling double, r_squared double"
)


def _compute_saturated_responses(spend: pd.Series) -> np.ndarray:
    """Return responses in [0, 1], with one row per day and one column per `CURVE_PARAM_GRID` entry."""
    relative_spend = pd.Series([1.0, *(spend / spend.mean())])
    columns = []
    for carry_over, half_saturation in CURVE_PARAM_GRID:
        adstock = (
            relative_spend.ewm(alpha=1 - carry_over, adjust=False).mean().to_numpy()[1:]
        )
        columns.append(adstock / (adstock + half_saturation))
    return np.column_stack(columns)


def _build_daily_table(
    pdf: pd.DataFrame, max_gap_days: int
) -> tuple[pd.Series, pd.DataFrame]:
    """Return bookings and spend, pivoted by paid channel, for each day the spend feed covers."""
    reported_days = np.unique(pdf.dropna(subset="channel")["day"])
    day_ranges = (
        np.arange(a, b) for a, b in pairwise(reported_days) if b - a <= max_gap_days
    )
    calendar = np.unique(np.concatenate([reported_days, *day_ranges]))
    bookings = pdf.groupby("day")["bookings"].sum().reindex(calendar, fill_value=0)
    spend = pdf.dropna(subset="channel").pivot(
        index="day", columns="channel", values="spend"
    )
    spend = spend.reindex(calendar)
    spend = spend.fillna(
        spend.mean().where(spend.notna().mean() >= ALWAYS_ON_THRESHOLD, 0.0)
    )
    return bookings, spend.loc[:, spend.mean() > 0]


def _backfit(
    target: np.ndarray, candidates: dict, prior_scales: dict
) -> tuple[dict, float]:
    """Return each channel's (curve index, ceiling) and the R-squared of the fit to `target`.

    Each channel is refitted in turn to the residual of the others. Ceilings are non-negative and
    have half-normal priors with the scales in `prior_scales`.
    """
    best_params = dict.fromkeys(candidates, (0, 0.0))
    if np.allclose(target, 0):
        return best_params, 0.0
    residual = target
    for _, (channel, responses) in product(
        range(BACKFIT_ITERATIONS), candidates.items()
    ):
        precision = (responses**2).sum(axis=0) + np.mean(
            residual**2
        ) / prior_scales[channel] ** 2
        curve_idx, ceiling = best_params[channel]
        residual = residual + ceiling * responses[:, curve_idx]
        ceilings = np.maximum(residual @ responses, 0) / precision
        curve_idx = int(np.argmax(ceilings**2 * precision))
        best_params[channel] = curve_idx, ceilings[curve_idx]
        residual = residual - ceilings[curve_idx] * responses[:, curve_idx]
    return best_params, 1 - (residual @ residual) / (target @ target)


def _fit_replicate(key: tuple, pdf: pd.DataFrame, max_gap_days: int) -> pd.DataFrame:
    """Fit response curves for the bootstrap replicate identified by `key`."""
    bookings, spend = _build_daily_table(pdf, max_gap_days)
    week = np.arange(len(bookings)) // 7
    sqrt_weights = np.sqrt(
        np.random.default_rng(key[0]).exponential(size=week[-1] + 1)
    )[week, None]
    weekday_basis, _ = np.linalg.qr(
        pd.get_dummies(bookings.index % 7).to_numpy() * sqrt_weights
    )

    def remove_weekday_effect(columns: np.ndarray) -> np.ndarray:
        weighted = columns * sqrt_weights
        return weighted - weekday_basis @ (weekday_basis.T @ weighted)

    # The prior assumes a channel's share of bookings is roughly its share of spend.
    mean_spend = spend.mean()
    unit_prior_scales = (
        bookings.mean()
        / mean_spend.sum()
        * np.array([1 + half_saturation for _, half_saturation in CURVE_PARAM_GRID])
    )
    best_params, r_squared = _backfit(
        remove_weekday_effect(bookings.to_numpy()[:, None])[:, 0],
        {
            channel: remove_weekday_effect(_compute_saturated_responses(spend[channel]))
            for channel in spend
        },
        {channel: mean_spend[channel] * unit_prior_scales for channel in spend},
    )
    return pd.DataFrame(
        (
            key[0],
            channel,
            mean_spend[channel],
            CURVE_PARAM_GRID[i][0],
            CURVE_PARAM_GRID[i][1] * mean_spend[channel],
            ceiling,
            r_squared,
        )
        for channel, (i, ceiling) in best_params.items()
    )


def fit_response_curves(
    events: DataFrame,
    spend: DataFrame,
    replicates: int = 32,
    max_gap_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Fit one response curve per replicate and channel, using all days in a spend snapshot.

    Feed-wide gaps longer than `max_gap_days` are treated as unknown spend rather than zero.
    Channel labels are trimmed and matched case-insensitively, and refunds are ignored.
    `r_squared` is the fraction of variance explained by spend after removing weekday effects.
    """
    distribute_package(events.sparkSession)
    valid_spend = spend.where("spend_date <= snapshot_date AND spend >= 0")
    normalized_spend = valid_spend.withColumn("channel", ascii_lower(trim("channel")))
    daily_spend = aggregate_valid_daily_spend(normalized_spend).selectExpr(
        "spend_date AS day", "channel", "double(spend) AS spend"
    )
    start_date, end_date = (
        daily_spend.agg(agg_func("day")).scalar() for agg_func in (F.min, F.max)
    )
    daily_bookings = (
        get_new_bookings(events, col("created_date").alias("day"))
        .groupBy("day")
        .agg(count("*").alias("bookings"))
        .where(col("day").between(start_date, end_date))
    )
    return (
        daily_spend.unionByName(daily_bookings, allowMissingColumns=True)
        .withColumn("day", unix_date("day"))
        .withColumn("replicate", explode(sequence(lit(1), lit(replicates))))
        .groupBy("replicate")
        .applyInPandas(
            lambda key, pdf: _fit_replicate(key, pdf, max_gap_days), _CURVE_SCHEMA
        )
    )


def _predict_response(spend: Column) -> Column:
    return col("ceiling") * spend / (spend + col("half_saturation"))


def recommend_budget(curves: DataFrame, budget_change: float = 0.0) -> DataFrame:
    """Allocate the current daily budget, scaled by `1 + budget_change`, to maximize bookings.

    Each channel starts at the lower bound of its trusted spend range. The curves are concave, so
    greedily allocating increments by marginal return until the budget is exhausted is optimal.
    """
    if abs(budget_change) > MAX_SPEND_SHIFT:
        raise ValueError(
            f"The curves are only trusted within {MAX_SPEND_SHIFT:.0%} of today's spend"
        )
    curves = materialize(curves)
    current_spend = col("daily_spend")
    global_window = Window.partitionBy()
    min_spend = current_spend * (1 - MAX_SPEND_SHIFT)
    step_size = current_spend * 2 * MAX_SPEND_SHIFT / ALLOCATION_STEPS
    step_start = min_spend + col("step") * step_size
    yield_window = Window.orderBy(desc("yield"), "step", "channel")
    allocatable_budget = (
        F.sum(step_size).over(global_window)
        * (MAX_SPEND_SHIFT + budget_change)
        / (2 * MAX_SPEND_SHIFT)
    )
    remaining_budget = greatest(
        allocatable_budget - (F.sum(step_size).over(yield_window) - step_size), lit(0.0)
    )
    allocation = (
        curves.withColumn("step", explode(sequence(lit(0), lit(ALLOCATION_STEPS - 1))))
        .groupBy("channel", "daily_spend", "step")
        .agg(
            avg(
                (
                    _predict_response(step_start + step_size)
                    - _predict_response(step_start)
                )
                / step_size
            ).alias("yield")
        )
        .withColumn("bought", least(step_size, remaining_budget))
        .groupBy("channel")
        .agg((F.max(min_spend) + F.sum("bought")).alias("recommended_spend"))
    )
    recommended_spend = col("recommended_spend")
    return (
        curves.join(allocation, "channel")
        .groupBy("channel", "daily_spend", "recommended_spend")
        .agg(
            avg(_predict_response(current_spend)).alias("daily_bookings"),
            percentile(_predict_response(current_spend), 0.05).alias(
                "daily_bookings_low"
            ),
            percentile(_predict_response(current_spend), 0.95).alias(
                "daily_bookings_high"
            ),
            avg(_predict_response(recommended_spend)).alias("recommended_bookings"),
            *(
                avg(name).alias(name)
                for name in ("carry_over", "half_saturation", "r_squared")
            ),
        )
        .withColumn(
            "budget_share",
            recommended_spend / F.sum(recommended_spend).over(global_window),
        )
    )
