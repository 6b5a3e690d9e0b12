"""Forecast each channel's new bookings from its history and planned spend.

    bookings = weekday factor * (level + slope * adstock)

Weekday factors are pooled across channels, which stabilizes them for low-volume channels. Adstock
(the `pressure` column) is exponentially decayed recent spend, relative to the channel's mean. The
model is fitted entirely with aggregations and window functions over one row per channel and day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    avg,
    bool_or,
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    regr_avgx,
    regr_r2,
    regr_slope,
    sequence,
    stddev_pop,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from callyield.functions.times import MAX_GAP_DAYS
from callyield.operators.spend import aggregate_valid_daily_spend

# The fraction of spend's effect that carries over to the next day, and the lookback in days.
ADSTOCK_DECAY = 0.5
ADSTOCK_DAYS = 7

# Daily training counts are capped at this many standard deviations above the channel mean.
SPIKE_LIMIT = 3.0


def _fill_missing_dates(
    daily: DataFrame, end_date: Column, horizon: int, max_gap_days: int
) -> DataFrame:
    """Zero-fill dates from each channel's first booking to `end_date`, skipping long gaps.

    Returns (channel, created_date, actual).
    """
    created_date = col("created_date")
    gap_end = col("until")
    next_date = lead(created_date).over(
        Window.partitionBy("channel").orderBy(created_date)
    )
    # A long gap that reaches the forecast period still counts, as it suggests the channel stopped.
    gap_days = (
        when(
            datediff(gap_end, created_date) <= max_gap_days,
            datediff(gap_end, created_date),
        )
        .when(
            datediff(end_date, gap_end) <= horizon,
            max_gap_days + horizon - datediff(end_date, gap_end),
        )
        .otherwise(0)
    )
    num_fill_days = least(gap_days, datediff(gap_end, created_date))
    fill_dates = F.slice(
        sequence(date_sub(gap_end, num_fill_days), gap_end), 2, num_fill_days
    )
    return (
        daily.filter(created_date <= end_date)
        .withColumn("until", least(date_sub(next_date, 1), end_date))
        .withColumn("days", array_prepend(fill_dates, created_date))
        .withColumn("day", explode("days"))
        .select(
            "channel",
            col("day").alias("created_date"),
            when(col("day") == created_date, col("bookings"))
            .otherwise(0)
            .alias("actual"),
        )
    )


def _build_channel_calendar(
    daily: DataFrame, snapshot: DataFrame, horizon: int, max_gap_days: int
) -> DataFrame:
    """Build daily rows with `actual`, `is_training` and `spend` for channels with training data."""
    join_keys = ["channel", "created_date"]
    end_date = snapshot.agg(F.max("snapshot_date")).scalar()
    # Exclude refunds, which do not reflect how much advertising ran that day.
    daily_spend = aggregate_valid_daily_spend(
        snapshot.filter(col("spend") >= 0)
    ).select(
        "channel", col("spend_date").alias("created_date"), col("spend").cast("double")
    )
    return (
        _fill_missing_dates(daily, end_date, horizon, max_gap_days)
        .withColumn("is_training", col("created_date") <= date_sub(end_date, horizon))
        .withColumn(
            "has_history", bool_or("is_training").over(Window.partitionBy("channel"))
        )
        .filter("has_history")
        .join(daily_spend, join_keys, "left")
    )


def _with_relative_spend(calendar: DataFrame) -> DataFrame:
    """Add adstock as `pressure`: 0 at mean spend, 1 at twice that. Null spend counts as the mean."""
    channel_window = Window.partitionBy("channel")
    excess = zeroifnull(try_divide("spend", avg("spend").over(channel_window)) - 1)
    adstock = sum(
        ADSTOCK_DECAY**lag
        * F.lag("excess", lag, 0.0).over(channel_window.orderBy("created_date"))
        for lag in range(ADSTOCK_DAYS)
    )
    return calendar.withColumn("excess", excess).withColumn(
        "pressure", (1 - ADSTOCK_DECAY) * adstock
    )


def _with_weekday_factor(calendar: DataFrame) -> DataFrame:
    """Add the weekday `factor` and, for training days only, the seasonally `adjusted` count."""
    channel_window = Window.partitionBy("channel")
    weekday_window = Window.partitionBy(weekday("created_date"))
    count = when(col("is_training"), col("actual"))
    capped = col("capped")
    cap = avg(count).over(channel_window) + SPIKE_LIMIT * stddev_pop(count).over(
        channel_window
    )
    # Add-one smoothing gives a weekday without history a factor of 1.
    observed, expected = (
        F.sum(zeroifnull(name)).over(weekday_window) + 1 for name in ("capped", "mean")
    )
    return (
        calendar.withColumn("capped", when(count > cap, cap).otherwise(count))
        .withColumn("mean", when(col("is_training"), avg(capped).over(channel_window)))
        .withColumn("factor", observed / expected)
        .withColumn("adjusted", capped / col("factor"))
    )


def _predict_level() -> Column:
    """Predict each day's level from a per-channel regression of `adjusted` on `pressure`."""
    channel_window = Window.partitionBy("channel")
    y = col("adjusted")
    x = col("pressure")
    mean_level = avg(y).over(channel_window)
    r_squared = regr_r2(y, x).over(channel_window)
    dof = greatest(F.count(y).over(channel_window) - 2, lit(0))
    # Scale the slope by t^2 / (1 + t^2), where t is its t-statistic, to shrink noisy estimates.
    shrinkage = try_divide(r_squared * dof, r_squared * dof + 1 - r_squared)
    # Clamp the slope so extra spend never reduces bookings and raises them at most proportionally.
    slope = least(
        greatest(shrinkage * regr_slope(y, x).over(channel_window), lit(0.0)),
        mean_level,
    )
    return mean_level + slope * (x - regr_avgx(y, x).over(channel_window))


def bookings_forecast(
    daily: DataFrame,
    snapshot: DataFrame,
    horizon: int = 28,
    max_gap_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Return (channel, created_date, actual, forecast) for `horizon` days up to the snapshot date.

    `daily` is the output of `count_daily_new_bookings`. Counts in the forecast period are reported
    but held out from training. All earlier counts are used regardless of age, with missing dates
    filled with zero. Gaps longer than `max_gap_days` are treated as missing data, not zero demand.
    """
    calendar = _build_channel_calendar(daily, snapshot, horizon, max_gap_days)
    features = _with_weekday_factor(_with_relative_spend(calendar))
    return (
        features.withColumn(
            "forecast", greatest(col("factor") * _predict_level(), lit(0.0))
        )
        .filter(~col("is_training"))
        .select("channel", "created_date", "actual", "forecast")
    )
