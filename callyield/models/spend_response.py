"""Estimate incremental bookings per unit of daily spend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, sqrt, when

from callyield.functions.numbers import ratio
from callyield.functions.times import day_number
from callyield.operators.selection import get_distinct_values
from callyield.operators.spend import aggregate_valid_daily_spend
from callyield.operators.trends import has_multiple_values

_SATURDAY = 6


def spend_response_fit(
    daily: DataFrame, spend: DataFrame, channel_map: DataFrame
) -> DataFrame:
    """Fit an OLS regression of bookings on spend and a weekend indicator for each mapped channel.

    Only days with a spend amount are used. Weekdays and weekends have separate intercepts, so the
    slope is computed from data centered within each group, and all channels are fitted in one query
    plan. The fit is null unless both groups are present and spend varies within at least one.
    """
    x = col("spend").cast("double")
    y = col("bookings")
    is_weekend = col("weekend")
    channel_window = Window.partitionBy("channel")
    group_window = Window.partitionBy("channel", "weekend")
    dx = col("dx")
    dy = col("dy")
    slope = col("slope")
    observations = (
        aggregate_valid_daily_spend(spend)
        .withColumnRenamed("spend_date", "created_date")
        .join(daily, ["channel", "created_date"], "left")
        .fillna(0, ["bookings"])
        .withColumn("weekend", day_number("created_date") >= _SATURDAY)
        .withColumns(
            {
                "dx": x - avg(x).over(group_window),
                "dy": y - avg(y).over(group_window),
                "spend_varies": F.min("spend").over(group_window)
                < F.max("spend").over(group_window),
            }
        )
        .withColumn(
            "slope",
            ratio(
                F.sum(dx * dy).over(channel_window), F.sum(dx * dx).over(channel_window)
            ),
        )
    )
    weekday_intercept = avg(when(~is_weekend, y - slope * x))
    weekend_intercept = avg(when(is_weekend, y - slope * x))
    fit_columns = {
        "intercept": weekday_intercept,
        "per_spend": F.max(slope),
        "weekend_effect": weekend_intercept - weekday_intercept,
        "rmse": sqrt(avg((dy - slope * dx) ** 2)),
    }
    is_identifiable = has_multiple_values("weekend") & bool_or("spend_varies")
    fits = observations.groupBy("channel").agg(
        count("*").alias("n_days"),
        *(
            when(is_identifiable, value).alias(name)
            for name, value in fit_columns.items()
        ),
    )
    channels = get_distinct_values(channel_map, "channel")
    return channels.join(fits, "channel", "left").fillna(0, ["n_days"])
