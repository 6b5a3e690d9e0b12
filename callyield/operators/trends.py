"""Daily new bookings per channel: anomaly detection and correlation with spend."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    covar_pop,
    date_add,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    stddev_pop,
    when,
    zeroifnull,
)

from callyield.operators.lifecycle import is_creation
from callyield.operators.selection import (
    get_distinct_values,
    drop_missing,
    drop_null_computed,
)
from callyield.operators.spend import aggregate_valid_daily_spend

# Number of preceding weeks in each day's same-weekday baseline.
BASELINE_WEEKS = 4


def count_daily_new_bookings(events: DataFrame) -> DataFrame:
    """Count distinct bookings with a creation event, as (channel, created_date, bookings)."""
    creations = drop_missing(events.filter(is_creation()), "channel", "booking_id")
    return (
        drop_null_computed(creations, "created_date")
        .groupBy("channel", "created_date")
        .agg(count_distinct("booking_id").alias("bookings"))
    )


def detect_booking_anomalies(
    daily_counts: DataFrame, factor: float = 2.0, margin: float = 5.0
) -> DataFrame:
    """Find spikes and drops in `count_daily_new_bookings` output against a same-weekday baseline.

    `expected` is the median over the baseline weeks. A day is flagged when its count or `expected`
    exceeds `factor` times the other plus `margin`. Missing days in a channel's series count as 0.

    Each count is exploded to the dates whose baseline includes it. A date with no count and no
    baseline cannot be anomalous, so no date spine is needed and extreme outlier dates add no cost.
    """
    day = col("created_date")
    weeks_ago = col("weeks_ago")
    bookings = col("bookings")
    expected = col("expected")
    channel_window = Window.partitionBy("channel")
    evaluation_bounds = {
        "first": date_add(F.min(day).over(channel_window), 7 * BASELINE_WEEKS),
        "last": F.max(day).over(channel_window),
    }
    # Weeks without bookings are absent from the list; as zeros, they would sort last.
    baseline = sort_array(collect_list(when(weeks_ago > 0, bookings)), asc=False)
    median_indices = ((BASELINE_WEEKS - 1) // 2, BASELINE_WEEKS // 2)
    direction = when(bookings > factor * expected + margin, "spike").when(
        expected > factor * bookings + margin, "drop"
    )
    with_baseline = (
        daily_counts.withColumns(evaluation_bounds)
        .withColumn("weeks_ago", explode(sequence(lit(0), lit(BASELINE_WEEKS))))
        .withColumn("created_date", date_add(day, 7 * weeks_ago))
        .filter(day.between(col("first"), col("last")))
        .groupBy("channel", "created_date")
        .agg(
            F.max(when(weeks_ago == 0, bookings).otherwise(0)).alias("bookings"),
            (
                sum(zeroifnull(get(baseline, index)) for index in median_indices) / 2
            ).alias("expected"),
        )
    )
    return drop_missing(with_baseline.withColumn("direction", direction), "direction")


def has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks for multiple distinct values. Exact, unlike a variance test."""
    return F.min(column) < F.max(column)


def spend_lag_correlation(
    daily_counts: DataFrame,
    snapshot: DataFrame,
    channel_map: DataFrame,
    max_lag: int = 7,
) -> DataFrame:
    """Correlate daily spend with bookings `lag_days` later, for each mapped channel and lag.

    Days after the snapshot date are incomplete and are excluded.
    """
    lags = explode(sequence(lit(0), lit(max_lag)))
    pairs = (
        aggregate_valid_daily_spend(snapshot, "snapshot_date")
        .withColumn("lag_days", lags)
        .withColumn("created_date", date_add("spend_date", "lag_days"))
        .filter(col("created_date") <= col("snapshot_date"))
        .join(daily_counts, ["channel", "created_date"], "left")
        .fillna(0, ["bookings"])
    )
    pearson = covar_pop("spend", "bookings") / (
        stddev_pop("spend") * stddev_pop("bookings")
    )
    correlations = pairs.groupBy("channel", "lag_days").agg(
        count("*").alias("n_days"),
        when(
            has_multiple_values("spend") & has_multiple_values("bookings"), pearson
        ).alias("correlation"),
    )
    channel_lags = get_distinct_values(channel_map, "channel").withColumn(
        "lag_days", lags
    )
    return channel_lags.join(correlations, ["channel", "lag_days"], "left").fillna(
        0, ["n_days"]
    )
