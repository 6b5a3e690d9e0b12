"""Validate sketch estimates and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from callyield.operators import estimates
from callyield.operators.selection import get_distinct_values
from callyield.queries import get_query_catalog
from callyield.queries.sql import load_expected_sql, with_shared_views
from callyield.sources.tables import InputTables
from tests.support.compare import assert_rows_equal, collect_rows, run_duckdb_sql


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    estimated, exact = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    assert all(abs(estimated[key] - n) <= max(2, 0.05 * n) for key, n in exact.items())


def test_approx_daily_bookings(spark, data_dir):
    exact = collect_rows(run_duckdb_sql(load_expected_sql("daily_bookings"), data_dir))
    assert_close_counts(
        collect_rows(get_query_catalog()["approx_daily_bookings"](spark, data_dir)),
        exact,
    )


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates_and_order(spark):
    facts_df = spark.range(300_000).selectExpr(
        "DATE '2024-01-01' AS booking_date",
        "'ads' AS channel",
        "string(id) AS booking_id",
    )
    baseline, with_duplicates = (
        collect_rows(estimates.approx_daily_bookings(df), "approx_bookings")
        for df in (facts_df, facts_df.union(facts_df).repartition(3))
    )
    assert baseline == with_duplicates
    assert baseline[0][0] == pytest.approx(300_000, rel=0.03)


def test_approx_rolling_bookers(spark, data_dir):
    bookers_sql = with_shared_views(
        "SELECT channel_label, received_at::DATE, booker FROM creations WHERE booker IS NOT NULL"
    )
    daily_bookers = {}
    for channel, day, booker in collect_rows(run_duckdb_sql(bookers_sql, data_dir)):
        daily_bookers.setdefault((channel, day), set()).add(booker)
    exact = []
    for channel, day in daily_bookers:
        window = (
            daily_bookers.get((channel, day - timedelta(offset)), set())
            for offset in range(28)
        )
        exact.append((channel, day, len(set().union(*window))))
    assert_close_counts(
        collect_rows(get_query_catalog()["approx_rolling_bookers"](spark, data_dir)),
        exact,
    )


def test_approx_lead_time_quantiles(spark, data_dir):
    timestamps_sql = with_shared_views(
        "SELECT channel_label, created_ts, start_ts FROM first_bookings"
    )
    lead_times = {}
    for channel, created_ts, start_ts in collect_rows(
        run_duckdb_sql(timestamps_sql, data_dir)
    ):
        if created_ts and start_ts:
            month = created_ts.date().replace(day=1)
            lead_times.setdefault((channel, month), []).append(
                (start_ts - created_ts) // timedelta(seconds=1)
            )

    result = collect_rows(
        get_query_catalog()["approx_lead_time_quantiles"](spark, data_dir)
    )
    assert {row[:2]: row[2] for row in result} == {
        key: len(group) for key, group in lead_times.items()
    }
    for channel, month, n, *quantiles in result:
        sorted_lead_times = sorted(lead_times[channel, month])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(sorted_lead_times, value) + 1,
                bisect_right(sorted_lead_times, value) + 1,
            )
            assert any(abs(rank - probability * n) <= 0.01 * n + 1 for rank in ranks)


def test_sampling_keeps_all_rows_per_booking_and_is_consistent_across_subsets(
    spark, sample_dir
):
    events_df = (
        InputTables(spark, sample_dir).events().select("delivery_id", "booking_id")
    )
    sample_df = estimates.booking_sample(events_df).drop("weight")
    assert_rows_equal(
        sample_df,
        events_df.join(sample_df, "booking_id", "left_semi").select(*sample_df.columns),
    )

    n_sampled, n_total = (
        get_distinct_values(df, "booking_id").count() for df in (sample_df, events_df)
    )
    assert abs(n_sampled - 0.05 * n_total) <= 4 * math.sqrt(0.0475 * n_total)

    subset_filter = "delivery_id < '4'"
    subset_sample_df = estimates.booking_sample(events_df.filter(subset_filter)).drop(
        "weight"
    )
    assert_rows_equal(subset_sample_df, sample_df.filter(subset_filter))
