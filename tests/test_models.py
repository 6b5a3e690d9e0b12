"""Test models against brute-force solutions, holdout data and synthetic data with known effects."""

from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from callyield.models import cancellation, channel_inference, marketing_mix
from callyield.models.forecast import bookings_forecast
from callyield.models.host_patterns import cluster_hosts
from callyield.models.markov import markov_attribution
from callyield.models.spend_response import spend_response_fit
from callyield.models.survival import cancellation_survival
from callyield.operators.lifecycle import is_creation
from callyield.operators.trends import (
    detect_booking_anomalies,
    count_daily_new_bookings,
)
from callyield.queries import get_query_catalog
from callyield.queries.predictions import CANCELLATION_CUTOFF, CHANNEL_CUTOFF
from callyield.queries.sql import with_shared_views
from callyield.schemas import CANCELED
from callyield.sources.tables import InputTables
from tests.support.builders import (
    make_attributed_df,
    make_event,
    make_table_df,
    parse_utc,
    make_spend_row,
    make_df,
)
from tests.support.compare import assert_rows_equal, collect_rows, run_duckdb_sql

DAILY_SCHEMA = "channel string, created_date date, bookings bigint"


def run_reference_sql(statement: str, input_dir) -> pd.DataFrame:
    return run_duckdb_sql(with_shared_views(statement), input_dir).to_pandas()


def run_catalog_query(spark, name: str, input_dir) -> pd.DataFrame:
    return get_query_catalog()[name](spark, str(input_dir)).toArrow().to_pandas()


def compute_conversion_probability(
    transitions: Counter, removed_channel: str | None
) -> float:
    outgoing_counts = Counter()
    for (source, _), n in transitions.items():
        outgoing_counts[source] += n
    probabilities = Counter()
    for _ in range(2_000):
        updated = Counter({"<kept>": 1.0})
        for (source, target), n in transitions.items():
            if source != removed_channel:
                updated[source] += n / outgoing_counts[source] * probabilities[target]
        probabilities = updated
    return probabilities["<start>"]


def test_markov_attribution_matches_value_iteration(spark, data_dir):
    meetings = run_reference_sql(
        "SELECT * FROM first_meetings WHERE booker IS NOT NULL", data_dir
    )
    transitions = Counter()
    for _, journey in meetings.sort_values(["received_at", "delivery_id"]).groupby(
        "booker"
    ):
        absorbing_state = "<lost>" if journey["canceled"].iloc[-1] else "<kept>"
        transitions.update(
            pairwise(["<start>", *journey["channel_label"], absorbing_state])
        )
    removal_effects = {
        channel: 1
        - compute_conversion_probability(transitions, channel)
        / compute_conversion_probability(transitions, None)
        for channel in set(meetings["channel_label"])
    }
    expected = [
        (name, effect, effect / sum(removal_effects.values()))
        for name, effect in removal_effects.items()
    ]
    assert_rows_equal(
        get_query_catalog()["markov_channel_attribution"](spark, data_dir), expected
    )


def test_markov_attribution_is_null_without_conversions(spark):
    events = [make_event(email="a@x.example"), make_event(kind=CANCELED)]
    assert_rows_equal(
        markov_attribution(make_attributed_df(spark, events)),
        [("social_ads", None, None)],
    )


def test_spend_response_matches_least_squares(spark, data_dir):
    daily = run_reference_sql(
        """SELECT s.channel, 1 AS one, spend::DOUBLE AS x, (isodow(spend_date) > 5)::INT AS weekend,
                  coalesce(bookings, 0) AS y
           FROM paid_days s
           LEFT JOIN daily_new n ON n.channel = s.channel AND created_date = spend_date""",
        data_dir,
    )
    expected = []
    for channel in set(run_reference_sql("FROM channel_map", data_dir)["channel"]):
        channel_df = daily[daily["channel"] == channel]
        fit = [None] * 4
        if len(channel_df):
            coefficients, (rss,), _, _ = np.linalg.lstsq(
                channel_df[["one", "x", "weekend"]], channel_df["y"]
            )
            fit = [*coefficients, np.sqrt(rss / len(channel_df))]
        expected.append((channel, len(channel_df), *fit))
    assert_rows_equal(
        get_query_catalog()["spend_response_fit"](spark, data_dir), expected
    )


def test_spend_response_is_null_when_rank_deficient(spark):
    spend_by_channel = {
        "weekdays only": {1: 5, 2: 6, 3: 8},
        "tied to the weekend": {1: 0.1, 2: 0.1, 3: 0.1, 6: 7},
    }
    spend = [
        make_spend_row(f"2024-01-0{day}", channel, amount)
        for channel, spend_by_day in spend_by_channel.items()
        for day, amount in spend_by_day.items()
    ]
    fit = spend_response_fit(
        make_df(
            spark,
            DAILY_SCHEMA,
            [(channel, date(2024, 1, 1), 3) for channel in spend_by_channel],
        ),
        make_table_df(spark, "spend_snapshots", spend),
        make_df(spark, "channel string", [(channel,) for channel in spend_by_channel]),
    )
    assert_rows_equal(
        fit,
        [
            (channel, len(spend_by_day), *[None] * 4)
            for channel, spend_by_day in spend_by_channel.items()
        ],
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_weekday_mean_baseline_on_holdout(spark, data_root, scale):
    result = run_catalog_query(spark, "bookings_forecast", data_root / scale)
    counts = run_reference_sql("FROM daily_new", data_root / scale)
    baseline_error = 0.0
    for channel, holdout in result.sort_values("created_date").groupby("channel"):
        observed = counts[counts["channel"] == channel].set_index("created_date")[
            "bookings"
        ]
        calendar = pd.date_range(observed.index.min(), holdout["created_date"].max())
        series = pd.Series(
            observed.reindex(calendar.date, fill_value=0).to_numpy(), calendar.weekday
        )
        training = series.iloc[:-28]
        test = series.iloc[-28:]
        assert list(holdout["actual"]) == list(test)
        baseline_error += (
            (test - training.groupby(level=0).mean()[test.index]).abs().sum()
        )
    assert (result["forecast"] - result["actual"]).abs().sum() < baseline_error


def test_forecast_has_no_holdout_leakage(spark, sample_dir):
    tables = InputTables(spark, sample_dir)
    daily = count_daily_new_bookings(tables.attributed_events())
    full_forecast = bookings_forecast(daily, tables.spend())
    (first_test_day,) = full_forecast.agg(F.min("created_date")).first()
    train_only_forecast = bookings_forecast(
        daily.where(col("created_date") < first_test_day), tables.spend()
    )
    assert_rows_equal(train_only_forecast.drop("actual"), full_forecast.drop("actual"))


def test_forecast_supports_single_training_day(spark):
    daily = make_df(
        spark,
        DAILY_SCHEMA,
        [("old", date(2024, 1, 3), 4), ("new", date(2024, 1, 4), 9)],
    )
    snapshot = make_table_df(
        spark, "spend_snapshots", [make_spend_row("2024-01-03", "old", 0, "2024-01-31")]
    )
    forecasts = bookings_forecast(daily, snapshot).select("channel", "forecast")
    assert_rows_equal(forecasts, [("old", 4.0)] * 28)


def test_sentinel_dates_only_extend_series_range(spark):
    daily_counts = {
        date.min: 1,
        date(2024, 1, 3): 20,
        date(2024, 1, 10): 20,
        date.max: 1,
    }
    daily = make_df(
        spark, DAILY_SCHEMA, [("ads", day, n) for day, n in daily_counts.items()]
    )
    snapshot = make_table_df(
        spark, "spend_snapshots", [make_spend_row("2024-01-03", "ads", 5, "2024-01-31")]
    )
    assert bookings_forecast(daily, snapshot).where("forecast >= 0").count() == 28
    expected = [(3, "spike"), (10, "spike"), (17, "drop"), (24, "drop"), (31, "drop")]
    anomalies = detect_booking_anomalies(daily).select("created_date", "direction")
    assert_rows_equal(
        anomalies, [(date(2024, 1, day), direction) for day, direction in expected]
    )


THREE_YEAR_DATES = [date(2021, 2, 1) + timedelta(days) for days in range(3 * 365)]


def test_forecast_uses_full_history_and_is_robust_to_sentinel_date(spark):
    def compute_mean_forecast(counts: dict) -> float:
        daily = make_df(
            spark, DAILY_SCHEMA, [("ads", day, n) for day, n in counts.items()]
        )
        snapshot = make_table_df(
            spark, "spend_snapshots", [make_spend_row("2024-01-03", "ads", 5)]
        )
        return bookings_forecast(daily, snapshot).agg(avg("forecast")).first()[0]

    constant_counts = dict.fromkeys(THREE_YEAR_DATES, 10)
    assert (
        compute_mean_forecast(
            constant_counts | dict.fromkeys(THREE_YEAR_DATES[:365], 40)
        )
        > 15
    )
    assert compute_mean_forecast(constant_counts | {date.min: 1}) == pytest.approx(
        10, rel=0.01
    )


def test_mix_model_uses_full_history_and_is_robust_to_sentinel_date(spark):
    spend_by_day = dict.fromkeys(THREE_YEAR_DATES, 10) | dict.fromkeys(
        THREE_YEAR_DATES[:365], 40
    )
    spend = [
        make_spend_row(str(day), "ads", amount)
        for day, amount in (spend_by_day | {date.min: 20}).items()
    ]
    events = make_attributed_df(spark, [make_event()])
    curves = marketing_mix.fit_response_curves(
        events, make_table_df(spark, "spend_snapshots", spend), 1
    )
    assert_rows_equal(curves.select("daily_spend"), [(20.0,)])


def test_cancellation_risk_meets_auc_threshold_without_label_leakage(
    spark, sample_dir, output
):
    events = InputTables(spark, sample_dir).attributed_events()
    censored_events = events.where(
        is_creation() | (col("received_at") < CANCELLATION_CUTOFF)
    )
    cancellation.train_cancellation_model(censored_events, CANCELLATION_CUTOFF, output)
    censored_scores = cancellation.score_cancellation_risk(
        censored_events, CANCELLATION_CUTOFF, output
    )

    scores = run_catalog_query(spark, "cancellation_risk", sample_dir).set_index(
        "meeting_id"
    )
    censored_risks = dict(collect_rows(censored_scores, "meeting_id", "risk"))
    assert censored_risks == pytest.approx(dict(scores["risk"]), abs=1e-12)
    holdout = run_reference_sql(
        "FROM first_meetings WHERE received_at >= '2025-02-01'", sample_dir
    )
    assert dict(scores["canceled"]) == dict(
        zip(holdout["meeting_id"], holdout["canceled"])
    )
    ranks = scores["risk"].rank()
    canceled = scores["canceled"]
    auc = (ranks[canceled].mean() - (canceled.sum() + 1) / 2) / (~canceled).sum()
    assert auc >= 0.65


def test_edge_case_meetings_get_valid_risk_scores(spark, odd_dir):
    risks = run_catalog_query(spark, "cancellation_risk", odd_dir)["risk"]
    assert len(risks) and risks.between(0, 1).all()


def test_survival_censors_meetings_at_start_time(spark):
    events = [
        make_event("soon", start="2024-01-01T12:00:00Z"),
        make_event(
            "kept", start="2024-01-09T12:00:00Z", received="2024-01-05T12:00:00"
        ),
        make_event("gone", start="2024-01-09T12:00:00Z"),
        make_event("gone", kind=CANCELED, created="2024-01-03T11:00:00Z"),
    ]
    curve = cancellation_survival(make_attributed_df(spark, events)).drop("channel")
    assert_rows_equal(curve, [(0, 3, 0, 1.0, 0), (2, 2, 1, 0.5, 0), (4, 1, 0, 0.5, 0)])


def test_survival_uses_arrival_time_for_unparseable_cancellation_and_counts_exclusions(
    spark,
):
    events = [
        *(make_event(meeting) for meeting in ("kept", "gone", "backwards")),
        make_event(
            "gone", kind=CANCELED, created="TBD", received="2024-01-02T11:00:00"
        ),
        make_event("backwards", kind=CANCELED, created="2023-12-31T00:00:00Z"),
        make_event("never created", kind=CANCELED, received="2024-01-09T00:00:00"),
    ]
    curve = cancellation_survival(make_attributed_df(spark, events)).drop("channel")
    assert_rows_equal(curve, [(0, 2, 0, 1.0, 2), (1, 2, 1, 0.5, 2)])


def test_channel_inference_matches_or_beats_utm_source_baseline(spark, data_root):
    meetings = run_reference_sql("FROM first_meetings", data_root / "sf0.1").fillna(
        {"utm_source": "<none>"}
    )
    is_before_cutoff = meetings["received_at"] < CHANNEL_CUTOFF.replace(tzinfo=None)
    training = meetings[is_before_cutoff & meetings["channel"].notna()]
    result = run_catalog_query(
        spark, "unmapped_channel_inference", data_root / "sf0.1"
    ).merge(meetings)
    assert sorted(result["meeting_id"]) == sorted(
        meetings["meeting_id"].drop(training.index)
    )
    assert result["confidence"].between(0, 1).all()
    utm_groups = result.groupby(["utm_source", "utm_campaign"], dropna=False)
    assert (utm_groups[["predicted_channel", "confidence"]].nunique() == 1).all(
        axis=None
    )

    test = result.dropna(subset="mapped_channel")
    mode_by_source = training.groupby("utm_source")["channel"].agg(
        lambda channels: channels.mode()[0]
    )
    baseline_accuracy = (
        test["utm_source"].map(mode_by_source) == test["channel"]
    ).mean()
    assert (test["predicted_channel"] == test["channel"]).mean() >= baseline_accuracy


def test_channel_inference_handles_missing_and_unseen_utm_tags(spark):
    def make_tagged_event(meeting_id, event_type, utm_source):
        return make_event(
            meeting_id, event_type=event_type, tracking={"utm_source": utm_source}
        )

    events = [make_tagged_event(f"s{n}", "type/social", "feed") for n in range(40)]
    events += [make_tagged_event(f"v{n}", "type/video", None) for n in range(30)]
    events += [
        make_tagged_event("missing", "other", None),
        make_tagged_event("unseen", "other", "new"),
    ]
    trained_result, untrained_result = (
        channel_inference.infer_channels(
            make_attributed_df(spark, events), parse_utc(cutoff)
        )
        for cutoff in ("2024-06-01", "2023-06-01")
    )
    predictions = trained_result.select("meeting_id", "predicted_channel")
    assert_rows_equal(predictions, [("missing", "video_ads"), ("unseen", "social_ads")])
    assert collect_rows(untrained_result, "predicted_channel", "confidence") == [
        (None, None)
    ] * len(events)


def compute_cluster_distances(spark, input_dir):
    """Return the clustering result and each host's distances to the centroids and the global mean."""
    calls = run_reference_sql(
        """SELECT DISTINCT unnest(accounts) AS user_uri, hour(start_ts) AS hour, booking_id
           FROM logged WHERE booking_id IS NOT NULL AND start_ts IS NOT NULL""",
        input_dir,
    )
    profiles = pd.crosstab(calls["user_uri"], calls["hour"], normalize="index")
    result = (
        run_catalog_query(spark, "host_schedule_clusters", input_dir)
        .set_index("user_uri")
        .sort_index()
    )
    assert dict(result["bookings"]) == dict(calls["user_uri"].value_counts())
    centroids = profiles.groupby(result["cluster_id"]).mean().to_numpy()
    centroid_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids, axis=2
    )
    return (
        result,
        centroid_distances,
        np.linalg.norm(profiles - profiles.mean(), axis=1),
    )


def test_hosts_are_assigned_to_nearest_centroid(spark, data_dir):
    result, centroid_distances, _ = compute_cluster_distances(spark, data_dir)
    assert set(result["cluster_id"]) == {0, 1, 2, 3}
    assert np.allclose(
        result["distance"], centroid_distances[range(len(result)), result["cluster_id"]]
    )
    assert np.allclose(result["distance"], centroid_distances.min(axis=1))


def test_four_clusters_explain_most_host_variance(spark, sample_dir):
    result, _, global_mean_distances = compute_cluster_distances(spark, sample_dir)
    assert (result["distance"] ** 2).sum() <= 0.4 * (global_mean_distances**2).sum()


@pytest.mark.parametrize("hours", [[9], [9, 9, 10], [9] * 60 + [10, 11, 12]])
def test_cluster_count_matches_distinct_profile_count(spark, hours):
    events = [
        make_event(start=f"2024-01-03T{hour:02d}:00:00Z", hosts=[f"host {n}"])
        for n, hour in enumerate(hours)
    ]
    result = collect_rows(
        cluster_hosts(make_attributed_df(spark, events)), "cluster_id", "distance"
    )
    assert len({cluster for cluster, _ in result}) == len(set(hours))
    assert max(distance for _, distance in result) < 1e-9


@pytest.fixture(scope="module")
def planted_curves(spark):
    """Fit response curves to 20 synthetic weeks: `works` adds up to 60 bookings a day, `idle` adds none."""
    rng = np.random.default_rng(5)
    events, spend, adstock = [], [], 100.0
    for day in (date(2024, 1, 1) + timedelta(n) for n in range(140)):
        effective_spend, ineffective_spend = rng.integers(0, 200, size=2)
        adstock = 0.4 * adstock + 0.6 * effective_spend
        bookings = (
            5 + 10 * (day.weekday() < 5) + 60 * adstock / (adstock + 100) + rng.normal()
        )
        created = f"{day}T10:00:00Z"
        events += [
            make_event(booking=f"{day}/{n}", created=created)
            for n in range(round(bookings))
        ]
        for label, amount in (
            (rng.choice(["works", "Works "]), effective_spend),
            ("idle", ineffective_spend),
        ):
            spend.append(make_spend_row(str(day), label, amount, "2024-06-01"))
    inputs = make_attributed_df(spark, events), make_table_df(
        spark, "spend_snapshots", spend
    )
    return marketing_mix.fit_response_curves(*inputs, replicates=8).checkpoint()


def test_mix_model_recovers_known_effect(planted_curves):
    plan = {
        row.channel: row
        for row in marketing_mix.recommend_budget(planted_curves).collect()
    }
    effective_channel = plan.pop("works")
    ineffective_channel = plan.pop("idle")
    assert not plan
    assert effective_channel.carry_over == pytest.approx(0.4, abs=0.05)
    assert effective_channel.daily_bookings == pytest.approx(30, rel=0.15)
    assert ineffective_channel.daily_bookings < 2 and effective_channel.r_squared > 0.9
    assert effective_channel.recommended_spend > 1.3 * effective_channel.daily_spend


@pytest.mark.parametrize("change", [-0.5, 0.0, 0.2])
def test_recommended_spend_sums_to_budget(planted_curves, change):
    plan = marketing_mix.recommend_budget(planted_curves, change).toArrow().to_pandas()
    budget = (1 + change) * plan["daily_spend"].sum()
    assert plan["recommended_spend"].sum() == pytest.approx(budget)
    assert (plan["recommended_spend"] / plan["daily_spend"]).between(0.499, 1.501).all()


def test_recommendation_matches_or_beats_current_allocation(spark, data_dir):
    plan = run_catalog_query(spark, "marketing_mix_model", data_dir)
    assert len(plan) and np.isfinite(plan.drop(columns="channel")).all(axis=None)
    assert plan["recommended_bookings"].sum() >= plan["daily_bookings"].sum() - 1e-9
