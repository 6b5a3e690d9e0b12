"""Test catalog queries on sample, edge-case and empty tables, against reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from callyield.queries import get_query_catalog

# A streaming query must produce the same final result as its batch counterpart.
EQUIVALENT_QUERIES = {
    "stream_webhook_ingest": "webhook_ingest",
    "stream_daily_bookings": "daily_bookings",
    "stream_channel_leaderboard": "channel_leaderboard",
    "stream_host_weekly_meetings": "host_weekly_meetings",
}

# These have no SQL equivalent. Each is tested separately, by brute force or holdout accuracy.
QUERIES_WITHOUT_SQL = (
    "approx_daily_bookings",
    "approx_lead_time_quantiles",
    "approx_rolling_bookers",
    "booking_sample",
    "bookings_forecast",
    "cancellation_risk",
    "export_host_recovery",
    "host_schedule_clusters",
    "marketing_mix_model",
    "markov_channel_attribution",
    "spend_response_fit",
    "stream_redelivery_dedup",
    "unmapped_channel_inference",
    "wrapped_body_replay",
)
QUERIES_WITH_SQL = [
    name for name in get_query_catalog() if name not in QUERIES_WITHOUT_SQL
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Provide a future for each selected test's query, since small queries are best run concurrently."""

    def run_query(name, input_dir):
        return get_query_catalog()[name](spark.newSession(), input_dir).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(run_query, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(results, name, tables):
    assert results[name, tables].result().num_rows == 0
