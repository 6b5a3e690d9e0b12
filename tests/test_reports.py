"""Test the dashboard reports on nine events against manually calculated results."""

from datetime import date

import pytest

from callyield.operators import channels, event_types, hosts, selection, timeslots
from callyield.operators.enrich import booking_facts
from tests.support.builders import (
    CHANNEL_MAP,
    make_attributed_df,
    make_event,
    make_table_df,
    make_spend_row,
)
from tests.support.compare import assert_rows_equal, collect_rows

SOCIAL, VIDEO, CLIP = (row["type_uri"] for row in CHANNEL_MAP)

EVENTS = [
    make_event(
        "m1", "b1", SOCIAL, "2024-01-01T10:00:00Z", "2024-01-03T09:00:00Z", ["Ana"]
    ),
    make_event(
        "m2",
        "b2",
        SOCIAL,
        "2024-01-01T23:59:59Z",
        "2024-01-07T23:30:00Z",
        ["Ana", "Ben"],
    ),
    make_event(
        "m2",
        "b2",
        SOCIAL,
        "2024-01-01T23:59:59Z",
        "2024-01-07T23:30:00Z",
        ["Ana", "Ben"],
    ),
    make_event(
        "m3", "b3", VIDEO, "2024-01-02T00:00:00Z", "2024-01-08T00:00:00Z", ["Ben"]
    ),
    make_event(
        "m4", "b3", VIDEO, "2024-01-03T08:00:00Z", "2024-01-08T00:00:00Z", ["Ben"]
    ),
    make_event(
        "m5", "b4", CLIP, "2024-01-02T12:00:00Z", "2024-01-24T15:00:00Z", ["Ana"]
    ),
    make_event(
        "m6",
        "b5",
        "other",
        "2024-01-02T13:00:00Z",
        "2024-01-03T09:30:00Z",
        ["D'Arcy", "Ben"],
    ),
    make_event("m7", "b6", SOCIAL, "2024-01-02T09:00:00Z", "2024-01-03T15:00:00Z", []),
    {**make_event(created=None, kind=None), "payload": None, "raw_body": "not json"},
]
SPEND = [
    make_spend_row("2024-01-01", "social_ads", 100),
    make_spend_row("2024-01-02", "social_ads", 50),
    make_spend_row("2024-01-02", "video_ads", 80),
    make_spend_row("2024-01-05", "video_ads", 40),
    make_spend_row("2024-01-01", "clip_ads", 30),
]


def january(day: int) -> date:
    return date(2024, 1, day)


def build_booking_facts(spark, events, spend):
    return booking_facts(
        make_table_df(spark, "invitee_events", events),
        make_table_df(spark, "channel_map", CHANNEL_MAP),
        make_table_df(spark, "spend_snapshots", spend),
    )


def build_time_slots(spark, *start_times):
    return timeslots.time_slots(
        make_attributed_df(spark, [make_event(start=start) for start in start_times])
    )


@pytest.fixture(scope="module")
def facts(spark):
    return build_booking_facts(spark, EVENTS, SPEND)


def test_spend_joins_on_created_date(facts):
    spend = [
        amount for (amount,) in collect_rows(facts.orderBy("delivery_id"), "spend")
    ]
    assert spend == [100, 100, 100, 80, None, None, None, 50, None]


def test_spend_join_fans_out_on_duplicate_keys_and_is_null_safe(spark):
    events = [make_event("m1"), make_event("m2", event_type="other", created="TBD")]
    spend = [*SPEND[:1] * 2, make_spend_row(None, None, 7)]
    joined_df = build_booking_facts(spark, events, spend).select("meeting_id", "spend")
    assert_rows_equal(joined_df, [("m1", 100), ("m1", 100), ("m2", 7)])


def test_event_type_counts(facts):
    expected = [(SOCIAL, 4, 1), (VIDEO, 2, 2), ("other", 1, 3), (CLIP, 1, 4)]
    assert_rows_equal(event_types.count_event_types(facts), expected)
    tracked_counts = event_types.count_tracked_event_types(facts).drop("channel")
    assert_rows_equal(tracked_counts, [(SOCIAL, 4, 1), (VIDEO, 2, 2), (CLIP, 1, 3)])


def test_daily_and_cumulative_bookings_group_by_start_date(facts):
    daily = channels.daily_bookings(facts)
    expected = [(3, "social", 2), (7, "social", 1), (8, "video", 1), (24, "clip", 1)]
    assert_rows_equal(
        daily, [(january(day), f"{medium}_ads", n) for day, medium, n in expected]
    )
    expected_cumulative = [
        (january(3), 2, 2),
        (january(7), 1, 3),
        (january(8), 1, 4),
        (january(24), 1, 5),
    ]
    assert_rows_equal(channels.cumulative_bookings(daily), expected_cumulative)


def test_channel_and_host_filters(facts):
    video_only = [(january(8), "video_ads", 1)]
    assert_rows_equal(
        channels.daily_bookings(facts, ["video_ads", "print_ads"]), video_only
    )
    unfiltered_df = channels.daily_bookings(facts)
    assert_rows_equal(
        selection.filter_series(unfiltered_df, "source", "video_ads"), video_only
    )
    assert_rows_equal(channels.daily_bookings(facts, []), [])
    assert collect_rows(hosts.host_weekly_meetings(facts, ["D'Arcy"]), "user_name") == [
        ("D'Arcy",)
    ]
    assert_rows_equal(hosts.host_load_kpis(hosts.host_weekly_meetings(facts, [])), [])
    with pytest.raises(TypeError):
        channels.daily_bookings(facts, "video_ads")


def test_dashboard_counts_daily_spend_once_per_event(facts):
    costs = channels.cost_per_booking(facts)
    expected = [
        ("social_ads", 350, 3, 350 / 3),
        ("video_ads", 80, 1, 80),
        ("clip_ads", 0, 1, 0),
    ]
    assert_rows_equal(costs, expected)
    assert_rows_equal(channels.overall_kpis(costs), [(5, 430, 86)])
    ranking = collect_rows(channels.channel_leaderboard(costs), "channel", "place")
    assert ranking == [("social_ads", 1), ("clip_ads", 2), ("video_ads", 3)]


def test_spend_counted_once(spark, facts):
    costs = channels.cost_per_booking_spend_once(
        facts, make_table_df(spark, "spend_snapshots", SPEND)
    )
    expected = [
        ("social_ads", 150, 3, 50),
        ("video_ads", 120, 1, 120),
        ("clip_ads", 30, 1, 30),
    ]
    assert_rows_equal(costs, expected)


def test_observed_hours_heatmap_has_all_weekdays_in_order(facts):
    heatmap = timeslots.weekday_hour_heatmap(timeslots.time_slots(facts), hours=None)
    assert heatmap.columns == ["day_of_week", "day_no", "h00", "h09", "h15", "h23"]
    assert collect_rows(heatmap) == [
        ("Monday", 1, 1, 0, 0, 0),
        ("Tuesday", 2, 0, 0, 0, 0),
        ("Wednesday", 3, 0, 2, 2, 0),
        ("Thursday", 4, 0, 0, 0, 0),
        ("Friday", 5, 0, 0, 0, 0),
        ("Saturday", 6, 0, 0, 0, 0),
        ("Sunday", 7, 0, 0, 0, 1),
    ]


def test_histogram_counts_rows_and_last_bin_includes_upper_bound(facts):
    histogram = timeslots.hour_histogram(timeslots.time_slots(facts))
    assert collect_rows(histogram, "bin", "n") == [
        (n, 2 if n in (0, 9, 15, 23) else 0) for n in range(24)
    ]


def test_histogram_expands_range_for_single_hour(spark):
    histogram = collect_rows(
        timeslots.hour_histogram(build_time_slots(spark, "2024-01-03T09:59:00Z"))
    )
    assert (histogram[0][1], histogram[-1][2]) == (8.5, 9.5)
    assert [row[0] for row in histogram if row[3]] == [12]


def test_weekday_share_rounds_half_up_and_breaks_ties_by_weekday_order(spark):
    slots = build_time_slots(
        spark, "2024-01-03T09:00:00Z", *["2024-01-07T09:00:00Z"] * 15
    )
    expected = [
        ("Sunday", 15, 93.8, 1),
        ("Wednesday", 1, 6.3, 2),
        ("Monday", 0, 0.0, 3),
    ]
    assert collect_rows(timeslots.compute_weekday_share(slots))[:3] == expected


def test_host_load(facts):
    weekly = hosts.host_weekly_meetings(facts)
    expected_loads = [
        ("Ana", 1, 2),
        ("Ana", 22, 1),
        ("Ben", 1, 2),
        ("Ben", 8, 2),
        ("D'Arcy", 1, 1),
    ]
    assert_rows_equal(
        weekly.drop("week_label"),
        [(name, january(day), n) for name, day, n in expected_loads],
    )
    expected_kpis = [
        ("Ana", 2, 3, 2, 1, 1.5),
        ("Ben", 2, 4, 2, 2, 2.0),
        ("D'Arcy", 1, 1, 1, 1, 1.0),
    ]
    assert_rows_equal(hosts.host_load_kpis(weekly), expected_kpis)
    idle_weeks = selection.filter_series(
        hosts.compute_host_idle_weeks(weekly), "user_name", "Ana"
    )
    assert_rows_equal(idle_weeks, [("Ana", january(1), january(22), 2, 2, 0.75)])
    assert_rows_equal(
        hosts.host_row_counts(facts), [("Ben", 5, 1), ("Ana", 4, 2), ("D'Arcy", 1, 3)]
    )
