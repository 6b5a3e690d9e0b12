"""Edge-case tests for the additional analyses, with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

from callyield.operators import costs, lead_times, quality, schedules
from callyield.operators.rollup import booking_rollup
from callyield.operators.timeslots import compute_local_time_demand
from callyield.schemas import CANCELED
from tests.support.builders import (
    make_attributed_df,
    make_event,
    make_table_df,
    make_spend_row,
)
from tests.support.compare import assert_rows_equal, collect_rows


def make_call_event(call_id: str, start: str, end: str, **fields) -> dict:
    return make_event(
        call_id,
        call_id,
        start=f"2024-01-{start}:00Z",
        end=f"2024-01-{end}:00Z",
        **fields,
    )


def test_overlaps_ignore_back_to_back_and_canceled_calls(spark):
    events = [
        make_call_event("long", "03T09:00", "03T11:00"),
        make_call_event("inside", "03T09:00", "03T10:00"),
        make_call_event("inside too", "03T10:00", "03T11:00"),
        make_call_event("overnight", "03T11:00", "04T01:00"),
        make_call_event("next day", "04T00:30", "04T02:00"),
        make_call_event("canceled", "03T09:00", "03T23:00"),
        make_call_event("canceled", "03T09:00", "03T23:00", kind=CANCELED),
        make_call_event("no length", "03T09:30", "03T09:30"),
    ]
    calls_df = schedules.get_active_host_calls(make_attributed_df(spark, events))
    overlaps = dict(
        collect_rows(
            schedules.find_double_bookings(calls_df), "booking_id", "n_overlaps"
        )
    )
    assert overlaps == {
        "long": 2,
        "inside": 1,
        "inside too": 1,
        "overnight": 1,
        "next day": 1,
    }
    expected_busy_time = [
        (date(2024, 1, 3), 4, 18 * 60.0, 16 * 60.0, 2),
        (date(2024, 1, 4), 1, 90.0, 90.0, 1),
    ]
    assert_rows_equal(
        schedules.compute_busy_time(calls_df).drop("user_uri"), expected_busy_time
    )


def test_exact_quantiles_interpolate_with_duplicate_lead_times(spark):
    starts = ("01T09", "01T12", "01T12", "01T14", "01T14", "02T06")
    events = [
        make_event(booking=f"b{n}", start=f"2024-01-{start}:00:00Z")
        for n, start in enumerate(starts)
    ]
    summary_df = lead_times.summarize_lead_times(
        lead_times.compute_lead_times(make_attributed_df(spark, events))
    )
    assert_rows_equal(summary_df, [("social_ads", 6, 31 / 6, 3.0, 12.0, 5)])


def test_rollup_subtotal_counts_distinct_bookings_across_groups(spark):
    events = [
        make_event("m1"),
        make_event("m2", event_type="other", start="2024-02-01T09:00:00Z", hosts=[]),
    ]
    rollup_df = booking_rollup(make_attributed_df(spark, events)).filter(
        "start_month = 'all'"
    )
    expected = [
        ("social_ads", 1, 1, 1, 1),
        ("unmapped", 1, 1, 1, 0),
        ("all", 2, 1, 2, 1),
    ]
    assert_rows_equal(rollup_df.drop("grain", "start_month"), expected)


def test_cost_report_history_uses_new_york_midnight_cutoff(spark):
    events = [
        make_event(booking="in time", received="2024-01-02T04:59:59"),
        make_event(booking="too late", received="2024-01-02T05:00:00"),
    ]
    snapshots = [
        make_spend_row("2023-12-31", "social_ads", 1, "2023-12-31"),
        make_spend_row("2024-01-01", "social_ads", 10, "2024-01-01"),
        make_spend_row("2024-01-01", "social_ads", 30, "2024-01-02"),
    ]
    history_df = costs.cost_report_history(
        make_attributed_df(spark, events),
        make_table_df(spark, "spend_snapshots", snapshots),
    )
    expected = [(date(2024, 1, 1), 1, 10, 10.0), (date(2024, 1, 2), 2, 60, 30.0)]
    assert_rows_equal(history_df.drop("channel"), expected)


def test_local_time_handles_dst_and_accepts_only_region_zone_ids(spark):
    zones = (
        "America/New_York",
        "EST",
        "+01:00",
        "SystemV/EST5",
        "America/New_York ",
        "No/Where",
    )
    events = [
        make_event(start=f"2024-03-10T0{hour}:30:00Z", timezone=zone)
        for zone in zones
        for hour in "67"
    ]
    demand_df = compute_local_time_demand(make_attributed_df(spark, events))
    assert_rows_equal(demand_df, [("Sunday", 1, 1, 1), ("Sunday", 3, 1, 1)])


def test_missing_events_are_inferred_from_received_events(spark):
    events = [
        make_event("lone", kind=CANCELED),
        make_event("moved"),
        make_event("moved", kind=CANCELED),
        make_event("successor", old_invitee="moved"),
        make_event("orphan", old_invitee="never seen"),
    ]
    audit_df = quality.missing_event_audit(make_attributed_df(spark, events))
    assert_rows_equal(audit_df, [(date(2024, 1, 1), 5, 2, 1, 3 / 5)])


def test_delivery_gap_must_exceed_one_hour(spark):
    arrival_times = ("10:00:00", "10:30:00", "11:30:00", "12:30:03")
    events_df = make_attributed_df(
        spark, [make_event(received=f"2024-01-01T{time}") for time in arrival_times]
    )
    expected_gap = (
        datetime(2024, 1, 1, 11, 30),
        datetime(2024, 1, 1, 12, 30, 3),
        60.05,
    )
    assert_rows_equal(quality.find_delivery_gaps(events_df), [expected_gap])


def test_spend_amounts_stay_exact_beyond_double_precision(spark):
    amount = Decimal("9999999999999999.99")
    events_df = make_attributed_df(spark, [make_event()] * 3)
    spend_df = make_table_df(
        spark, "spend_snapshots", [make_spend_row("2024-01-01", "social_ads", amount)]
    )
    reconciled_df = costs.spend_reconciliation(events_df, spend_df)
    assert collect_rows(reconciled_df, "reported_spend", "overcount") == [
        (3 * amount, 2 * amount)
    ]
    assert collect_rows(
        costs.rolling_cost_per_booking(events_df, spend_df), "spend_7d"
    ) == [(amount,)]
    assert collect_rows(
        costs.cost_report_history(events_df, spend_df), "total_spend"
    ) == [(3 * amount,)]
