"""Tests that compare query results on a small synthetic event log with hand-calculated values.

meeting  booker  channel   booked  call    host
m1       Kim     social    1 Jan   3 Jan   Ana       delivered twice; canceled and rescheduled as m4
m2       Lee     social    1 Jan   4 Jan   Ana, Ben  arrives two hours late
m3       Kim     video     2 Jan   5 Jan   Ben       arrives a minute early; canceled
m4       Kim     social    2 Jan   10 Jan  "ana"     Ana's account under another spelling
m5       Max     unmapped  31 Jan  6 Feb   Ben       arrives on 2 Feb; a different host named Ben
m6       Lee     video     1 Feb   6 Feb   (none)
"""

from datetime import date, datetime
from math import sqrt

import pytest

from callyield.queries import get_query_catalog
from callyield.schemas import CANCELED
from tests.support.builders import (
    CHANNEL_MAP,
    append_parquet_file,
    make_event,
    make_host,
    make_spend_row,
)
from tests.support.compare import assert_rows_equal

SOCIAL = "social_ads"
VIDEO = "video_ads"
CLIP = "clip_ads"
UNMAPPED = "unmapped"


def jan(day: int) -> date:
    return date(2024, 1, day)


def feb(day: int) -> date:
    return date(2024, 2, day)


def make_meeting_event(
    n, booker, ad_type, booking_date, meeting_date, hosts, received=None, **kwargs
) -> dict:
    timestamps = f"{booking_date}T10:00:00Z", f"{meeting_date}T09:00:00Z"
    event_fields = {
        "received": received or f"{booking_date}T10:00:00",
        "email": f"{booker}@example.org",
    }
    return make_event(
        f"m{n}",
        f"b{n}",
        f"type/{ad_type}",
        *timestamps,
        hosts,
        **event_fields,
        **kwargs,
    )


WINTER_CAMPAIGN = {"tracking": {"utm_campaign": "winter"}}
HOST_NAME_VARIANT = make_host("ana", "user/Ana")
EVENTS = [
    make_meeting_event(1, "kim", "social", jan(1), jan(3), ["Ana"], **WINTER_CAMPAIGN),
    make_meeting_event(
        1,
        "kim",
        "social",
        jan(1),
        jan(3),
        ["Ana"],
        "2024-01-05T10:00:00",
        **WINTER_CAMPAIGN,
    ),
    make_meeting_event(1, "kim", "social", jan(2), jan(3), ["Ana"], kind=CANCELED),
    make_meeting_event(
        2, "lee", "social", jan(1), jan(4), ["Ana", "Ben"], "2024-01-01T12:00:00"
    ),
    make_meeting_event(
        3, " KIM", "video", jan(2), jan(5), ["Ben"], "2024-01-02T09:59:00"
    ),
    make_meeting_event(3, " KIM", "video", jan(2), jan(5), ["Ben"], kind=CANCELED),
    make_meeting_event(
        4,
        "kim",
        "social",
        jan(2),
        jan(10),
        [HOST_NAME_VARIANT],
        old_invitee="m1",
        **WINTER_CAMPAIGN,
    ),
    make_meeting_event(
        5,
        "max",
        "other",
        jan(31),
        feb(6),
        [make_host("Ben", "user/2")],
        "2024-02-02T10:00:00",
    ),
    make_meeting_event(6, "lee", "video", feb(1), feb(6), []),
]
SPEND = [
    make_spend_row("2024-01-01", SOCIAL, 999, snapshot="2024-01-01"),
    make_spend_row("2024-01-01", SOCIAL, 40, "2024-01-03"),
    make_spend_row("2024-01-01", SOCIAL, 20, "2024-01-03"),
    make_spend_row("2024-01-02", SOCIAL, 30, "2024-01-03"),
    make_spend_row("2024-01-03", SOCIAL, 30, "2024-01-03"),
    make_spend_row("2024-01-02", VIDEO, 50, "2024-01-03"),
]

EXPECTED = {
    "weekly_channel_ranks": [
        (jan(1), SOCIAL, 2, 1, 2 / 3, 2),
        (jan(1), VIDEO, 1, 2, 1 / 3, 1),
        (jan(8), SOCIAL, 1, 1, 1.0, -1),
        (feb(5), VIDEO, 1, 1, 1.0, 1),
    ],
    "booking_backlog": [
        *(
            (SOCIAL, jan(1), 2, 0, 2),
            (SOCIAL, jan(2), 1, 0, 3),
            (SOCIAL, jan(3), 0, 1, 2),
        ),
        *((SOCIAL, jan(4), 0, 1, 1), (SOCIAL, jan(10), 0, 1, 0)),
        *((VIDEO, jan(2), 1, 0, 1), (VIDEO, jan(5), 0, 1, 0)),
        *((VIDEO, feb(1), 1, 0, 1), (VIDEO, feb(6), 0, 1, 0)),
        *((UNMAPPED, jan(31), 1, 0, 1), (UNMAPPED, feb(6), 0, 1, 0)),
    ],
    "campaign_spend_allocation": [
        (SOCIAL, "winter", 2, 60 / 2 + 30, 30.0),
        (SOCIAL, "(none)", 1, 60 / 2, 30.0),
        (VIDEO, "(none)", 2, 50.0, 25.0),
    ],
    # The social channel has daily spend of 60, 30, 30 and daily bookings of 2, 1, 0.
    "spend_lag_correlation": [
        *((SOCIAL, 0, 3, sqrt(3) / 2), (SOCIAL, 1, 2, 1.0), (SOCIAL, 2, 1, None)),
        *((SOCIAL, lag, 0, None) for lag in range(3, 8)),
        *((VIDEO, lag, int(lag <= 1), None) for lag in range(8)),
        *((CLIP, lag, 0, None) for lag in range(8)),
    ],
    "host_name_conflicts": [
        (
            "user/Ana",
            "Ana",
            1,
            2,
            2,
            datetime(2024, 1, 1, 10),
            datetime(2024, 1, 5, 10),
        ),
        (
            "user/Ana",
            "ana",
            1,
            2,
            1,
            datetime(2024, 1, 2, 10),
            datetime(2024, 1, 2, 10),
        ),
        (
            "user/Ben",
            "Ben",
            2,
            1,
            2,
            datetime(2024, 1, 1, 12),
            datetime(2024, 1, 2, 10),
        ),
        ("user/2", "Ben", 2, 1, 1, datetime(2024, 2, 2, 10), datetime(2024, 2, 2, 10)),
    ],
    "booker_cohorts": [
        (SOCIAL, jan(1), 0, 2, 1.0),
        (SOCIAL, jan(1), 1, 1, 0.5),
        (UNMAPPED, feb(1), 0, 1, 1.0),
    ],
    # Max is counted in January, the booking month. Missing spend gives a null cost, not zero.
    "cost_per_new_booker": [
        (SOCIAL, jan(1), 2, 120, 60.0),
        (VIDEO, jan(1), 0, 50, None),
        (UNMAPPED, jan(1), 1, None, None),
    ],
    # Touchpoints in order: social, video, social for Kim; social, video for Lee.
    "touch_attribution": [
        (SOCIAL, 2, 2, 1, 2 / 3 + 1 / 2),
        (VIDEO, 2, 0, 1, 1 / 3 + 1 / 2),
        (UNMAPPED, 1, 1, 1, 1.0),
    ],
    "top_hosts_by_channel": [
        (SOCIAL, jan(1), 1, "Ana", 2, 1.0),
        (SOCIAL, jan(1), 2, "Ben", 1, 0.5),
        (SOCIAL, jan(8), 1, "ana", 1, 1.0),
        (VIDEO, jan(1), 1, "Ben", 1, 1.0),
    ],
    "net_cost_per_meeting": [
        (SOCIAL, 3, 2, 1, 0, 1 / 3, 120, 60.0),
        (VIDEO, 2, 1, 0, 1, 1 / 2, 50, 50.0),
    ],
    "late_arrival_audit": [
        (jan(1), 2, 1, 0, 1, 0, 2 * 3_600, datetime(2024, 1, 1, 12)),
        (jan(2), 4, 0, 1, 0, 0, 0, datetime(2024, 1, 2, 10)),
        (jan(31), 1, 0, 0, 1, 1, 48 * 3_600, datetime(2024, 2, 2, 10)),
        (feb(1), 1, 0, 0, 0, 0, 0, datetime(2024, 2, 1, 10)),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("example")
    tables = {
        "invitee_events": EVENTS,
        "spend_snapshots": SPEND,
        "channel_map": CHANNEL_MAP,
    }
    for name, rows in tables.items():
        append_parquet_file(input_dir, name, rows)
    return str(input_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_results(spark, example_dir, name):
    assert_rows_equal(get_query_catalog()[name](spark, example_dir), EXPECTED[name])
