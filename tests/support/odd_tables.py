"""Generate small input tables with a high proportion of edge cases.

All data is synthetic, including the malformed JSON and CSV. Values are sampled from short lists
so that ties, duplicate keys, cycles and conflicting rows are common.
"""

import csv
import io
import json
import random
from datetime import timedelta

from callyield.schemas import CANCELED, CREATED
from tests.support.builders import CHANNEL_MAP, parse_utc, make_spend_row

FIRST_DAY = parse_utc("2024-12-20T00:00:00")

INVALID_TIMESTAMPS = (
    None,
    "",
    "TBD",
    "2025-02-30T10:00:00Z",
    "2025-01-05T24:00:00Z",
    "2025-01-05 10:00:00Z",
    "2025-01-05T10:00:00",
    "2025-01-05t10:00:00z",
    "2025-01-05T10:00:00Z\n",
    "2025-01-05T10:00:00.1234567Z",
)
# The last two names sort in opposite orders by code point and by UTF-16 code unit.
HOST_NAMES = (
    "Al",
    "al",
    "Al ",
    "",
    "Intake Desk",
    "D'Arcy",
    'Lee, "J"',
    "\xeb",
    "e\u0308",
    "Ａ",
    "😀",
)
EVENT_TYPES = (
    "type/social",
    "type/video",
    "type/clip",
    "type/all",
    "TYPE/Social/ ",
    "type/é",
    "",
    None,
)
CHANNELS = ("social_ads", "video_ads", "clip_ads", "print_ads", "Social_Ads", None)
TEXTS = (
    None,
    "",
    " a ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "#1",
    "予約",
)
NON_EVENT_BODIES = (
    "",
    " \n",
    "null",
    "7",
    '"hi"',
    "[1]",
    "{}",
    "a=1",
    "{'a':1}",
    '{"a":',
    "1] [",
    "1,2",
)
EMAILS = (None, " ", "É@x.example", "é@x.example", " A@X.example")
TIME_ZONES = ("Asia/Kolkata", "America/St_Johns", "asia/tokyo", "UTC", "No/Where", None)
DATES = (
    "2025-01-05",
    "2025-01-06",
    "2025-02-30",
    "2025-1-5",
    "2025-01-05T10:00:00Z",
    "",
)
INVALID_HOST_LISTS = ("{'user_name': 'Ana'}", "[{'user_name': 5}]", "junk")
CREATION_DAY_OFFSETS = (0, 1, 10, 11, 12, 38, 40)


class EdgeCaseTables:
    """Generate rows for all six input tables. Output is deterministic for a given seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        return {
            "invitee_events": self.invitee_events(),
            "webhook_deliveries": self.webhook_deliveries(),
            "event_objects": self.event_objects(),
            "export_records": self.export_records(),
            "spend_snapshots": self.spend_snapshots(),
            "channel_map": [
                *CHANNEL_MAP,
                {"type_uri": "type/all", "channel": "all"},
                {"type_uri": "type/É", "channel": "audio_ads"},
                {"type_uri": "type/social/", "channel": "audio_ads"},
            ],
        }

    def invitee_events(self, size: int = 900) -> list[dict]:
        documents = [self._document() for _ in range(size * 2 // 3)]
        duplicates = self.random.choices(documents[:3], k=size // 3)
        return [{**self._arrival(), **document} for document in documents + duplicates]

    def webhook_deliveries(self, size: int = 150) -> list[dict]:
        return [
            {**self._arrival(), "body": self._or_null(self._body())}
            for _ in range(size)
        ]

    def event_objects(self, size: int = 150) -> list[dict]:
        key_templates = ["events/{}.json"] * 9
        key_templates += ["events/a b/{}.json", "events/{}.JSON", "events_old/{}.json"]
        return [
            {
                "object_key": self.random.choice(key_templates).format(index),
                "last_modified": self._arrival()["received_at"].replace(microsecond=0),
                "object_text": self._body(),
            }
            for index in range(size)
        ]

    def export_records(self, size: int = 200) -> list[dict]:
        return [{"record_no": 3 * n, "csv_text": self._record(n)} for n in range(size)]

    def spend_snapshots(self) -> list[dict]:
        rows = [
            make_spend_row(
                self._or_null(
                    str(FIRST_DAY.date() + timedelta(self.random.randrange(50)))
                ),
                self.random.choice(CHANNELS),
                self._or_null(self.random.randrange(-2_000, 50_000) / 100),
                snapshot_date,
            )
            for snapshot_date in (
                "2024-12-01",
                "2024-12-31",
                "2025-03-09",
                "2025-03-31",
            )
            for _ in range(150)
        ]
        return rows + self.random.choices(rows, k=40)

    def _or_null(self, value, null_probability: float = 0.06):
        return None if self.random.random() < null_probability else value

    def _id(self, prefix: str, cardinality: int) -> str | None:
        number = self.random.randrange(cardinality)
        return self._or_null(f"{prefix}/{number}" if number else "")

    def _arrival(self) -> dict:
        offset = timedelta(
            days=self.random.choice((0, 11, 12, 30, 45, 79, 80)),
            hours=self.random.choice((0, 4, 5, 23)),
            microseconds=self.random.choice((0, 1, 999_999)),
        )
        return {
            "delivery_id": f"{self.random.getrandbits(128):032x}",
            "received_at": FIRST_DAY + offset,
        }

    def _time(self, offset_minutes: int) -> str | None:
        if self.random.random() < 0.1:
            return self.random.choice(INVALID_TIMESTAMPS)
        timestamp = FIRST_DAY + timedelta(minutes=offset_minutes)
        suffix = self.random.choice(["Z"] * 8 + [".5Z", ".999999Z", "+05:30", "-08:00"])
        return f"{timestamp:%Y-%m-%dT%H:%M:%S}{suffix}"

    def _hosts(self) -> list | None:
        team_id = self.random.randrange(8)
        hosts = [
            {
                "user_uri": self._or_null(f"user/{team_id}{self.random.randrange(3)}"),
                "user_name": self._or_null(self.random.choice(HOST_NAMES)),
            }
            for _ in range(self.random.choice((0, 1, 1, 1, 2, 4)))
        ]
        return self._or_null([self._or_null(host, 0.03) for host in hosts])

    def _document(self) -> dict:
        choice = self.random.choice
        start_minutes = (
            choice((0, 10, 11, 12, 13, 45)) * 1_440 + self.random.randrange(42, 50) * 30
        )
        scheduled_event = {
            "uri": self._id("booking", 300),
            "event_type": choice(EVENT_TYPES[:3] + EVENT_TYPES),
            "start_time": self._time(start_minutes),
            "end_time": self._time(start_minutes + choice((-30, 0, 30, 30, 60, 2_000))),
            "event_memberships": self._hosts(),
        }
        utm_params = {
            "utm_source": self._id("source", 4),
            "utm_campaign": self._id("campaign", 4),
        }
        payload = {
            "uri": self._id("meeting", 250),
            "email": choice((*EMAILS, self._id("a", 40))),
            "timezone": choice(TIME_ZONES),
            "old_invitee": self._or_null(self._id("meeting", 300), 0.4),
            "tracking": self._or_null(utm_params),
            "form_entries": choice(
                (None, [], [{"question": "Why?", "reply": choice(TEXTS)}])
            ),
            "scheduled_event": self._or_null(scheduled_event),
        }
        return {
            "event_kind": choice([CREATED] * 9 + [CANCELED] * 2 + ["ping", None]),
            "created_at": self._time(
                choice(CREATION_DAY_OFFSETS) * 1_440 + choice((0, 1, 1_439))
            ),
            "created_by": self._id("user", 5),
            "payload": self._or_null(payload),
            "raw_body": self._or_null(choice(TEXTS), 0.8),
        }

    def _body(self) -> str:
        choice = self.random.choice
        deeply_nested = {"a": {"b": {"c": {"d": {"e": {"f": {"g": [1], "h": {}}}}}}}}
        schema_drift_cases = (
            {},
            {"version": choice((1, 2.5, "2", True, None, [], {"major": 2}))},
            {"Created_At": "x", "channel": "x", "date": 1, "": 0, "we`ird 'key\"": 1},
            {"a.b": 1, "a": {"b": 2}},
            {"created_by": 42},
            {"payload": choice(("text", [1], 3))},
            deeply_nested,
        )
        document = {**self._document(), **choice(schema_drift_cases)}
        text = json.dumps(
            document, indent=choice((None, 1)), ensure_ascii=choice((True, False))
        )
        invalid_bodies = (
            choice(NON_EVENT_BODIES),
            text[:-9],
            text + text,
            f"{text} ok",
            f"{text}]",
            f"[{text}]",
        )
        return (
            choice(invalid_bodies)
            if self.random.random() < 0.3
            else choice((text, f"\n {text}\t"))
        )

    def _record(self, index: int) -> str:
        choice = self.random.choice
        hosts = self._hosts()
        fields = [
            index,
            CREATED,
            choice(DATES),
            self._id("user", 5),
            self._id("meeting", 80),
            [{"reply": choice(TEXTS)}],
            self._id("booking", 60),
            choice(EVENT_TYPES),
            self._time(self.random.randrange(20_000)),
            choice((hosts, hosts, json.dumps(hosts), *INVALID_HOST_LISTS)),
            choice(TEXTS),
            choice(CHANNELS),
            "2025-01-05",
            choice(("12.5", "0.125", "-0.005", "1e2", "1e30", "n/a", "")),
        ]
        buffer = io.StringIO()
        csv.writer(buffer, quoting=choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))).writerow(
            fields
        )
        text = buffer.getvalue().removesuffix("\r\n")
        malformed_records = (
            text[:40],
            f"{text},",
            f'"{text}',
            f'{text}"',
            f'x"y{text}',
            "",
        )
        return choice(malformed_records) if self.random.random() < 0.15 else text
