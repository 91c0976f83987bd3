"""Small synthetic input tables in which nearly every row is an edge case.

Timestamps cluster around the boundaries where query behaviour changes, a third of the orders are duplicates
of a single order, and some messages are deliberately corrupted.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from typing import Any

from tests.builders import add_parquet_file, order, utc
from tillstream.plans import timeline
from tillstream.schema import METRICS
from tillstream.sources.tables import SCHEMAS, table_path

FILES_PER_TABLE = 4

ANCHOR_TIMES = [
    timeline.NOW,
    timeline.LAST_BATCH_RUN,
    timeline.HANDOFF,
    timeline.COUNTERS_STOP,
    timeline.ARCHIVER_STOP,
    timeline.COUNTERS_START,
    utc("2024-02-26T00:00"),
]
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 1e-6, -1e-6, 60, 600, 900, 1800, 7200)
]
ZONES = [timezone.utc] * 4 + [
    timezone(timedelta(hours=5)),
    timezone(-timedelta(hours=3, minutes=30)),
]

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "noon",
    "2024-03-11",
    "2024-02-30T10:00:00Z",
    "2024-3-11T10:00:00Z",
    "2024-03-11T24:00:00Z",
    "2024-03-11T9:00:00Z",
    "2024-03-11 09:00:00Z",
    "2024-03-11T09:00:00",
    "2024-03-11T09:00:60Z",
    "2024-03-11T09:00:00.1234567Z",
    "2024-03-11T09:00:00Z\n",
    "２０２４-03-11T09:00:00Z",
    "1969-12-31T23:59:59.5Z",
    "1500-03-01T10:00:00Z",
    "9999-12-30T10:00:00Z",
]
USERS = ["u-1", "u-1", "u-2", "u-3", "u-4", "U-1", " u-1", "", None]
ITEMS = [
    "i-1",
    "i-1",
    "i-2",
    "i-3",
    "i-4",
    "i-10",
    "a:b",
    'say "hi"',
    "",
    " ",
    "～",
    "\U0001f35c",
    "x" * 300,
]
CATEGORIES = [
    "meal",
    "meal",
    "snack",
    "drink",
    "Meal",
    "meal ",
    "",
    "café",
    "café",
    "two\nlines",
]
QUANTITIES = [1, 1, 1, 2, 2, 3, 0, -1, 400, None]
PRICES = [8000, 8000, 10000, 22000, 22000, 0, -5, 5_000_000_000, None]
NON_ORDER_MESSAGES = [
    "",
    " ",
    "null",
    "7",
    '"ping"',
    "[1, 2]",
    "{}",
    "till offline",
    "{'a': 1}",
    '{"a": 1} junk',
]
DAYS = [
    date(2024, 3, 11),
    date(2024, 3, 11),
    date(2024, 3, 3),
    date(2024, 2, 26),
    date(1500, 3, 1),
]
DAY_PARAMS = [
    *map(str, DAYS),
    "2024-01-01",
    "2024-02-30",
    "2024-03-11 ",
    "2024-3-11",
    "' OR 1=1 --",
    "",
    None,
]
LIMIT_PARAMS = [
    None,
    None,
    "5",
    "2",
    "0",
    "-0",
    "-2",
    "-99",
    "999999999",
    "1000000000",
    "+1",
    "2.5",
    "five",
    "",
]


def write(output_dir: Path, size: int = 600) -> str:
    """Write each input table as a directory of Parquet files. The larger tables have about `size` rows."""
    for name, records in _TableGenerator(size).all().items():
        for part in range(FILES_PER_TABLE):
            add_parquet_file(
                Path(table_path(str(output_dir), name)),
                SCHEMAS[name],
                records[part::FILES_PER_TABLE],
            )
    return str(output_dir)


class _TableGenerator:
    def __init__(self, size: int):
        self.size = size
        self.random = random.Random(7)
        self.pick = self.random.choice

    def all(self) -> dict[str, list]:
        payloads = [self.message() for _ in range(self.size)]
        routes = [*(metric.route for metric in METRICS), "/metrics/unknown"]
        return {
            "order_events": [
                {**self.order(), "arrival_ts": self.moment()} for _ in range(self.size)
            ],
            "order_messages": [
                (
                    offset % 3,
                    100 + offset,
                    self.moment(),
                    payload if offset % 50 else None,
                )
                for offset, payload in enumerate(payloads)
            ],
            "archive_lines": self.archive_lines(
                [payload.replace("\n", " ") for payload in payloads]
            ),
            "consumer_offsets": [
                (
                    self.pick(["raw-writer-v1", "other"]),
                    self.pick([0, 1]),
                    self.random.randrange(700),
                    self.moment(),
                )
                for _ in range(self.size // 20)
            ],
            "revenue_versions": self.versions(CATEGORIES, measures=2),
            "item_versions": self.versions(ITEMS),
            "hour_versions": self.versions([0, 9, 23, 24, 100]),
            "counter_log": self.counter_log(),
            "metric_requests": [
                (
                    request_id,
                    self.moment(),
                    self.pick(routes),
                    self.pick(DAY_PARAMS),
                    self.pick(LIMIT_PARAMS),
                )
                for request_id in range(self.size)
            ],
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def moment(self) -> datetime:
        return (
            self.pick(ANCHOR_TIMES) - self.pick(TIME_OFFSETS) - self.pick(TIME_OFFSETS)
        )

    def order(self) -> dict[str, Any]:
        if self.chance(1 / 3):
            return order(event_time="2024-03-11T09:00:00Z")
        event_time = (
            self.moment()
            .astimezone(self.pick(ZONES))
            .isoformat()
            .replace("+00:00", "Z")
        )
        return {
            "order_id": (
                self.pick([None, "", "O-1"])
                if self.chance(0.2)
                else f"o-{self.random.randrange(300):012x}"
            ),
            "user_id": self.pick(USERS),
            "item_id": self.pick([*ITEMS, None]),
            "category": self.pick([*CATEGORIES, None]),
            "quantity": self.pick(QUANTITIES),
            "unit_price": self.pick(PRICES),
            "event_time": (
                self.pick(EDGE_CASE_TIMESTAMPS) if self.chance(0.15) else event_time
            ),
        }

    def message(self) -> str:
        if self.chance(0.06):
            return self.pick(NON_ORDER_MESSAGES)
        fields = self.order()
        if self.chance(0.1):
            fields.update(
                self.pick(
                    [
                        {"quantity": 2.0},
                        {"unit_price": 1.005},
                        {"quantity": "2"},
                        {"order_id": 17},
                    ]
                )
            )
        if self.chance(0.1):
            fields.update(
                self.pick(
                    [
                        {"day": "x", "hour": True},
                        {"note": {"quantity": [1, None]}},
                        {"Item_id": []},
                    ]
                )
            )
        if self.chance(0.05):
            del fields[self.pick(list(fields))]
        json_options = self.pick(
            [{}, {}, {}, {"indent": 2}, {"sort_keys": True}, {"ensure_ascii": False}]
        )
        payload = json.dumps(fields, **json_options)
        return (
            payload[: self.random.randrange(len(payload))]
            if self.chance(0.03)
            else payload
        )

    def archive_lines(self, payloads: list[str]) -> list[tuple]:
        batches = [
            payloads[start : start + self.pick([1, 8, 10, 14])]
            for start in range(0, len(payloads), 10)
        ]
        replayed_batches = [batch[self.pick([0, 1]) :] for batch in batches[::5]]
        lines = []
        for part, batch in enumerate(batches + replayed_batches):
            dt, hour = self.pick(ANCHOR_TIMES).strftime("%Y-%m-%d %H").split()
            lines += [
                (f"part-{part}.jsonl.gz", line_no, dt, hour, payload)
                for line_no, payload in enumerate(batch, 1)
            ]
        return lines

    def versions(self, dims: list, measures: int = 1) -> list[tuple]:
        values_by_key = {
            (self.pick(DAYS), self.pick(dims), self.random.randrange(6)): self.pick(
                [0, 1, 1, 2, -3]
            )
            for _ in range(self.size // 4)
        }
        records = [
            (day, dim, *[value] * measures, self.pick(ANCHOR_TIMES), run_id)
            for (day, dim, run_id), value in values_by_key.items()
        ]
        return records + records[::7]

    def counter_log(self) -> list[tuple]:
        dims = {
            "revenue": CATEGORIES,
            "quantity": ITEMS,
            "orders": ["00", "09", "9", "23", "24"],
            "visits": ["00"],
        }
        keys = [
            (metric, day, dim)
            for metric in dims
            for day in DAYS
            for dim in dims[metric]
        ]
        published_keys = dict.fromkeys(
            (*self.pick(keys), self.random.randrange(8)) for _ in range(self.size)
        )
        expiry_times = [
            None,
            *(timeline.NOW + offset for offset in TIME_OFFSETS),
            timeline.HANDOFF,
        ]
        records = [
            (
                *key,
                self.pick([0, 1, 2, -4]),
                self.pick(expiry_times),
                batch_id,
                self.moment(),
            )
            for *key, batch_id in published_keys
        ]
        return records + records[::7]
