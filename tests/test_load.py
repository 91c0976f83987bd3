import random
from datetime import timedelta

import pytest

from tests.builders import make_event, make_df, rows, utc
from tillstream.operators.load import peak_windows
from tillstream.schema import ORDER_EVENT_SCHEMA


@pytest.mark.parametrize("minutes", [15, 7, 1000])
def test_peak_windows_match_brute_force_search(spark, minutes):
    rng = random.Random(minutes)
    duration = timedelta(minutes=minutes)
    midnights = [utc("1970-01-01"), *[utc(f"2024-03-0{day}") for day in range(1, 6)]]
    timestamps = sorted(
        rng.choice(midnights) + timedelta(seconds=5 * round(rng.gauss(60, 200)))
        for _ in range(900)
    )
    peak_by_day = {}
    for start in timestamps:
        count = sum(start <= ts < start + duration for ts in timestamps)
        peak_by_day[start.date()] = max(
            peak_by_day.get(start.date(), (start, 0)),
            (start, count),
            key=lambda window: window[1],
        )

    events = [
        make_event("08:00:00", event_time=text)
        for text in [None, "noon", *[ts.isoformat() for ts in timestamps]]
    ]
    assert rows(peak_windows(make_df(spark, ORDER_EVENT_SCHEMA, events), duration)) == [
        (day, *peak_by_day[day]) for day in peak_by_day
    ]
