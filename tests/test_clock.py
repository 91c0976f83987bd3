import re
from datetime import date, datetime, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, rows, utc
from tillstream.functions import clock
from tillstream.schema import struct_of

TEXT_SCHEMA = struct_of(text="string")


def evaluate(spark, texts, *functions):
    df = make_df(spark, TEXT_SCHEMA, [[text] for text in texts])
    result_df = df.select(
        "text",
        *[function(F.col("text")).alias(function.__name__) for function in functions]
    )
    return {text: tuple(values) for text, *values in rows(result_df)}


def test_day_and_hour_are_extracted_without_timezone_conversion(spark):
    expected = {
        "2024-02-07T02:15:00+05:00": (date(2024, 2, 7), 2),
        "2024-02-29 23:59": (date(2024, 2, 29), 23),
        "2024-03-01T24:00:00Z": (date(2024, 3, 1), 24),
        "2024-03-01": (date(2024, 3, 1), None),
        "2024-03-01T9:00": (date(2024, 3, 1), None),
        "2024-03-01T-1:00": (date(2024, 3, 1), None),
        "2024-03-01T٠٩:00": (date(2024, 3, 1), None),
        "2023-02-29T10:00:00Z": (None, 10),
        "2024-3-1  T10:00:00Z": (None, 10),
        "1707113981217": (None, 17),
        "": (None, None),
        None: (None, None),
    }
    assert evaluate(spark, expected, clock.event_day, clock.event_hour) == expected


def test_malformed_days_and_hours_parse_to_null(spark):
    def day_or_none(text):
        try:
            return clock.to_day(text)
        except ValueError:
            return None

    # Deliberately corrupt valid timestamps at every pair of positions.
    texts = set()
    for valid_text, positions in product(
        ["2024-02-09T10", "0001-11-30T00"], combinations(range(13), 2)
    ):
        for new_chars in product(
            ["", "0", "3", "-", "+", " ", "T", "\x7f", "٣"], repeat=2
        ):
            replacements = dict(zip(positions, new_chars))
            text = "".join(
                replacements.get(position, char)
                for position, char in enumerate(valid_text)
            )
            texts.update([text, text[:-3]])
    assert evaluate(
        spark, texts, clock.parse_day, clock.event_day, clock.event_hour
    ) == {
        text: (
            day_or_none(text),
            day_or_none(text[:10]),
            int(text[11:13]) if re.fullmatch("[0-9]{2}", text[11:13]) else None,
        )
        for text in texts
    }


def test_event_instant_requires_full_timestamp_with_timezone(spark):
    expected = {
        "2024-03-10T02:30:00Z": (utc("2024-03-10T02:30"),),
        "2024-03-02T01:30:00.25+05:00": (utc("2024-03-01T20:30:00.25"),),
        "2024-03-01T23:00:00-03:30": (utc("2024-03-02T02:30"),),
        "2024-03-01T23:00:00+23:00": (utc("2024-03-01T00:00"),),
        "2024-03-01T10:00:00": (None,),
        "2024-03-01 10:00:00Z": (None,),
        "2024-03-01T24:00:00Z": (None,),
        "2024-03-01T10:00:00.1234567Z": (None,),
        "2024-02-30T10:00:00Z": (None,),
        "2024-03-01T10:00:00Z\n": (None,),
    }
    assert evaluate(spark, expected, clock.event_instant) == expected


def test_utc_parts_ignore_session_timezone_and_floor_before_epoch(spark):
    timestamps = [
        utc("1969-12-31T23:59:59.999999"),
        utc("2024-03-10T00:30"),
        utc("2024-03-10T05:45"),
    ]
    ts_col = F.col("at")
    parts_df = make_df(
        spark, struct_of(at="timestamp"), [[ts] for ts in timestamps]
    ).select(
        clock.utc_date(ts_col),
        clock.utc_hour(ts_col),
        clock.period_start(ts_col, clock.HOUR),
        clock.add_duration(ts_col, clock.DAY),
    )
    assert rows(parts_df) == [
        (
            ts.date(),
            ts.hour,
            ts.replace(minute=0, second=0, microsecond=0),
            ts + timedelta(days=1),
        )
        for ts in timestamps
    ]


@pytest.mark.parametrize(
    "day",
    [
        "2024-02-30",
        "20240301",
        "2024-3-1",
        "2024-03-01 ",
        "*",
        "",
        datetime(2024, 3, 1),
    ],
)
def test_to_day_rejects_invalid_dates(day):
    with pytest.raises(ValueError):
        clock.to_day(day)
