"""Tests for the served metrics, using nine synthetic orders that cover each rule."""

import json
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import make_event, make_df, rows, utc
from tillstream.functions.clock import timestamp_lit, to_utc
from tillstream.operators import counters, orders, views
from tillstream.operators.frames import empty
from tillstream.operators.serving import DATA_COLUMNS, DailyMetrics
from tillstream.plans.serving.queries import metric_documents, metric_envelope
from tillstream.schema import (
    COUNTER_SCHEMA,
    COUNTER_TTL,
    METRICS,
    ORDER_EVENT_SCHEMA,
    ORDERS,
    QUANTITY,
    REVENUE,
)
from tillstream.workspace import materialize

DAY = date(2024, 3, 1)
NOW = utc("2024-03-01T10:45")
FOR_GOOD = timedelta(days=365)
NINE_ORDERS = [
    make_event("08:05:00.000001", order_id="o-1", quantity=2, unit_price=15000),
    make_event(
        "08:59:59.999999",
        order_id="o-2",
        item_id="i-2",
        category="drink",
        unit_price=8000,
    ),
    make_event("09:00:00", order_id="o-3", unit_price=22000),
    make_event("09:00:00", order_id="o-3", unit_price=22000),
    make_event(
        "09:30:00",
        order_id="o-4",
        item_id="i-3",
        category="dessert",
        quantity=3,
        unit_price=10000,
    ),
    make_event("10:10:00", order_id="o-5", item_id="i-2", quantity=2, unit_price=12000),
    make_event(
        "10:20:00", order_id="o-6", item_id="i-4", category="combo", unit_price=18000
    ),
    make_event(
        "10:30:00", order_id=None, item_id="i-5", category="drink", unit_price=8000
    ),
    make_event(
        "20:30:00",
        category="snack",
        quantity=3,
        unit_price=10000,
        event_time="2024-03-02T01:30:00+05:00",
    ),
]


def make_valid_orders(spark, events):
    return orders.filter_valid(make_df(spark, ORDER_EVENT_SCHEMA, events))


def make_layered_metrics(spark, speed_events, lifetime, days=DAY):
    """Build metrics with the first five orders in the batch views and `speed_events` in the counters."""
    version_columns = {"updated_at": timestamp_lit(NOW), "run_id": F.lit(1)}
    batch_df = make_valid_orders(spark, NINE_ORDERS[:5])
    versions = {
        metric: views.aggregate(batch_df, metric).withColumns(version_columns)
        for metric in METRICS
    }
    log_df = counters.advance(
        empty(spark, COUNTER_SCHEMA), make_valid_orders(spark, speed_events), lifetime
    ).withColumn("batch_id", F.lit(0))
    return DailyMetrics.for_days(versions, materialize(log_df, "log"), days, NOW)


def series(metrics):
    entries = rows(metrics.series(), "metric", "position", "label", "value")
    return {
        metric: [
            (label, value) for name, _, label, value in entries if name == metric.name
        ]
        for metric in METRICS
    }


def make_hourly_series(counts):
    return [(f"{hour:02d}:00", counts.get(hour, 0)) for hour in range(24)]


def test_single_pass_aggregation_produces_all_three_views(spark):
    totals = views.split(views.aggregate_all(make_valid_orders(spark, NINE_ORDERS)))
    next_day = date(2024, 3, 2)
    assert rows(totals[REVENUE]) == [
        (DAY, "combo", 18000, 1),
        (DAY, "dessert", 30000, 1),
        (DAY, "drink", 16000, 1),
        (DAY, "meal", 98000, 4),
        (next_day, "snack", 30000, 1),
    ]
    assert [quantity for *_, quantity in rows(totals[QUANTITY])] == [4, 3, 3, 1, 1, 3]
    assert rows(totals[ORDERS]) == [
        (DAY, 8, 2),
        (DAY, 9, 3),
        (DAY, 10, 2),
        (next_day, 1, 1),
    ]


def test_disjoint_layers_sum_to_true_totals_except_for_unknown_category(spark):
    assert series(make_layered_metrics(spark, NINE_ORDERS[5:8], FOR_GOOD)) == {
        REVENUE: [("dessert", 30000), ("drink", 16000), ("meal", 98000), ("snack", 0)],
        QUANTITY: [("i-1", 4), ("i-2", 3), ("i-3", 3), ("i-4", 1), ("i-5", 1)],
        ORDERS: make_hourly_series({8: 2, 9: 3, 10: 3}),
    }


def test_order_in_both_layers_is_double_counted(spark):
    assert series(make_layered_metrics(spark, NINE_ORDERS[:8], FOR_GOOD)) == {
        REVENUE: [("dessert", 30000), ("drink", 24000), ("meal", 172000), ("snack", 0)],
        QUANTITY: [("i-1", 8), ("i-3", 6), ("i-2", 4), ("i-4", 1), ("i-5", 1)],
        ORDERS: make_hourly_series({8: 4, 9: 6, 10: 3}),
    }


def test_expired_counters_are_ignored(spark):
    assert series(make_layered_metrics(spark, NINE_ORDERS[:8], COUNTER_TTL)) == {
        REVENUE: [("dessert", 30000), ("drink", 24000), ("meal", 98000), ("snack", 0)],
        QUANTITY: [("i-3", 6), ("i-1", 4), ("i-2", 4), ("i-4", 1), ("i-5", 1)],
        ORDERS: make_hourly_series({8: 2, 9: 6, 10: 3}),
    }


def test_day_without_data_is_zero_filled(spark):
    assert series(
        make_layered_metrics(spark, NINE_ORDERS, FOR_GOOD, days="2024-02-15")
    ) == {
        REVENUE: [("drink", 0), ("meal", 0), ("snack", 0)],
        QUANTITY: [],
        ORDERS: make_hourly_series({}),
    }


def test_limit_follows_python_slice_semantics(spark):
    metrics = make_layered_metrics(spark, NINE_ORDERS[5:8], FOR_GOOD)
    ranking = ["i-1", "i-2", "i-3", "i-4", "i-5"]
    for limit in (0, 2, 10**6, -1, -9):
        assert rows(metrics.table(QUANTITY, limit), "position", "item_id") == list(
            enumerate(ranking[:limit], 1)
        )


def test_for_days_defaults_to_utc_today_and_rejects_invalid_dates(spark):
    empty_layers = {metric: empty(spark, metric.schema) for metric in METRICS}, empty(
        spark, COUNTER_SCHEMA
    )
    before = to_utc()
    metrics = DailyMetrics.for_days(*empty_layers)
    assert before <= metrics.now <= to_utc()
    assert rows(metrics.days) == [(metrics.now.date(),)]
    with pytest.raises(ValueError):
        DailyMetrics.for_days(*empty_layers, days=["2024-03-01", "2024-03-*"])


def test_documents_serialize_envelopes_as_json(spark, awkward_dir):
    documents = {
        (day, route): json.loads(text)
        for day, route, text in rows(metric_documents(spark, awkward_dir))
    }
    assert documents == {
        (envelope["day"], metric.route): {
            "day": envelope["day"],
            "data": envelope[DATA_COLUMNS[metric]],
        }
        for envelope in metric_envelope(spark, awkward_dir).toArrow().to_pylist()
        for metric in METRICS
    }
