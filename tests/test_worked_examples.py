"""Tests for reports and audits on small synthetic datasets with hand-computed expected results."""

from datetime import date

import pytest

from tests.builders import make_event, make_df, sort_rows, rows, utc
from tillstream.operators import (
    layers,
    orders,
    quality,
    requests,
    sales,
    users,
    view_audit,
    views,
)
from tillstream.schema import (
    COUNTER_SCHEMA,
    MESSAGE_SCHEMA,
    METRICS,
    ORDER_EVENT_SCHEMA,
    ORDERS,
    QUANTITY,
    REVENUE,
)
from tillstream.sources.tables import SCHEMAS

FRIDAY = date(2024, 3, 1)
SATURDAY = date(2024, 3, 2)


def timestamp_at(time_of_day):
    return utc(f"2024-03-01T{time_of_day}")


def make_event_on_day(day, **overrides):
    return make_event("08:00:00", event_time=f"2024-{day}T08:00:00Z", **overrides)


def make_valid_orders(spark, *events):
    return orders.filter_valid(make_df(spark, ORDER_EVENT_SCHEMA, events))


def versions(spark, **rows_by_metric):
    return {
        metric: make_df(spark, metric.schema, rows_by_metric.get(metric.name, []))
        for metric in METRICS
    }


@pytest.fixture(params=["small sides broadcast", "hot keys salted"])
def either_join(request, monkeypatch):
    if request.param == "hot keys salted":
        monkeypatch.setattr("tillstream.operators.skew.BROADCAST_BYTES", 0)
        monkeypatch.setattr("tillstream.operators.skew.ROWS_PER_SALT", 1)
        monkeypatch.setattr("tillstream.functions.clock.FEW_DAYS", 0)


def test_each_request_returns_its_own_results_or_error_status(spark, either_join):
    items = [
        (FRIDAY, "a", 5),
        (FRIDAY, "b", 4),
        (FRIDAY, "c", 4),
        (SATURDAY, "x", 1),
        (SATURDAY, "y", 2),
    ]
    stored_versions = versions(
        spark, quantity=[(*item, timestamp_at("07:00"), 1) for item in items]
    )
    log_df = make_df(
        spark,
        COUNTER_SCHEMA,
        [("quantity", FRIDAY, "c", 3, None, 1, timestamp_at("08:00"))],
    )
    request_params = [
        (QUANTITY.route, "2024-03-01", "1"),
        (QUANTITY.route, "2024-03-01", "-1"),
        (QUANTITY.route, "2024-03-01", "0"),
        (QUANTITY.route, "2024-03-02", "1"),
        (QUANTITY.route, "2024-03-01", "many"),
        (REVENUE.route, "2024-03-09", "many"),
        (ORDERS.route, "2024-02-30", None),
        ("/other", "junk", None),
    ]
    requests_df = make_df(
        spark,
        SCHEMAS["metric_requests"],
        [
            (request_id, timestamp_at("09:00"), *params)
            for request_id, params in enumerate(request_params)
        ],
    )
    assert rows(
        requests.build_responses(
            requests_df, stored_versions, log_df, timestamp_at("09:00")
        )
    ) == [
        (0, "ok", 1, "c", 7),
        (1, "ok", 1, "c", 7),
        (1, "ok", 2, "a", 5),
        (2, "empty", 0, None, None),
        (3, "ok", 1, "y", 2),
        (4, "bad_request", 0, None, None),
        (5, "ok", 1, "drink", 0),
        (5, "ok", 2, "meal", 0),
        (5, "ok", 3, "snack", 0),
        (6, "bad_request", 0, None, None),
        (7, "not_found", 0, None, None),
    ]


def test_as_of_revenue_uses_only_data_written_and_unexpired_at_request_time(spark):
    runs = [
        (FRIDAY, "meal", 10, 1, timestamp_at("08:00"), 1),
        (FRIDAY, "meal", 20, 2, timestamp_at("10:00"), 2),
    ]
    log_df = make_df(
        spark,
        COUNTER_SCHEMA,
        [
            (
                "revenue",
                FRIDAY,
                "meal",
                3,
                timestamp_at("11:00"),
                1,
                timestamp_at("09:00"),
            )
        ],
    )
    request_rows = [
        (hour, timestamp_at(f"{hour:02}:00"), REVENUE.route, "2024-03-01", None)
        for hour in range(7, 12)
    ]
    requests_df = make_df(spark, SCHEMAS["metric_requests"], request_rows)
    revenue_df = requests.revenue_as_served(
        requests_df, make_df(spark, REVENUE.schema, runs), log_df
    ).filter("category = 'meal'")
    assert rows(revenue_df, "request_id", "revenue") == [
        (7, 0),
        (8, 10),
        (9, 13),
        (10, 23),
        (11, 20),
    ]


def test_restatement_history_skips_never_visible_and_unchanged_versions(spark):
    runs = [(5, "08:00", 1), (9, "09:00", 2), (5, "09:00", 3), (2, "10:00", 4)]
    stored_versions = versions(
        spark,
        quantity=[
            (FRIDAY, "a", quantity, timestamp_at(time_of_day), run_id)
            for quantity, time_of_day, run_id in runs
        ],
    )
    assert rows(
        view_audit.restatement_history(stored_versions),
        "valid_from",
        "valid_to",
        "run_id",
        "value",
        "delta",
    ) == [
        (timestamp_at("08:00"), timestamp_at("10:00"), 1, 5, None),
        (timestamp_at("10:00"), None, 4, 2, -3),
    ]


def test_drift_detection_assigns_each_key_one_of_four_statuses(spark):
    stored_versions = versions(
        spark, quantity=[(FRIDAY, item, 1, timestamp_at("08:00"), 1) for item in "abc"]
    )
    archived_df = make_valid_orders(
        spark, *[make_event_on_day("03-01", item_id=item) for item in "abbd"]
    )
    drift_df = view_audit.detect_drift(
        stored_versions, views.split(views.aggregate_all(archived_df))
    ).filter("metric = 'quantity'")
    assert rows(drift_df, "dim", "stored_value", "fresh_value", "status") == [
        ("a", 1, 1, "same"),
        ("b", 1, 2, "differs"),
        ("c", 1, None, "stale"),
        ("d", None, 1, "missing"),
    ]


def test_consistency_check_flags_run_that_wrote_only_one_view(spark):
    first_run = (timestamp_at("08:00"), 1)
    second_run = (timestamp_at("09:00"), 2)
    stored_versions = versions(
        spark,
        revenue=[
            (FRIDAY, "meal", 9, 2, *first_run),
            (SATURDAY, "meal", 9, 1, *first_run),
            (SATURDAY, "meal", 9, 4, *second_run),
        ],
        quantity=[(FRIDAY, "a", 2, *first_run)],
        orders=[
            (FRIDAY, 8, 1, *first_run),
            (FRIDAY, 9, 1, *first_run),
            (SATURDAY, 8, 1, *first_run),
        ],
    )
    assert rows(view_audit.check_consistency(stored_versions)) == [
        (FRIDAY, 2, 2, 1, 1, 1, True, True),
        (SATURDAY, 4, 1, 2, None, 1, False, False),
    ]


def test_layer_audit_reports_double_counted_and_missed_orders(spark):
    arrivals = [
        ("a", "07:30:00", 1),
        ("a", "09:10:00", 10),
        ("b", "08:30:00", 100),
        ("b", "09:10:00", 1000),
    ]
    orders_df = make_valid_orders(
        spark,
        *[
            make_event(time_of_day, item_id=item, quantity=quantity)
            for item, time_of_day, quantity in arrivals
        ],
    )
    audit_df = layers.audit_layer_errors(
        orders_df, batch_cutoff=timestamp_at("09:00"), now=timestamp_at("10:00")
    ).filter("metric = 'quantity'")
    assert rows(
        audit_df, "dim", "true_value", "double_counted", "missed", "summed_value"
    ) == [
        ("a", 11, 0, 10, 1),
        ("b", 1100, 100, 0, 1200),
    ]


def test_sales_rollup_counts_distinct_buyers_per_period(spark):
    orders_df = make_valid_orders(
        spark,
        make_event_on_day("02-29"),
        make_event_on_day("03-01", category="drink"),
        make_event_on_day("03-01", user_id="u-2", order_id=None),
    )
    assert rows(
        sales.sales_rollup(orders_df)
        .filter("category IS NULL AND grain <> 'day'")
        .drop("category")
    ) == [
        ("all", None, 300, 3, 2, 2),
        ("month", date(2024, 2, 1), 100, 1, 1, 1),
        ("month", FRIDAY, 200, 2, 1, 2),
        ("week", date(2024, 2, 26), 300, 3, 2, 2),
    ]


def test_revenue_trend_treats_days_without_orders_as_zero(spark):
    prices = {"02-23": 70, "02-29": 35, "03-01": 105, "03-02": 7}
    trend_df = sales.daily_revenue_trend(
        make_valid_orders(
            spark,
            *[
                make_event_on_day(day, unit_price=price)
                for day, price in prices.items()
            ],
        )
    )
    assert [row[2:] for row in rows(trend_df)] == [
        (70, 10, 0, None, 70),
        (35, 15, 0, None, 105),
        (105, 20, 70, 0.5, 105),
        (7, 21, 0, None, 112),
    ]


def test_best_seller_previous_rank_uses_full_prior_week_ranking(spark, either_join):
    item_sales = [
        ("02-26", "a", 3),
        ("02-26", "b", 2),
        ("03-03", "c", 2),
        ("03-04", "c", 9),
        ("03-04", "new", 1),
    ]
    orders_df = make_valid_orders(
        spark,
        *[
            make_event_on_day(day, item_id=item, quantity=quantity)
            for day, item, quantity in item_sales
        ],
    )
    assert [row[2:] for row in rows(sales.weekly_best_sellers(orders_df, limit=2))] == [
        (1, "a", 3, None),
        (2, "b", 2, None),
        (1, "c", 9, 3),
        (2, "new", 1, None),
    ]


def test_arrival_gap_exceeds_ten_minutes_and_burst_spans_under_one_minute(spark):
    arrival_times = ["08:00", "08:10", "08:20:01", "08:20:01", "08:21:00", "08:21:01"]
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [
            (0, offset, timestamp_at(time_of_day), "{}")
            for offset, time_of_day in enumerate(arrival_times)
        ],
    )
    assert rows(quality.find_arrival_gaps(messages_df)) == [
        (timestamp_at("08:10"), timestamp_at("08:20:01"), 601, 3)
    ]


def test_deduplication_keeps_first_delivery_and_all_orders_with_null_id(spark):
    deliveries = [
        make_event("08:00:00", order_id="a"),
        make_event("08:00:00", "07:00:00", order_id="a", quantity=2),
    ]
    deliveries += [
        make_event("08:00:00", order_id=order_id) for order_id in ("b", "b", None, None)
    ]
    deduplicated_df = quality.deduplicate_orders(
        make_df(spark, ORDER_EVENT_SCHEMA, deliveries)
    )
    assert rows(
        deduplicated_df, "order_id", "quantity", "copies", "conflicting"
    ) == sort_rows(
        [
            ("a", 2, 2, True),
            ("b", 1, 2, False),
            (None, 1, 1, False),
            (None, 1, 1, False),
        ]
    )


def test_order_exceeding_int64_is_counted_and_only_overflowing_totals_are_null(spark):
    overflow_df = make_valid_orders(
        spark, make_event_on_day("03-01", quantity=4, unit_price=2**62)
    )
    assert [
        rows(views.aggregate(overflow_df, metric))[0][2:] for metric in METRICS
    ] == [(2.0**64, 1), (4,), (1,)]
    assert rows(users.cohort_retention(overflow_df), "active_users") == [(1,)]
    assert rows(users.summarize_users(overflow_df), "orders", "revenue") == [(1, None)]
    refunded_df = overflow_df.union(
        make_valid_orders(
            spark, make_event_on_day("03-02", quantity=-3, unit_price=2**62)
        )
    )
    assert rows(users.summarize_users(refunded_df), "orders", "revenue") == [(2, 2**62)]
