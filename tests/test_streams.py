"""Tests for the streaming jobs over typed orders. Each job is restarted between micro-batches."""

import time
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.builders import add_parquet_file, crash, make_event, make_df, rows, utc
from tillstream.operators import counters
from tillstream.schema import ORDER_EVENT_SCHEMA, QUANTITY
from tillstream.sources.counter_store import CounterStore
from tillstream.sources.files import FileSystem
from tillstream.sources.tables import stream_parquet
from tillstream.streaming import closed_hours, dedupe, runner, totals, visits


def timestamp_at(time_of_day):
    return utc(f"2024-03-01T{time_of_day}")


@pytest.fixture
def store(spark, tmp_path):
    return CounterStore(spark, str(tmp_path / "store"))


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that appends order events to the source and runs a job until it has caught up."""

    def run(start_job, *events):
        add_parquet_file(tmp_path / "events", ORDER_EVENT_SCHEMA, events)
        start_job(
            stream_parquet(spark, str(tmp_path / "events"), ORDER_EVENT_SCHEMA), store
        ).awaitTermination()

    return run


def test_in_flight_micro_batch_completes_before_query_stops(spark, store, tmp_path):
    add_parquet_file(tmp_path / "events", ORDER_EVENT_SCHEMA, [make_event("08:00:00")])
    started = []

    def write_slowly(batch_df, commit):
        started.append(True)
        time.sleep(1)
        commit.append("copies", batch_df)

    events_df = stream_parquet(spark, str(tmp_path / "events"), ORDER_EVENT_SCHEMA)
    with runner.running(
        runner.start_transactional_stream(
            events_df, store, write_slowly, timedelta(minutes=1)
        )
    ) as query:
        runner.wait_for(query, lambda: bool(started))
    assert not query.isActive
    assert store.read("copies").count() == 1


def test_running_totals_include_late_orders_and_are_idempotent_on_retry(store, feed):
    feed(
        totals.start_running_totals,
        make_event("08:00:00"),
        make_event("08:00:00", event_time="2099-01-01T00:00:00Z"),
    )
    with crash(FileSystem, "create_text", after=True):
        feed(totals.start_running_totals, make_event("08:00:00", quantity=10))
    feed(totals.start_running_totals, make_event("08:00:00", quantity=100))
    items_df = counters.current(store.log()).filter("metric = 'quantity'")
    assert rows(items_df, "day", "value") == [
        (date(2024, 3, 1), 111),
        (date(2099, 1, 1), 1),
    ]


def test_state_store_uses_rocksdb_without_changing_session_conf(spark, store, feed):
    feed(visits.start_visits, make_event("08:00:00"))
    assert "RocksDB" in Path(store.root, "_checkpoint", "offsets", "0").read_text()
    assert not any(spark.conf.get(key, None) for key in runner.STATE_SETTINGS)


def test_log_compaction_drops_superseded_rows_and_skips_older_partitions(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tillstream.sources.store.FOLDERS_PER_MERGE", 3)
    log = runner.KeyedLog("totals", ["day"], partition_by=["day"])
    oldest_folders = []
    for batch_id, day in enumerate([1, 1, 1, 2, 2, 2, 2]):
        with store.commit() as commit:
            commit.notes["batch_id"] = batch_id
            log.publish(commit, spark.sql(f"SELECT {day} AS day, {batch_id} AS value"))
        oldest_folders.append(store.snapshot().folders(log.table)[0])
    assert len(set(oldest_folders[3:])) == 1
    assert rows(store.read(log.table), "day", "value") == [(1, 2), (2, 5), (2, 6)]


def test_refund_removes_item_from_top_items(spark, store, feed):
    stored_df = make_df(
        spark,
        QUANTITY.schema,
        [(date(2024, 3, 1), "stored", 3, timestamp_at("07:00"), 1)],
    )

    def start_job(events_df, target_store):
        return totals.start_top_items(events_df, stored_df, target_store, limit=1)

    feed(start_job, make_event("08:00:00", quantity=5))
    assert rows(totals.TOP_ITEM_RANKING.current(store), "item_id", "quantity") == [
        ("i-1", 5)
    ]
    feed(start_job, make_event("08:01:00", quantity=-4))
    assert rows(totals.TOP_ITEM_RANKING.current(store), "item_id", "quantity") == [
        ("stored", 3)
    ]


def test_only_changed_windows_are_published(store, feed):
    feed(totals.start_sliding_revenue, make_event("08:00:00"))
    feed(totals.start_sliding_revenue, make_event("08:59:59.999999"))
    second_batch_df = store.read(totals.REVENUE_WINDOWS.table).filter("batch_id = 1")
    expected = [
        (timestamp_at("08:00"), 2),
        (timestamp_at("08:15"), 1),
        (timestamp_at("08:30"), 1),
        (timestamp_at("08:45"), 1),
    ]
    assert rows(second_batch_df, "window_start", "orders") == expected


def test_late_order_merges_two_visits(store, feed):
    feed(
        visits.start_visits,
        make_event("08:00:00"),
        make_event("09:00:00"),
        make_event("09:30:00.000001"),
    )
    assert visits.read_visits(store).count() == 3
    feed(visits.start_visits, make_event("08:30:00", arrival="23:00:00"))
    assert rows(visits.read_visits(store), "visit_start", "orders") == [
        (timestamp_at("08:00"), 3),
        (timestamp_at("09:30:00.000001"), 1),
    ]
    with pytest.raises(ValueError, match="longest_pause"):
        feed(
            lambda events_df, target_store: visits.start_visits(
                events_df, target_store, timedelta(minutes=5)
            )
        )


def test_dropped_duplicate_refreshes_state_ttl_and_expired_orders_are_evicted(
    store, feed, monkeypatch
):
    def make_duplicates(*arrivals, **overrides):
        return [make_event("01:00:00", arrival, **overrides) for arrival in arrivals]

    monkeypatch.setattr(runner, "COMPACT_AFTER", 2)
    other_events = [
        make_event("01:00:00", order_id=f"other-{number}") for number in range(20)
    ]
    feed(
        dedupe.start_dedupe,
        *make_duplicates("01:00", "01:00"),
        *make_duplicates("01:00", quantity=2),
        *other_events,
    )
    feed(
        dedupe.start_dedupe,
        *make_duplicates("01:00", "03:00"),
        *make_duplicates("03:00", "03:00", order_id=None),
    )
    feed(dedupe.start_dedupe, *make_duplicates("05:00", "07:00:00.000001", "20:00"))
    deduplicated_df = dedupe.read_deduplicated_orders(store).filter(
        "order_id IS NULL OR order_id LIKE 'o-%'"
    )
    assert rows(deduplicated_df, "arrival_ts", "quantity") == [
        (timestamp_at("01:00"), 1),
        (timestamp_at("01:00"), 2),
        (timestamp_at("03:00"), 1),
        (timestamp_at("03:00"), 1),
        (timestamp_at("07:00:00.000001"), 1),
        (timestamp_at("20:00"), 1),
    ]
    assert rows(store.read(dedupe.RECENT_ORDERS.table), "seen_at") == [
        (timestamp_at("20:00"),)
    ]


def test_dedupe_keeps_out_of_order_event_but_drops_out_of_order_duplicate(store, feed):
    feed(dedupe.start_dedupe, make_event("01:00:00", "20:00"))
    feed(
        dedupe.start_dedupe,
        make_event("01:00:00", "19:59"),
        make_event("01:00:00", order_id="from a slow partition"),
    )
    assert rows(dedupe.read_deduplicated_orders(store), "arrival_ts") == [
        (timestamp_at("01:00"),),
        (timestamp_at("20:00"),),
    ]


def test_hour_is_published_once_and_not_closed_by_future_dated_order(store, feed):
    future_event = make_event("08:20:00", event_time="2099-01-01T00:00:00Z")
    feed(
        closed_hours.start_closing_hours,
        make_event("08:10:00"),
        future_event,
        make_event("08:30:00", arrival="10:59:59.999999"),
    )
    assert closed_hours.read_closed_hours(store).isEmpty()
    feed(closed_hours.start_closing_hours, make_event("11:00:00", event_time="junk"))
    feed(
        closed_hours.start_closing_hours,
        make_event("08:40:00", arrival="11:00:00", quantity=3),
    )
    assert rows(
        store.read(closed_hours.CLOSED_TABLE), "hour_start", "orders", "revenue"
    ) == [(timestamp_at("08:00"), 2, 200)]
    assert rows(closed_hours.read_closed_hours(store)) == [
        (timestamp_at("08:00"), 2, 200, 1, 300)
    ]
