import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import crash, make_df, make_order_json, rows, send_messages, utc
from tillstream.functions.amounts import EXACT_DECIMAL_TYPE
from tillstream.operators import counters, expiry
from tillstream.schema import COUNTER_SCHEMA, struct_of
from tillstream.sources.counter_store import CounterStore
from tillstream.sources.files import FileSystem
from tillstream.sources.store import REJECTS_TABLE
from tillstream.sources.topic import FolderTopic
from tillstream.streaming import runner
from tillstream.streaming.speed import start_counters

INCREMENT_SCHEMA = struct_of(key="string", arrival_ts="timestamp", value="long")


def timestamp_at(time_of_day):
    return utc(f"2024-03-01T{time_of_day}")


def reference_ttl_totals(increments, lifetime):
    created_at, totals = {}, defaultdict(int)
    for key, arrival_ts, value in sorted(increments):
        if key not in created_at or arrival_ts >= created_at[key] + lifetime:
            created_at[key] = arrival_ts
        totals[key, created_at[key], created_at[key] + lifetime] += value
    return sorted((*window, total) for window, total in totals.items())


@pytest.mark.parametrize(
    "lifetime_micros, rows_per_batch", [(1, 50), (1000, 7), (20_000, 10_000)]
)
def test_ttl_windows_match_sequential_reference(
    spark, configure, lifetime_micros, rows_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    rng = random.Random(lifetime_micros)
    lifetime = timedelta(microseconds=lifetime_micros)
    keys = ["busy"] * 20 + [f"quiet-{i}" for i in range(20)] + [""]
    increments = [
        (
            rng.choice(keys),
            utc("1970-01-01") + timedelta(microseconds=rng.randint(-50_000, 50_000)),
            rng.randint(-3, 9),
        )
        for _ in range(6000)
    ]
    result_df = expiry.aggregate_ttl_windows(
        make_df(spark, INCREMENT_SCHEMA, increments), ["key"], ["value"], lifetime
    )
    assert rows(result_df) == reference_ttl_totals(increments, lifetime)


def test_totals_are_exact_or_null(spark):
    values_by_key = {
        "wide": [2**62, 2**62],
        "too wide": [9 * 10**37] * 2,
        "unknown": [None, 1],
    }
    increments = [
        (key, timestamp_at(time_of_day), value)
        for key in values_by_key
        for time_of_day, value in zip(["08:00", "09:00"], values_by_key[key])
    ]
    df = make_df(
        spark,
        struct_of(key="string", arrival_ts="timestamp", value=EXACT_DECIMAL_TYPE),
        increments,
    )
    totals = dict(
        rows(
            expiry.aggregate_ttl_windows(df, ["key"], ["value"], timedelta(hours=2)),
            "key",
            "value",
        )
    )
    assert totals == {"wide": 2**63, "too wide": None, "unknown": None}


def test_partition_size_stays_bounded_for_large_input(spark, monkeypatch):
    monkeypatch.setattr(expiry, "ROWS_PER_TASK", 200)
    increments = [
        (f"key-{i}", timestamp_at("08:00") + timedelta(seconds=i), 1)
        for i in range(4000)
    ]
    result_df = expiry.aggregate_ttl_windows(
        make_df(spark, INCREMENT_SCHEMA, increments),
        ["key"],
        ["value"],
        timedelta(hours=2),
    )
    partition_sizes = [
        count
        for _, count in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(increments)
    assert max(partition_sizes) < 300


def test_only_bulk_loads_are_preaggregated_before_sorting(spark, monkeypatch):
    monkeypatch.setattr(expiry, "ROWS_PER_TASK", 200)
    scanned_dfs, original_scan = [], expiry._scan
    monkeypatch.setattr(
        expiry,
        "_scan",
        lambda *args, **kwargs: scanned_dfs.append(args[0])
        or original_scan(*args, **kwargs),
    )
    increments = [
        ("busy", timestamp_at(time_of_day), 2)
        for time_of_day in ["07:00", "07:00", *["08:00"] * 1000, "09:30", "10:00"]
    ]
    result_df = expiry.aggregate_ttl_windows(
        make_df(spark, INCREMENT_SCHEMA, increments),
        ["key"],
        ["value"],
        timedelta(hours=2),
    )
    assert rows(result_df) == reference_ttl_totals(increments, timedelta(hours=2))
    assert scanned_dfs[0].count() == 5


@pytest.fixture
def store(spark, tmp_path):
    return CounterStore(spark, str(tmp_path / "counters"))


@pytest.fixture
def count(store, tmp_path):
    """Return a function that sends `(time_of_day, value)` messages and runs the counter job until it catches up."""

    def run(*messages, **options):
        send_messages(
            tmp_path / "topic",
            *[(f"2024-03-01T{time_of_day}", value) for time_of_day, value in messages],
        )
        start_counters(
            FolderTopic(str(tmp_path / "topic")), store, **options
        ).awaitTermination()

    return run


def read_item_counters(store):
    return rows(
        counters.current(store.log()).filter("metric = 'quantity'"),
        "dim",
        "value",
        "expires_at",
    )


def test_increments_do_not_extend_ttl_and_counter_resets_at_expiry(store, count):
    count(
        ("08:00", make_order_json()),
        ("09:59:59.999999", make_order_json(quantity=2)),
        ("09:00", "till offline"),
    )
    assert read_item_counters(store) == [("i-1", 3, timestamp_at("10:00"))]
    count(("10:00", make_order_json(quantity=5)))
    assert read_item_counters(store) == [("i-1", 5, timestamp_at("12:00"))]
    assert rows(store.read(REJECTS_TABLE), "value", "reject_reason") == [
        ("till offline", "bad_json")
    ]


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_micro_batch_retry_is_idempotent(store, count, published):
    count(("08:00", make_order_json()))
    with crash(FileSystem, "create_text", after=published):
        count(("08:01", make_order_json(quantity=10)))
    count()
    assert read_item_counters(store) == [("i-1", 11, timestamp_at("10:00"))]


def test_skip_before_applies_only_on_first_start(store, count):
    count(
        ("07:59", make_order_json(quantity=100)),
        ("08:00", make_order_json()),
        skip_before=timestamp_at("08:00"),
    )
    count(("08:30", make_order_json(quantity=2)), skip_before=timestamp_at("09:00"))
    assert read_item_counters(store) == [("i-1", 3, timestamp_at("10:00"))]


def test_out_of_order_messages_are_counted_at_latest_arrival_time(store, count):
    count(("11:00", make_order_json()))
    count(
        ("08:00", make_order_json(quantity=2)),
        ("10:59", make_order_json(item_id="i-2")),
    )
    assert read_item_counters(store) == [
        ("i-1", 3, timestamp_at("13:00")),
        ("i-2", 1, timestamp_at("13:00")),
    ]


def test_overflow_is_reported_without_affecting_other_counters(store, count):
    def read_revenue():
        return rows(
            counters.current(store.log()).filter("metric = 'revenue'"), "dim", "value"
        )

    count(
        ("08:00", make_order_json(unit_price=2**63 - 1)),
        ("08:01", make_order_json()),
        ("08:02", make_order_json(category="drink")),
    )
    assert (read_revenue(), read_item_counters(store)) == (
        [("drink", 100), ("meal", None)],
        [("i-1", 3, timestamp_at("10:00"))],
    )
    assert rows(store.read(REJECTS_TABLE), "value", "reject_reason") == [
        ('{"metric":"revenue","day":"2024-03-01","dim":"meal"}', "total_overflow")
    ]
    count(("10:00", make_order_json()))
    assert read_revenue() == [("drink", 100), ("meal", 100)]


def test_micro_batch_loads_state_only_for_updated_counters(store, count, monkeypatch):
    count(*[("08:00", make_order_json(item_id=f"i-{i}")) for i in range(50)])
    state_dfs, original_advance = [], counters.advance
    monkeypatch.setattr(
        counters,
        "advance",
        lambda state_df, *args: state_dfs.append(state_df)
        or original_advance(state_df, *args),
    )
    count(("08:01", make_order_json()))
    assert [rows(state_df, "dim") for state_df in state_dfs] == [
        [("08",), ("i-1",), ("meal",)]
    ]


def test_expired_counters_are_retained_by_default(store, count, monkeypatch):
    monkeypatch.setattr(runner, "COMPACT_AFTER", 1)
    monkeypatch.setattr("tillstream.sources.store.FOLDERS_PER_MERGE", 2)
    for time_of_day in ("01:00", "05:00", "09:00"):
        count((time_of_day, make_order_json(item_id=time_of_day)))
    assert [item for item, *_ in read_item_counters(store)] == [
        "01:00",
        "05:00",
        "09:00",
    ]


def test_log_compaction_evicts_expired_counters_when_enabled(store, count, monkeypatch):
    monkeypatch.setattr(runner, "COMPACT_AFTER", 1)
    count(
        ("08:00", make_order_json(item_id="expires")),
        ("09:00", make_order_json(item_id="stays")),
        forget_expired=True,
    )
    count(("10:30", make_order_json(item_id="new")), forget_expired=True)
    assert read_item_counters(store) == [
        ("new", 1, timestamp_at("12:30")),
        ("stays", 1, timestamp_at("11:00")),
    ]


def test_compaction_does_not_restore_older_state_of_expired_counter(spark, store):
    states = [
        ("gone", 1, None, 1),
        ("gone", 2, timestamp_at("10:00"), 2),
        ("live", 3, timestamp_at("09:00"), 1),
        ("live", 4, None, 2),
    ]
    store.import_log(
        make_df(
            spark,
            COUNTER_SCHEMA,
            [
                ("quantity", date(2024, 3, 1), *state, timestamp_at("08:00"))
                for state in states
            ],
        )
    )
    for _ in range(2):
        store.compact(timestamp_at("10:00"))
        assert rows(store.log(), "dim", "value", "expires_at", "batch_id") == [
            ("live", 4, None, 2)
        ]
