from datetime import date
from unittest.mock import patch

import pytest

from tests.builders import (
    add_archive_file,
    crash,
    make_event,
    make_df,
    make_order_json,
    rows,
    utc,
)
from tillstream.jobs import archive_upkeep, handoff, view_runs
from tillstream.jobs.view_runs import RunReport
from tillstream.operators import orders, views
from tillstream.schema import METRICS, ORDER_EVENT_SCHEMA, QUANTITY, REVENUE
from tillstream.sources.archive import Archive
from tillstream.sources.files import FileSystem
from tillstream.sources.store import REJECTS_TABLE, Commit
from tillstream.sources.view_store import ViewStore
from tillstream.streaming.view_follower import start_incremental_view_updates

FRIDAY = date(2024, 3, 1)
SATURDAY = date(2024, 3, 2)
SATURDAY_EVENT_TIME = "2024-03-02T09:00:00Z"


@pytest.fixture
def root(tmp_path):
    return tmp_path / "archive"


@pytest.fixture
def archive(spark, root):
    return Archive(spark, str(root))


@pytest.fixture
def store(spark, tmp_path):
    return ViewStore(spark, str(tmp_path / "views"))


def import_items(store, *versions):
    store.import_versions({QUANTITY: make_df(store.spark, QUANTITY.schema, versions)})


def items(store):
    return rows(views.current(store.versions())[QUANTITY], "day", "item_id", "quantity")


def corrupt_file(file):
    """Deliberately corrupt a file, so that a job fails if it opens it."""
    file.write_bytes(b"not gzip")


def test_new_views_are_empty_and_have_their_full_schema(store):
    store.create()
    assert set(store.snapshot().tables) == {metric.view for metric in METRICS}
    for metric, versions_df in store.versions().items():
        assert (versions_df.schema, versions_df.count()) == (metric.schema, 0)


def test_recompute_without_archive_only_compacts_views(archive, store):
    earlier_ts = utc("2024-03-01T09:00")
    later_ts = utc("2024-03-01T10:00")
    import_items(
        store,
        (FRIDAY, "newer but smaller", 9, earlier_ts, 5),
        (FRIDAY, "newer but smaller", 4, later_ts, 2),
        (FRIDAY, "same second", 1, later_ts, 2),
        (FRIDAY, "same second", 3, later_ts, 3),
        (FRIDAY, "same second", 3, later_ts, 3),
    )
    report, row_counts = view_runs.recompute(archive, store)
    assert report == RunReport(files=0, lines=0, rejected=0)
    assert row_counts == {
        "batch_revenue_by_category": 0,
        "batch_top_items": 2,
        "batch_orders_per_hour": 0,
    }
    assert items(store) == [
        (FRIDAY, "newer but smaller", 4),
        (FRIDAY, "same second", 3),
    ]


def test_build_supersedes_future_dated_versions_without_deleting_keys(
    archive, root, store
):
    import_items(
        store,
        (FRIDAY, "i-1", 50, utc("2999-01-01"), 7),
        (FRIDAY, "i-9", 7, utc("2024-03-01"), 1),
    )
    add_archive_file(
        root, "2024-03-02 00", [make_order_json(), make_order_json(), "{}", "{}"]
    )
    for _ in range(2):
        assert view_runs.build(archive, store) == RunReport(
            files=1, lines=4, rejected=2
        )
        assert items(store) == [(FRIDAY, "i-1", 2), (FRIDAY, "i-9", 7)]
    assert rows(store.read(REJECTS_TABLE), "value", "reject_reason", "lines") == [
        ("{}", "missing_field", 2)
    ]


def test_strict_build_publishes_nothing_if_a_line_is_rejected(archive, root, store):
    add_archive_file(root, "2024-03-01 08", [make_order_json(), "{}"])
    with pytest.raises(view_runs.RejectedLinesError, match="1 of 2"):
        view_runs.build(archive, store, strict=True)
    assert not store.snapshot().tables


def test_crash_between_writes_leaves_all_views_unchanged(archive, root, store):
    add_archive_file(root, "2024-03-01 08", [make_order_json()])
    with crash(Commit, "append", on_call=5):
        view_runs.build(archive, store)
    assert all(versions_df.isEmpty() for versions_df in store.versions().values())


def test_refresh_reads_only_new_files_and_writes_only_affected_keys(
    archive, root, store
):
    processed_file = add_archive_file(
        root,
        "2024-03-01 08",
        [
            make_order_json(unit_price=2**53 + 1),
            make_order_json(item_id="i-2", unit_price=0),
        ],
    )
    view_runs.refresh(archive, store)
    corrupt_file(processed_file)
    add_archive_file(root, "2024-03-01 08", [make_order_json(unit_price=2)])
    with crash(FileSystem, "create_text"):
        view_runs.refresh(archive, store)
    assert view_runs.refresh(archive, store) == [
        RunReport(files=1, lines=1, rejected=0)
    ]
    assert view_runs.refresh(archive, store) == []
    versions = store.exact_versions()
    assert rows(versions[QUANTITY], "run_id", "item_id", "quantity") == [
        (1, "i-1", 1),
        (1, "i-2", 1),
        (2, "i-1", 2),
    ]
    assert rows(views.current(versions)[REVENUE], "revenue") == [(2**53 + 3,)]


def test_backfill_reads_only_partitions_containing_requested_days(archive, root, store):
    add_archive_file(root, "2024-03-01 08", [make_order_json()])
    add_archive_file(
        root,
        "2024-03-05 10",
        [make_order_json(), make_order_json(event_time=SATURDAY_EVENT_TIME)],
    )
    out_of_range_file = add_archive_file(
        root, "2024-03-02 09", [make_order_json(event_time=SATURDAY_EVENT_TIME)]
    )
    view_runs.build(archive, store)
    corrupt_file(out_of_range_file)
    import_items(
        store, *[(day, "i-1", 99, utc("2999-01-01"), 9) for day in (FRIDAY, SATURDAY)]
    )
    assert view_runs.backfill(archive, store, FRIDAY, FRIDAY).files == 2
    assert items(store) == [(FRIDAY, "i-1", 2), (SATURDAY, "i-1", 99)]


MAINTENANCE_JOBS = {
    "refresh": view_runs.refresh,
    "follow": lambda archive, store: start_incremental_view_updates(
        archive, store
    ).awaitTermination(),
    "backfill": lambda archive, store: view_runs.backfill(
        archive, store, FRIDAY, FRIDAY
    ),
}


@pytest.mark.parametrize(
    "keep_up", MAINTENANCE_JOBS.values(), ids=list(MAINTENANCE_JOBS)
)
def test_maintenance_matches_recompute_after_late_file_and_compaction(
    archive, root, store, tmp_path, keep_up
):
    add_archive_file(root, "2024-03-01 08", [make_order_json(quantity=2)])
    view_runs.build(archive, store)
    add_archive_file(root, "2024-03-09 08", [make_order_json(quantity=10)])
    keep_up(archive, store)
    assert items(store) == [(FRIDAY, "i-1", 12)]

    compacted_archive = Archive(archive.spark, str(tmp_path / "compacted"))
    archive_upkeep.compact(archive.lines(), compacted_archive)
    add_archive_file(
        tmp_path / "compacted", "2024-03-10 08", [make_order_json(quantity=100)]
    )
    keep_up(compacted_archive, store)
    assert items(store) == [(FRIDAY, "i-1", 112)]
    assert view_runs.refresh(compacted_archive, store) == []


def test_multi_run_refresh_lists_archive_once(archive, root, store):
    add_archive_file(
        root, "2024-03-01 08", [make_order_json(quantity=4, unit_price=2**62)]
    )
    view_runs.build(archive, store)
    for name in ("with blank%20.gz", "with[1]{2}.gz"):
        file = add_archive_file(root, "2024-03-01 09", [make_order_json(unit_price=1)])
        file.rename(file.with_name(name))
    with patch.object(archive, "_scan", wraps=archive._scan) as scan_spy:
        assert len(view_runs.refresh(archive, store, files_per_run=1)) == 2
    assert [len(call.args[2]) for call in scan_spy.call_args_list[1:]] == [1, 1]
    assert rows(
        views.current(store.exact_versions())[REVENUE], "revenue", "orders"
    ) == [(2**64 + 2, 3)]
    assert view_runs.refresh(archive, store) == []


def test_backfill_rejects_empty_date_range(archive, store):
    with pytest.raises(ValueError):
        view_runs.backfill(archive, store, SATURDAY, FRIDAY)


def test_incremental_updates_resume_from_build_recover_from_crash_and_compact(
    archive, root, store
):
    add_archive_file(
        root, "2024-03-01 08", [make_order_json(), make_order_json(item_id="i-2")]
    )
    view_runs.build(archive, store)
    add_archive_file(root, "2024-03-04 00", [make_order_json(quantity=10)])
    with crash(FileSystem, "create_text", after=True):
        start_incremental_view_updates(archive, store).awaitTermination()
    start_incremental_view_updates(archive, store, tidy_after=1).awaitTermination()
    assert rows(store.versions()[QUANTITY], "item_id", "quantity") == [
        ("i-1", 11),
        ("i-2", 1),
    ]
    assert view_runs.refresh(archive, store) == []


def test_handoff_counts_late_order_once_and_rejects_earlier_cutoff(spark, store):
    events = [
        make_event("08:00:00"),
        make_event("08:00:00", arrival="12:00:00", quantity=2),
    ]
    valid_df = orders.filter_valid(make_df(spark, ORDER_EVENT_SCHEMA, events))
    handoff.run_batch_until(valid_df, store, utc("2024-03-01T12:00"))
    metrics_df = handoff.metrics_after_handoff(valid_df, store).filter(
        "metric = 'quantity'"
    )
    assert rows(metrics_df, "batch_value", "speed_value", "value") == [(1, 2, 3)]
    with pytest.raises(ValueError):
        handoff.run_batch_until(valid_df, store, utc("2024-03-01T11:00"))
