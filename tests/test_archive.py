import gzip
import json
from collections import Counter
from datetime import timedelta
from unittest.mock import patch

import pytest

from tests.builders import (
    add_archive_file,
    crash,
    make_df,
    make_order_json,
    rows,
    send_messages,
    utc,
)
from tests.sql_check import sql_rows
from tillstream.functions.clock import to_utc
from tillstream.jobs import archive_upkeep
from tillstream.plans.archive.queries import compact_archive
from tillstream.plans.ingest.queries import (
    archive_flush_by_clock,
    archive_orders_stream,
)
from tillstream.sources.archive import Archive
from tillstream.sources.files import FileSystem
from tillstream.sources.store import REJECTS_TABLE, Store
from tillstream.sources.tables import SCHEMAS, read_table
from tillstream.sources.topic import FolderTopic
from tillstream.streaming.archiver import Archiver
from tillstream.streaming.runner import running


@pytest.fixture
def topic(tmp_path):
    return tmp_path / "topic"


@pytest.fixture
def root(tmp_path):
    return tmp_path / "archive"


@pytest.fixture
def archive(spark, root):
    return Archive(spark, str(root))


def catch_up(archive, topic, take_over=None):
    archiver = Archiver(archive)
    archiver.start(
        FolderTopic(str(topic)), interval=None, take_over=take_over
    ).awaitTermination()
    return archiver


def read_archive_files(root):
    return {
        file: gzip.decompress(file.read_bytes()).decode()
        for file in root.glob("orders/dt=*/hour=*/*.gz")
    }


def canonical(text):
    return json.dumps(json.loads(text), sort_keys=True)


def test_all_json_messages_are_archived_by_arrival_time(spark, awkward_dir):
    statement = "SELECT dt, hour, value, value ->> 'order_id', value ->> 'event_time' FROM {{json_messages}}"
    archived = rows(archive_orders_stream(spark, awkward_dir))
    sent = sql_rows(statement, awkward_dir)
    assert Counter(
        (dt, hour, canonical(text), *ids) for dt, hour, text, *ids in archived
    ) == Counter((dt, hour, canonical(text), *ids) for dt, hour, text, *ids in sent)


def test_processing_time_flushes_write_backlog_to_current_hour(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("tillstream.sources.replay.BYTES_PER_TASK", 1)
    start_time = to_utc()
    archived = rows(
        archive_flush_by_clock(spark, awkward_dir, timedelta(seconds=1)),
        "dt",
        "hour",
        "line",
    )
    sent = sql_rows("SELECT value FROM {{json_messages}}", awkward_dir)
    assert {f"{dt} {hour}" for dt, hour, _ in archived} <= {
        f"{ts:%Y-%m-%d %H}" for ts in (start_time, to_utc())
    }
    assert Counter(canonical(text) for *_, text in archived) == Counter(
        canonical(text) for (text,) in sent
    )


def test_partitions_by_flush_hour_and_writes_no_file_for_empty_flush(
    archive, root, topic
):
    flush_times = iter(
        ["2024-03-01T23:59:59", "2024-03-02T00:00:59", "2024-03-02T01:00:59"]
    )
    archiver = Archiver(
        archive, folder_by="flush", clock=lambda: utc(next(flush_times))
    )
    with running(
        archiver.start(FolderTopic(str(topic)), timedelta(milliseconds=200))
    ) as query:
        for value in ("1", "2", "till offline"):
            send_messages(topic, ("2024-03-01T08:00", value))
            query.processAllAvailable()
    assert rows(archive.lines(), "dt", "hour", "value") == [
        ("2024-03-01", "23", "1"),
        ("2024-03-02", "00", "2"),
    ]
    assert (len(read_archive_files(root)), archiver.handled()) == (2, 3)


def test_empty_partition_directories_read_as_empty_archive(archive, root):
    (root / "orders" / "dt=2024-03-01" / "hour=08").mkdir(parents=True)
    assert (archive.lines().count(), archive.files().count()) == (0, 0)


def test_non_json_messages_are_quarantined_and_not_archived(archive, root, topic):
    send_messages(
        topic,
        ("2024-03-01T08:00", "till offline"),
        ("2024-03-01T08:00", None),
        ("2024-03-01T08:00", ""),
    )
    archiver = catch_up(archive, topic)
    assert read_archive_files(root) == {}
    assert rows(archiver.quarantine(), "topic_offset", "value") == [
        (0, "till offline"),
        (1, None),
        (2, ""),
    ]
    assert archiver.positions() == {0: 3}


@pytest.mark.parametrize(
    "step",
    [
        {"owner": Archive, "method": "stage", "after": True},
        {"owner": Archive, "method": "admit"},
        {"owner": FileSystem, "method": "move", "on_call": 3},
        {"owner": Archive, "method": "admit", "after": True},
    ],
    ids=[
        "before the commit",
        "before moving files in",
        "half-way through the move",
        "before saving progress",
    ],
)
def test_messages_are_archived_exactly_once_after_crash(archive, root, topic, step):
    send_messages(topic, ("2024-03-01T08:00", "1"))
    catch_up(archive, topic)
    committed_files = read_archive_files(root)
    send_messages(topic, ("2024-03-01T08:30", "1"), ("2024-03-02T00:00", "2"))
    with crash(**step):
        catch_up(archive, topic)
    assert catch_up(archive, topic).positions() == {0: 3}
    assert rows(archive.lines(), "dt", "hour", "value") == [
        ("2024-03-01", "08", "1")
    ] * 2 + [("2024-03-02", "00", "2")]
    assert committed_files.items() <= read_archive_files(root).items()


def test_starting_offsets_apply_only_to_first_run(archive, topic):
    send_messages(topic, ("2024-03-01T08:00", "0"), ("2024-03-01T08:00", "1"))
    catch_up(archive, topic, take_over={0: 1})
    send_messages(topic, ("2024-03-01T08:00", "2"))
    catch_up(archive, topic, take_over={0: 99})
    assert rows(archive.lines(), "value") == [("1",), ("2",)]


def test_compaction_splits_skewed_partition_of_identical_lines_across_files(
    spark, archive
):
    lines = [
        ("a", line_no, "2024-03-01", "12" if line_no else "03", "{}")
        for line_no in range(1001)
    ]
    report_df = archive_upkeep.compact(
        make_df(spark, SCHEMAS["archive_lines"], lines), archive, lines_per_file=100
    )
    (_, off_peak_files, off_peak_lines), (_, peak_files, peak_lines) = rows(
        report_df, "hour", "files_after", "line_count"
    )
    assert (off_peak_files, off_peak_lines, peak_lines) == (1, 1, 1000)
    assert 3 < peak_files <= 10


def test_compaction_preserves_lines_and_their_partitions(spark, archive, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "archive_lines")
    archive_upkeep.compact(lines_df, archive)
    assert rows(archive.lines(), "dt", "hour", "value") == rows(
        lines_df, "dt", "hour", "value"
    )
    with pytest.raises(FileExistsError):
        archive_upkeep.compact(lines_df, archive)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_compaction_reports_stats_per_partition(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statement = """
        SELECT dt, hour, count(DISTINCT file_name), 1, count(*), sum(strlen(value)) FROM archive_lines GROUP BY dt, hour
    """
    assert rows(compact_archive(spark, data_dir)) == sorted(
        sql_rows(statement, data_dir)
    )


def test_compaction_with_data_loss_is_not_published(spark, archive, root):
    lines_df = make_df(
        spark,
        SCHEMAS["archive_lines"],
        [("a", line_no, "2024-03-01", "12", "{}") for line_no in (1, 2)],
    )
    incomplete_staging = archive.stage(lines_df.filter("line_no = 1"))
    with patch.object(archive, "stage", return_value=incomplete_staging), pytest.raises(
        archive_upkeep.CompactionError
    ):
        archive_upkeep.compact(lines_df, archive)
    assert read_archive_files(root) == {}


def test_order_table_and_rejects_account_for_every_line(spark, archive, root, tmp_path):
    add_archive_file(
        root,
        "2024-03-02 00",
        [make_order_json(hour=5, amount=1), make_order_json(), "{}"],
    )
    store = Store(spark, str(tmp_path / "orders"))
    archive_upkeep.write_order_table(archive, store)
    orders_df = archive_upkeep.read_order_table(store)
    assert (
        rows(orders_df, "hour", "amount", "archive_dt", "archive_hour")
        == [(8, 100, "2024-03-02", "00")] * 2
    )
    assert rows(store.read(REJECTS_TABLE), "value", "reject_reason") == [
        ("{}", "missing_field")
    ]
