from datetime import timedelta

import pytest

from tests.builders import crash, rows, send_messages, utc
from tillstream import cli
from tillstream.sources.archive import Archive
from tillstream.sources.topic import FolderTopic
from tillstream.streaming.periodic_archiver import PeriodicArchiver


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


def test_each_flush_writes_one_file_across_micro_batches_and_crashes(archive, tmp_path):
    archiver = PeriodicArchiver(archive)
    topic_dir = tmp_path / "topic"

    def send_and_archive(*messages):
        send_messages(topic_dir, *messages)
        archiver.start(FolderTopic(str(topic_dir)), interval=None).awaitTermination()

    send_and_archive(
        ("2024-03-01T23:57:10", "till offline"),
        ("2024-03-01T23:58:59", "1"),
        ("2024-03-01T23:59:00", "null"),
    )
    assert archiver.positions() == {0: 2}
    send_and_archive(
        ("2024-03-01T23:59:50", "null"),
        ("2024-03-01T23:58:30", '"late"'),
        ("2024-03-02T00:00:00", "2"),
    )
    with crash(Archive, "admit", on_call=2):
        archiver.finish()
    archiver.finish()
    assert rows(archiver.flushes()) == [
        (utc("2024-03-01T23:59"), "2024-03-01", "23", 1),
        (utc("2024-03-02T00:00"), "2024-03-02", "00", 3),
        (utc("2024-03-02T00:01"), "2024-03-02", "00", 1),
    ]
    assert rows(archiver.quarantine(), "topic_offset", "value") == [(0, "till offline")]
    assert (archiver.positions(), archiver.handled()) == ({0: 6}, 6)


def test_flush_period_need_not_divide_an_hour_but_cannot_change(archive, tmp_path):
    send_messages(
        tmp_path / "topic",
        *[
            (f"1970-01-01T{time_of_day}", "1")
            for time_of_day in ("00:45", "00:51", "01:10", "01:20")
        ],
    )
    cli.main(
        f"write-flushes --topic {tmp_path}/topic --archive {archive.root} --interval 1500 --once".split()
    )
    flushes = rows(
        PeriodicArchiver(archive, timedelta(minutes=25)).flushes(),
        "flush_at",
        "line_count",
    )
    assert [(f"{flush_at:%H:%M}", line_count) for flush_at, line_count in flushes] == [
        ("00:50", 1),
        ("01:15", 2),
        ("01:40", 1),
    ]
    with pytest.raises(ValueError, match="period"):
        PeriodicArchiver(archive)
