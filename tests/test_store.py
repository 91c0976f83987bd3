import pytest

from tests.builders import make_df, rows
from tillstream.schema import struct_of
from tillstream.sources.store import ConcurrentWriteError, Store

NUMBER_SCHEMA = struct_of(number="long")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def make_numbers_df(store, *values):
    return make_df(store.spark, NUMBER_SCHEMA, [[value] for value in values])


def test_missing_table_reads_as_empty_only_with_explicit_schema(store):
    assert store.read("a", NUMBER_SCHEMA).schema == NUMBER_SCHEMA
    assert store.read("a", NUMBER_SCHEMA).isEmpty()
    with pytest.raises(LookupError):
        store.read("a")


def test_multi_table_commit_is_atomic(store):
    with store.commit() as commit:
        commit.append("a", make_numbers_df(store, 1))
        commit.append("b", make_numbers_df(store, 2))
        assert not store.snapshot().tables
        assert rows(commit.read("a")) == [(1,)]
    reader = Store(store.spark, store.root)
    assert (rows(reader.read("a")), rows(reader.read("b"))) == ([(1,)], [(2,)])


def test_failed_commit_is_not_visible_and_can_be_retried(store):
    with pytest.raises(OSError), store.commit() as commit:
        commit.append("a", make_numbers_df(store, 1))
        raise OSError
    with store.commit() as commit:
        commit.append("a", make_numbers_df(store, 1))
    assert rows(store.read("a")) == [(1,)]


def test_reader_keeps_its_snapshot_when_table_is_replaced(store):
    for value in (1, 2):
        with store.commit() as commit:
            commit.append("a", make_numbers_df(store, value))
    old_df = store.read("a")
    old_folders = store.snapshot().folders("a")
    with store.commit() as commit:
        commit.replace("a", commit.before.read("a").filter("number > 1"))
        assert store.superseded_folders() == []
    assert (rows(old_df), rows(store.read("a"))) == ([(1,), (2,)], [(2,)])
    assert store.superseded_folders() == old_folders


def test_second_concurrent_commit_is_rejected(store):
    with pytest.raises(ConcurrentWriteError), store.commit() as slow_commit:
        slow_commit.notes["writer"] = "slower"
        with Store(store.spark, store.root).commit() as fast_commit:
            fast_commit.notes["writer"] = "faster"
    assert store.snapshot().notes == {"writer": "faster"}


def test_pinned_setting_cannot_change(store):
    store.pin(limit=5)
    store.pin(limit=5)
    with pytest.raises(ValueError, match="limit=5, not 3"):
        store.pin(limit=3)
    assert store.snapshot().number == 1


def test_new_reader_finds_latest_commit(store):
    for number in range(1, 21):
        with store.commit() as commit:
            commit.notes["number"] = number
        assert Store(store.spark, store.root).snapshot().notes == {"number": number}


def test_table_with_many_commits_is_read_from_one_manifest_and_few_folders(
    store, monkeypatch
):
    monkeypatch.setattr("tillstream.sources.store.FOLDERS_PER_MERGE", 3)
    for value in range(30):
        with store.commit() as commit:
            commit.append("a", make_numbers_df(store, value))
    reader = Store(store.spark, store.root)
    assert rows(reader.read("a")) == [(value,) for value in range(30)]
    assert (
        len(reader.snapshot().folders("a")),
        reader.manifest.cache_info().misses,
    ) == (4, 1)
