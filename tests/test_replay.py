import math

import pytest

from tests.builders import add_parquet_file, make_event, make_df, rows, utc
from tillstream.schema import ORDER_EVENT_SCHEMA
from tillstream.sources import replay
from tillstream.streaming.runner import build_stream_writer
from tillstream.workspace import SHUFFLE_PARTITIONS_CONF_KEY

EVENTS = [make_event(f"{i * 7 % 24:02d}:00:00") for i in range(100)]


def test_large_table_is_split_by_batch_size_and_stop_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        replay,
        "ROWS_PER_CORE",
        math.ceil(len(EVENTS) / spark.sparkContext.defaultParallelism) / 4,
    )
    events_df = make_df(spark, ORDER_EVENT_SCHEMA, EVENTS)
    batches = []
    source = replay.Replay(events_df, stop=utc("2024-03-01T20:00"))
    writer = build_stream_writer(source.stream(), str(tmp_path), None)
    writer.foreachBatch(
        lambda batch_df, _: batches.append(rows(batch_df, "arrival_ts"))
    )

    source.run_to_stop(lambda: writer.start().awaitTermination())
    assert (len(batches), batches[-1][-1]) == (4, (utc("2024-03-01T19:00"),))
    source.run(lambda: writer.start().awaitTermination())
    assert sum(batches, []) == rows(events_df, "arrival_ts")
    assert all(
        prev_batch[-1] < next_batch[0]
        for prev_batch, next_batch in zip(batches, batches[1:])
    )


@pytest.mark.parametrize("files", [1, 6])
def test_small_table_replays_in_multiple_batches_with_few_state_partitions(
    spark, configure, tmp_path, files
):
    configure(SHUFFLE_PARTITIONS_CONF_KEY, 5000)
    for file_index in range(files):
        add_parquet_file(
            tmp_path / "events", ORDER_EVENT_SCHEMA, EVENTS[file_index::files]
        )
    queries = []

    def start_query(events_df):
        writer = build_stream_writer(
            events_df.groupBy("item_id").count(), str(tmp_path / "progress"), None
        )
        queries.append(writer.outputMode("update").format("noop").start())
        return queries[-1]

    replay.replay_table(
        spark,
        str(tmp_path / "events"),
        ORDER_EVENT_SCHEMA,
        start_query,
        in_arrival_order=False,
    )
    batches = [progress for query in queries for progress in query.recentProgress]
    assert len(batches) >= replay.MIN_SLICES
    assert sum(batch.numInputRows for batch in batches) == len(EVENTS)
    assert (
        batches[0].stateOperators[0].numShufflePartitions
        == spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get(SHUFFLE_PARTITIONS_CONF_KEY) == "5000"
