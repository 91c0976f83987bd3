import json
import uuid
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.builders import make_df, rows, utc
from tillstream.functions.clock import to_utc
from tillstream.operators import consumers
from tillstream.plans.ingest.queries import publish_orders
from tillstream.schema import MESSAGE_SCHEMA, ORDER_FIELDS
from tillstream.sources.tables import SCHEMAS, read_table
from tillstream.sources.topic import FolderTopic, KafkaTopic, open_topic
from tillstream.streaming.runner import running

NOON = utc("2024-03-01T12:00")
LATER = utc("2024-03-01T12:01")
FAR_AHEAD = utc("2200-01-01")


def test_published_orders_round_trip(spark, awkward_dir):
    published_df = publish_orders(spark, awkward_dir)
    assert rows(published_df, *ORDER_FIELDS) == rows(
        read_table(spark, awkward_dir, "order_events"), *ORDER_FIELDS
    )
    for value, *fields in rows(published_df):
        assert "\n" not in value
        assert list(json.loads(value).items()) == list(zip(ORDER_FIELDS, fields))


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    values_df = spark.range(20).select(F.lit("{}").alias("value"))
    topic.publish(values_df)
    topic.publish(values_df)
    assert len(set(rows(topic.read(spark), "topic_partition", "topic_offset"))) == 40


def test_open_topic_parses_folder_and_kafka_uris():
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    assert open_topic("hdfs:///topic?batch_bytes=1000") == FolderTopic(
        "hdfs:///topic", 1000
    )
    assert open_topic(
        "kafka://a:9092,b:9092/orders?partitions=3&maxOffsetsPerTrigger=10"
    ) == KafkaTopic("a:9092,b:9092", "orders", 3, {"maxOffsetsPerTrigger": "10"})


def test_kafka_read_options_set_starting_offsets_or_timestamp():
    topic = KafkaTopic("a:9092", "orders", partitions=2)
    assert topic.read_options()["startingOffsets"] == "earliest"
    assert topic.read_options(since=NOON)["startingTimestamp"] == "1709294400000"
    assert json.loads(topic.read_options(positions={1: 7})["startingOffsets"]) == {
        "orders": {"0": -2, "1": 7}
    }


@pytest.fixture(scope="module")
def with_connector(spark):
    """Yield a session with a fake Kafka connector that serves three records; the first contains the topic name.

    Produced records are written, along with the writer options, to files in the `outbox` directory.
    """

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, records):
            for record in records:
                Path(self.options["outbox"], uuid.uuid4().hex).write_text(
                    json.dumps(self.options | record.asDict())
                )
            return WriterCommitMessage()

    class FakeKafkaReader(DataSourceReader, SimpleDataSourceStreamReader):
        def __init__(self, topic):
            self.records = [
                (1, 7, NOON, topic.encode()),
                (1, 8, LATER, None),
                (2, 0, FAR_AHEAD, b"{}"),
            ]

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            if not isinstance(start, dict):
                return iter(self.records)
            return iter(self.records[start["next"] :]), {"next": len(self.records)}

    class FakeKafkaConnector(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "partition int, offset long, timestamp timestamp, value binary"

        def reader(self, schema):
            return FakeKafkaReader(self.options["subscribe"])

        simpleStreamReader = reader

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

    spark.dataSource.register(FakeKafkaConnector)
    with patch("tillstream.sources.topic.KAFKA_FORMAT", FakeKafkaConnector.name()):
        yield spark


def test_each_value_is_produced_to_kafka_without_a_key(with_connector, tmp_path):
    messages_df = make_df(
        with_connector, MESSAGE_SCHEMA, [(0, 1, NOON, "{}"), (0, 2, NOON, "{}")]
    )
    KafkaTopic("a:9092", "orders", options={"outbox": str(tmp_path)}).publish(
        messages_df
    )
    expected = {
        "kafka.bootstrap.servers": "a:9092",
        "topic": "orders",
        "outbox": str(tmp_path),
        "value": "{}",
    }
    assert [json.loads(file.read_text()) for file in tmp_path.iterdir()] == [
        expected
    ] * 2


def test_kafka_read_returns_message_schema_and_clamps_future_timestamps(with_connector):
    messages_df = KafkaTopic("a:9092", "café").read(with_connector)
    *past_rows, (_, _, clamped_ts, _) = rows(messages_df)
    assert messages_df.dtypes == make_df(with_connector, MESSAGE_SCHEMA, []).dtypes
    assert past_rows == [(1, 7, NOON, "café"), (1, 8, LATER, None)]
    assert clamped_ts <= to_utc()


def test_kafka_stream_skips_records_before_starting_offsets(with_connector):
    messages_df = KafkaTopic("a:9092", "orders").stream(
        with_connector, positions={1: 8}
    )
    with running(
        messages_df.writeStream.format("memory").queryName("from_kafka").start()
    ) as query:
        query.processAllAvailable()
    assert rows(
        with_connector.table("from_kafka"), "topic_partition", "topic_offset"
    ) == [(1, 8), (2, 0)]


def test_latest_committed_offset_is_used_even_if_it_rewinds_the_consumer(spark):
    commits = [
        ("me", 0, 9, NOON),
        ("me", 0, 4, LATER),
        ("me", 1, 2, NOON),
        ("me", 1, 3, NOON),
        ("other", 2, 8, LATER),
    ]
    assert consumers.get_committed_offsets(
        make_df(spark, SCHEMAS["consumer_offsets"], commits), "me"
    ) == {0: 4, 1: 3}


def test_consumer_lag_distinguishes_pending_from_lost_messages(spark):
    retained_messages = [
        (partition, offset, arrival_ts, "{}")
        for partition in range(4)
        for offset, arrival_ts in ((10, NOON), (11, LATER))
    ]
    assert rows(
        consumers.compute_lag(
            make_df(spark, MESSAGE_SCHEMA, retained_messages),
            {0: 12, 1: 11, 2: 7, 4: 5},
        )
    ) == [
        (0, 12, 12, 0, None, 0),
        (1, 11, 12, 1, LATER, 0),
        (2, 7, 12, 2, NOON, 3),
        (3, None, 12, 2, NOON, 0),
        (4, 5, None, 0, None, None),
    ]
