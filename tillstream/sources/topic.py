"""The order topic, backed by either Kafka or a directory of Parquet files.

Both backends return messages as `(topic_partition, topic_offset, arrival_ts, value)`.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import timestamp_lit, to_micros
from tillstream.operators.consumers import PartitionOffsets, is_unread
from tillstream.schema import MESSAGE_SCHEMA
from tillstream.sources.files import FileSystem
from tillstream.sources.tables import stream_parquet

KAFKA_FORMAT = "kafka"

_KAFKA_EARLIEST = -2
_ROW_NUMBER_MASK = (1 << 33) - 1


class Topic(Protocol):
    """Interface for publishing and consuming messages."""

    def publish(self, df: DataFrame) -> None:
        """Publish each row's `value` as a message without a key."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(
        self,
        spark: SparkSession,
        since: datetime | None = None,
        positions: PartitionOffsets | None = None,
    ) -> DataFrame:
        """Stream messages from the beginning, from an arrival time, or from per-partition offsets.

        Partitions missing from `positions` are read from the earliest offset.
        """


def open_topic(address: str) -> Topic:
    """Open the topic at `kafka://host:port[,host:port]/name[?option=value]` or `directory[?batch_bytes=number]`."""
    location, _, query = address.partition("?")
    url = urlsplit(location)
    options = dict(parse_qsl(query))
    if url.scheme != "kafka":
        return FolderTopic(
            location, **{name: int(value) for name, value in options.items()}
        )
    num_partitions = options.pop("partitions", None)
    return KafkaTopic(
        url.netloc,
        url.path.lstrip("/"),
        int(num_partitions) if num_partitions else None,
        options,
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files at or under `path`. `batch_bytes` limits the micro-batch size."""

    path: str
    batch_bytes: int | None = None

    def publish(self, df: DataFrame) -> None:
        """Append messages without a shuffle: each task writes one partition, starting after the topic's max offset."""
        spark = df.sparkSession
        FileSystem(spark, self.path).make_folder(self.path)
        next_offset = self.read(spark).agg(F.max("topic_offset") + 1).first()[0] or 0
        df.select(
            F.spark_partition_id().cast("long").alias("topic_partition"),
            (
                F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
                + next_offset
            ).alias("topic_offset"),
            F.current_timestamp().alias("arrival_ts"),
            "value",
        ).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the directory."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(
        self,
        spark: SparkSession,
        since: datetime | None = None,
        positions: PartitionOffsets | None = None,
    ) -> DataFrame:
        """Stream messages as files arrive in the directory."""
        return _filter_from_start_position(
            stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.batch_bytes),
            since,
            positions,
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic accessed through Spark's Kafka connector. `options` are passed through unchanged.

    Seeking requires an offset for every partition, so a stream can only seek to `positions` if the partition
    count, `partitions`, is set. Otherwise, earlier messages are read and filtered out.
    """

    brokers: str
    name: str
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, df: DataFrame) -> None:
        """Publish each row's `value` with at-least-once delivery: a retried task resends its messages."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }
        df.select("value").write.format(KAFKA_FORMAT).options(**options).save(
            mode="append"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages."""
        return self.to_messages(
            spark.read.format(KAFKA_FORMAT).options(**self.read_options()).load()
        )

    def stream(
        self,
        spark: SparkSession,
        since: datetime | None = None,
        positions: PartitionOffsets | None = None,
    ) -> DataFrame:
        """Stream the topic. The start position applies to a query's first run; restarts resume from its checkpoint."""
        records = (
            spark.readStream.format(KAFKA_FORMAT)
            .options(**self.read_options(since, positions))
            .load()
        )
        return _filter_from_start_position(self.to_messages(records), since, positions)

    def read_options(
        self, since: datetime | None = None, positions: PartitionOffsets | None = None
    ) -> dict[str, str]:
        """Build the connector options for reading from the given start position."""
        start_options = {"startingOffsets": "earliest"}
        if positions and self.partitions:
            offsets = {
                partition: positions.get(partition, _KAFKA_EARLIEST)
                for partition in range(self.partitions)
            }
            start_options = {"startingOffsets": json.dumps({self.name: offsets})}
        elif since is not None:
            start_options = {
                "startingTimestamp": str(to_micros(since) // 1000),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            **start_options,
            **self.options,
        }

    @staticmethod
    def to_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to the common message schema.

        Unless the topic uses `LogAppendTime`, record timestamps are set by the producer. Jobs use arrival time
        as their clock, so future timestamps are capped at the current time.
        """
        return records.select(
            F.col("partition").cast("long").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            F.least("timestamp", F.current_timestamp()).alias("arrival_ts"),
            F.col("value").cast("string"),
        )


def _filter_from_start_position(
    messages: DataFrame, since: datetime | None, positions: PartitionOffsets | None
) -> DataFrame:
    if since is not None:
        messages = messages.filter(F.col("arrival_ts") >= timestamp_lit(since))
    return messages.filter(is_unread(positions)) if positions else messages
