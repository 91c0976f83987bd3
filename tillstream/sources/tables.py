"""Readers for the input tables in a data directory, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.operators import orders
from tillstream.schema import (
    COUNTER_SCHEMA,
    MESSAGE_SCHEMA,
    METRICS,
    ORDER_EVENT_SCHEMA,
    ORDERS,
    QUANTITY,
    REVENUE,
    Metric,
    Views,
    struct_of,
)

VERSION_TABLES = {
    REVENUE: "revenue_versions",
    QUANTITY: "item_versions",
    ORDERS: "hour_versions",
}

SCHEMAS = {
    "order_events": ORDER_EVENT_SCHEMA,
    "order_messages": MESSAGE_SCHEMA,
    "archive_lines": struct_of(
        file_name="string", line_no="long", dt="string", hour="string", value="string"
    ),
    "consumer_offsets": struct_of(
        group_id="string",
        topic_partition="long",
        next_offset="long",
        committed_at="timestamp",
    ),
    "counter_log": COUNTER_SCHEMA,
    "metric_requests": struct_of(
        request_id="long",
        requested_at="timestamp",
        route="string",
        day_param="string",
        limit_param="string",
    ),
    **{table: metric.schema for metric, table in VERSION_TABLES.items()},
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `order_events` rows that are valid for metrics, adding `day`, `hour` and `amount`."""
    return orders.filter_valid(read_table(spark, data_dir, "order_events"))


def read_versions(spark: SparkSession, data_dir: str, *metrics: Metric) -> Views:
    """Read the stored view versions for the given metrics, defaulting to all three."""
    return {
        metric: read_table(spark, data_dir, VERSION_TABLES[metric])
        for metric in metrics or METRICS
    }


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or files as they arrive anywhere under a directory."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The streaming file source rejects a single-file path, but accepts a glob that matches only that path.
    return reader.parquet(f"{parent}{separator}{{{name}}}")
