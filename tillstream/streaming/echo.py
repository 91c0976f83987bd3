"""Pass-through job for monitoring the order stream or mirroring it to another sink."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.streaming.runner import build_stream_writer


def start_echo(
    messages: DataFrame,
    checkpoint: str,
    sink: str = "console",
    options: Mapping[str, str] | None = None,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Write every message unchanged to any Spark sink, such as `console`, `parquet` or `kafka`."""
    return (
        build_stream_writer(messages, checkpoint, interval)
        .format(sink)
        .options(**(options or {}))
        .start()
    )
