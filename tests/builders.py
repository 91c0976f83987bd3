"""Helpers for building small test inputs and inspecting results."""

from __future__ import annotations

import gzip
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from typing import Any
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.schema import MESSAGE_SCHEMA

Record = Mapping[str, Any] | Sequence[Any]


def utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


def order(**overrides: Any) -> dict[str, Any]:
    """Build a valid synthetic order, with `overrides` replacing or adding fields."""
    return {
        "order_id": "o-000000000001",
        "user_id": "u-1",
        "item_id": "i-1",
        "category": "meal",
        "quantity": 1,
        "unit_price": 100,
        "event_time": "2024-03-01T08:00:00Z",
        **overrides,
    }


def make_order_json(**overrides: Any) -> str:
    """Build an `order` and serialise it as a JSON message."""
    return json.dumps(order(**overrides))


def make_event(
    clock: str, arrival: str | None = None, **overrides: Any
) -> dict[str, Any]:
    """Build a typed order event on 2024-03-01 with event time `clock` and arrival time `arrival` (default `clock`)."""
    timestamps = {
        "event_time": f"2024-03-01T{clock}Z",
        "arrival_ts": utc(f"2024-03-01T{arrival or clock}"),
    }
    return order(**{**timestamps, **overrides})


def make_arrow_table(schema: StructType, records: Iterable[Record]) -> pa.Table:
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, records: Iterable[Record]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as tuples, sorted with nulls last. Timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(records: Iterable[Sequence[Any]]) -> list[tuple]:
    return sorted(
        map(tuple, records),
        key=lambda record: [(value is None, value) for value in record],
    )


def add_parquet_file(
    directory: Path, schema: StructType, records: Iterable[Record]
) -> None:
    """Atomically add a Parquet file to a directory, so a running stream never reads a partial file."""
    directory.mkdir(parents=True, exist_ok=True)
    temp_path = directory / "_draft"
    pq.write_table(make_arrow_table(schema, records), temp_path)
    temp_path.rename(directory / f"{uuid.uuid4().hex}.parquet")


def send_messages(topic_dir: Path, *messages: tuple[str, str | None]) -> None:
    """Append `(arrival, value)` messages to partition 0 of a file-backed topic."""
    start_offset = sum(
        pq.read_metadata(path).num_rows for path in topic_dir.glob("*.parquet")
    )
    add_parquet_file(
        topic_dir,
        MESSAGE_SCHEMA,
        [
            (0, offset, utc(arrival), value)
            for offset, (arrival, value) in enumerate(messages, start_offset)
        ],
    )


def add_archive_file(root: Path, partition: str, lines: Iterable[str]) -> Path:
    """Write a gzip file to an archive partition, given as `yyyy-MM-dd HH`, simulating an external writer."""
    dt, hour = partition.split()
    path = (
        root
        / "orders"
        / f"dt={dt}"
        / f"hour={hour}"
        / f"part-{uuid.uuid4().hex[:8]}.jsonl.gz"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    return path


@contextmanager
def crash(
    owner: type, method: str, *, after: bool = False, on_call: int = 1
) -> Iterator[None]:
    """Inject a failure before or after call number `on_call` of a method, and assert that the block raises it."""
    original, calls = getattr(owner, method), []

    def inject_failure(*args: Any, **kwargs: Any) -> Any:
        calls.append(args)
        if len(calls) != on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise OSError("simulated crash")

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield
