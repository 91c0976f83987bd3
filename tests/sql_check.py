"""Helpers for running DuckDB SQL on a directory of Parquet tables and checking query results against it."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa

from tillstream.plans.statements import expand_includes, load_sql


def run_sql(statement: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(expand_includes(statement)).to_arrow_table()


def sql_rows(statement: str, data_dir: str, **extra_tables: pa.Table) -> list[tuple]:
    return list(
        zip(
            *[
                column.to_pylist()
                for column in run_sql(statement, data_dir, **extra_tables).columns
            ]
        )
    )


def assert_matches_sql(actual: pa.Table, query: Callable, data_dir: str) -> None:
    expected = run_sql(load_sql(query), data_dir)
    assert actual.schema.names == expected.schema.names
    assert [_normalize_type(dtype) for dtype in actual.schema.types] == [
        _normalize_type(dtype) for dtype in expected.schema.types
    ]
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:5]}; missing: {list(expected_rows - actual_rows)[:5]}"


def _normalize_type(dtype: pa.DataType) -> object:
    """Normalize an Arrow type for comparison, ignoring nullability, list item names and time zone names."""
    if pa.types.is_list(dtype):
        return [_normalize_type(dtype.value_type)]
    if pa.types.is_struct(dtype):
        return [(field.name, _normalize_type(field.type)) for field in dtype]
    return "instant" if pa.types.is_timestamp(dtype) and dtype.tz else str(dtype)


def _to_multiset(table: pa.Table) -> Counter:
    columns = [
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return Counter(
        zip(*[[_hashable(value) for value in column.to_pylist()] for column in columns])
    )


def _hashable(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_hashable, value)) if isinstance(value, list) else value
