"""A directory of Parquet tables with atomic multi-table commits.

Spark writes the data files; this module only controls when they become visible. Each commit writes to new
directories, `<table>/commit=<id>`, and then creates a small numbered manifest, `_commits/<number>.json`.
The latest manifest lists all active directories, so a failed commit is never visible and can be retried.
Files are never modified or deleted, so a DataFrame read from a store remains valid after later commits.

A store supports a single writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.operators.frames import empty
from tillstream.sources.files import FileSystem

REJECTS_TABLE = "rejects"

# Tiered compaction merges this many directories of the same level into one. The directory count and write
# amplification then grow logarithmically with the number of commits.
FOLDERS_PER_MERGE = 16

_MANIFEST_CACHE_SIZE = 8

Reducer = Callable[[DataFrame], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the store while a commit was being prepared."""


class Store:
    """The tables under `root`. A missing directory is treated as an empty store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._last_seen = 0
        self.manifest = lru_cache(_MANIFEST_CACHE_SIZE)(self._read_manifest)

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, using exponential search to avoid listing all manifests."""
        number, step = self._last_seen, 1
        while step:
            if self._files.exists(self._manifest_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._last_seen = number
        return Snapshot(self, number)

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table from the latest snapshot; see `Snapshot.read`."""
        return self.snapshot().read(table, schema)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Atomically commit all writes in the block, unless it raises or makes no changes."""
        commit = Commit(self, self.snapshot())
        yield commit
        if commit.tables != commit.before.tables or commit.notes != commit.before.notes:
            manifest = {"tables": commit.tables, "notes": commit.notes}
            try:
                self._files.create_text(
                    self._manifest_path(commit.number), json.dumps(manifest)
                )
            except FileExistsError as error:
                raise ConcurrentWriteError(
                    f"{self.root} was changed by another writer"
                ) from error

    def pin(self, **settings: Any) -> None:
        """Record the settings that a job's stored state depends on. Raises `ValueError` if any have changed."""
        with self.commit() as commit:
            for name, value in settings.items():
                if commit.notes.setdefault(name, value) != value:
                    raise ValueError(
                        f"{self.root} was started with {name}={commit.notes[name]}, not {value}"
                    )

    def superseded_folders(self) -> list[str]:
        """List directories from past commits that the latest snapshot does not reference, for retention cleanup."""
        snapshot = self.snapshot()
        unreferenced_dirs = []
        for table in snapshot.tables:
            names = self._files.names(f"{self.root}/{table}")
            candidate_dirs = {
                f"{self.root}/{table}/{name}"
                for name in names
                if name < f"commit={snapshot.number + 1:010d}"
            }
            unreferenced_dirs += sorted(candidate_dirs - set(snapshot.folders(table)))
        return unreferenced_dirs

    def folder(self, table: str, part_id: str) -> str:
        """Return the directory path for one part of a table."""
        return f"{self.root}/{table}/commit={part_id}"

    def load(
        self, table: str, commit_dirs: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read the given commit directories of a table in a single scan."""
        if not commit_dirs:
            return empty(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        return reader.parquet(*commit_dirs).select(*schema.names)

    def _manifest_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:010d}.json"

    def _read_manifest(self, number: int) -> dict[str, Any]:
        if number == 0:
            return {"tables": {}, "notes": {}}
        return json.loads(self._files.read_text(self._manifest_path(number)))


class Snapshot:
    """The state of a store as of one commit. `notes` holds small metadata values that writers commit with the data."""

    def __init__(self, store: Store, number: int):
        self._store = store
        self.number = number
        self.tables: dict[str, Any] = store.manifest(number)["tables"]
        self.notes: dict[str, Any] = store.manifest(number)["notes"]

    def folders(self, table: str) -> list[str]:
        """Return a table's commit directories, oldest first."""
        return [
            self._store.folder(table, part_id)
            for part_id, _ in self.tables.get(table, {}).get("parts", [])
        ]

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read all rows of a table. If `schema` is given, a missing table reads as empty."""
        if schema is None and table not in self.tables:
            raise LookupError(f"{self._store.root} has no table {table}")
        return self._store.load(
            table,
            self.folders(table),
            schema or StructType.fromJson(self.tables[table]["schema"]),
        )


class Commit:
    """Pending changes to a store, not yet visible to readers. `before` is the base snapshot."""

    def __init__(self, store: Store, base_snapshot: Snapshot):
        self._store = store
        self.before = base_snapshot
        self.number = base_snapshot.number + 1
        self.tables = dict(base_snapshot.tables)
        self.notes = dict(base_snapshot.notes)

    def declare(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist. Its `parts` list holds `[part ID, merge count]` pairs."""
        self.tables.setdefault(table, {"schema": schema.jsonValue(), "parts": []})

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        reducer: Reducer = lambda df: df,
    ) -> None:
        """Append rows to a table, rebalancing partitioned writes to avoid small files and split large partitions.

        If existing directories are due for compaction, `reducer` may drop rows superseded within those directories.
        """
        self.declare(table, df.schema)
        while (
            len(parts := self._parts(table)) >= FOLDERS_PER_MERGE
            and parts[-FOLDERS_PER_MERGE][1] == parts[-1][1]
        ):
            self.merge(table, FOLDERS_PER_MERGE, partition_by, reducer)
        self._write(table, parts, df, partition_by, merges=0)

    def merge(
        self, table: str, num_parts: int, partition_by: Sequence[str], reducer: Reducer
    ) -> None:
        """Compact a table's latest `num_parts` directories into one, applying `reducer` to their rows."""
        retained_parts = self._parts(table)[:-num_parts]
        parts_to_merge = self._parts(table)[-num_parts:]
        compacted_df = reducer(self._load(table, parts_to_merge)).hint("rebalance")
        self._write(
            table,
            retained_parts,
            compacted_df,
            partition_by,
            merges=parts_to_merge[0][1] + 1,
        )

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite a table with `df`, which may be derived from the table's previous contents."""
        self.tables.pop(table, None)
        self.append(table, df, partition_by)

    def read(self, table: str) -> DataFrame:
        """Read a table, including this commit's pending changes."""
        return self._load(table, self._parts(table))

    def added(self, table: str) -> DataFrame:
        """Read only the rows from the most recent append to a table."""
        return self._load(table, self._parts(table)[-1:])

    def _parts(self, table: str) -> list:
        return self.tables[table]["parts"]

    def _write(
        self,
        table: str,
        retained_parts: list,
        df: DataFrame,
        partition_by: Sequence[str],
        merges: int,
    ) -> None:
        part_id = f"{self.number:010d}-{uuid.uuid4().hex}"
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        output_df.write.partitionBy(*partition_by).parquet(
            self._store.folder(table, part_id)
        )
        self.tables[table] = {
            **self.tables[table],
            "parts": [*retained_parts, [part_id, merges]],
        }

    def _load(self, table: str, parts: list) -> DataFrame:
        commit_dirs = [self._store.folder(table, part_id) for part_id, _ in parts]
        return self._store.load(
            table, commit_dirs, StructType.fromJson(self.tables[table]["schema"])
        )
