"""The raw archive: immutable gzip JSON Lines files under `orders/dt=yyyy-MM-dd/hour=HH/`.

The archive is partitioned by flush time, not event time, so any partition can contain orders from any day.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.clock import floor_div, zero_pad_hour, utc_date, utc_hour
from tillstream.operators.frames import empty
from tillstream.schema import struct_of
from tillstream.sources.files import FileSystem
from tillstream.workspace import get_parallelism

PARTITION_COLUMNS = ("dt", "hour")
FILE_SCHEMA = struct_of(dt="string", hour="string", file_name="string")
LINE_SCHEMA = struct_of(dt="string", hour="string", file_name="string", value="string")

LINES_PER_FILE = 100_000

# Buckets of a partition that land in the same task share a file, capped at this many buckets' worth of lines.
_PARTS_PER_FILE = 3
_MAX_BROADCAST_PARTITIONS = 200_000
_TEXT_SCHEMA = struct_of(value="string")
_BINARY_FILE_SCHEMA = struct_of(
    path="string", modificationTime="timestamp", length="long", content="binary"
)
_READ_OPTIONS = {"pathGlobFilter": "*.gz", "lineSep": "\n"}


class Archive:
    """The archive under `root`, regardless of which tool wrote it. A missing or empty directory reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = f"{self.root}/orders"
        self._files = FileSystem(spark, self.root)

    def lines(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read lines as `(dt, hour, file_name, value)`, optionally scanning only the given `paths` from `files`."""
        scan_df = self._scan("text", _TEXT_SCHEMA, paths)
        return (
            empty(self.spark, LINE_SCHEMA)
            if scan_df is None
            else _with_file_name(scan_df)
        )

    def files(self) -> DataFrame:
        """List all files as `(dt, hour, file_name, path)` without opening them."""
        files_df = self._scan("binaryFile", _BINARY_FILE_SCHEMA)
        if files_df is None:
            return empty(self.spark, FILE_SCHEMA).withColumn("path", F.lit(""))
        return files_df.select(*PARTITION_COLUMNS, "_metadata.file_name", "path")

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream lines as files arrive, reading each file once regardless of its modification time."""
        self._files.make_folder(self.path)
        reader = self.spark.readStream.schema(_TEXT_SCHEMA)
        reader = reader.options(
            **_READ_OPTIONS, recursiveFileLookup=True, maxFileAge="36500d"
        )
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # Parse the path because a stream discovers partition columns only at startup, and an empty archive has none.
        partition_values = {
            name: F.regexp_extract("_metadata.file_path", rf".*/{name}=([^/]*)/", 1)
            for name in PARTITION_COLUMNS
        }
        return _with_file_name(reader.text(self.path).withColumns(partition_values))

    def add(self, lines: DataFrame) -> None:
        """Append `(dt, hour, value)` rows as new files, e.g. to restore the archive from a table."""
        self.admit(self.stage(lines))

    def stage(self, lines: DataFrame, lines_per_file: int = LINES_PER_FILE) -> str:
        """Write `(dt, hour, value)` rows to a staging directory hidden from readers, and return the staging ID.

        Gzip is not splittable, so each file is written and read by one task. Each partition is therefore salted,
        using a hash of all columns, into one bucket per `lines_per_file` lines: a low-volume hour produces one
        file and a high-volume hour produces many.
        """
        num_buckets = floor_div(F.count("*") - 1, lines_per_file) + 1
        large_partitions = (
            lines.groupBy(*PARTITION_COLUMNS)
            .agg(num_buckets.alias("parts"))
            .filter(F.col("parts") > 1)
        )
        if (
            len(
                arrow_table := large_partitions.limit(
                    _MAX_BROADCAST_PARTITIONS + 1
                ).toArrow()
            )
            <= _MAX_BROADCAST_PARTITIONS
        ):
            large_partitions = F.broadcast(
                lines.sparkSession.createDataFrame(arrow_table)
            )
        salt = F.pmod(F.xxhash64(*lines.columns), F.col("parts"))
        salted_lines = lines.join(
            large_partitions, list(PARTITION_COLUMNS), "left"
        ).repartition(get_parallelism(self.spark), *PARTITION_COLUMNS, salt)
        return self.stage_by_task(salted_lines, _PARTS_PER_FILE * lines_per_file)

    def stage_by_task(
        self, lines: DataFrame, max_lines_per_file: int | None = None
    ) -> str:
        """Like `stage`, but without repartitioning: task `n` writes `part-<n>-...` in each of its output partitions."""
        staging_id = uuid.uuid4().hex
        writer = lines.select(*PARTITION_COLUMNS, "value").write.option(
            "maxRecordsPerFile", max_lines_per_file or 0
        )
        writer.partitionBy(*PARTITION_COLUMNS).text(
            self.staged(staging_id).path, compression="gzip"
        )
        return staging_id

    def staged(self, staging_id: str) -> Archive:
        """Return the staged files as a separate `Archive`."""
        return Archive(self.spark, f"{self.root}/_staged/{staging_id}")

    def admit(self, staging_id: str) -> None:
        """Move staged files into the archive. Idempotent: a retry never duplicates files, even after a failure."""
        self._files.move_contents(self.staged(staging_id).path, self.path)

    def _scan(
        self,
        file_format: str,
        data_schema: StructType,
        paths: Sequence[str] | None = None,
    ) -> DataFrame | None:
        """Read the archive in the given format, with `dt` and `hour` as strings. Return None if it has no files."""
        if not self._files.exists(self.path):
            return None
        schema = StructType(
            [*(FILE_SCHEMA[name] for name in PARTITION_COLUMNS), *data_schema]
        )
        patterns = (
            self.path
            if paths is None
            else [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
        )
        scan_df = self.spark.read.load(
            patterns, file_format, schema, basePath=self.path, **_READ_OPTIONS
        )
        # Spark moves partition columns to the end of the schema, but only if it discovers at least one file.
        return None if scan_df.columns == schema.names else scan_df


def partition_values_at(flush_ts: Column) -> dict[str, Column]:
    """Return the `dt` and `hour` partition values for a flush at `flush_ts`."""
    return {
        "dt": utc_date(flush_ts).cast("string"),
        "hour": zero_pad_hour(utc_hour(flush_ts)),
    }


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.select(*PARTITION_COLUMNS, "_metadata.file_name", "value")
