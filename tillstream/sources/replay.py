"""Replay a stored table through a streaming job to reprocess historical data with the same code as live data."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream.functions.clock import to_micros
from tillstream.operators.ordered import range_bucket_index
from tillstream.sources.files import FileSystem
from tillstream.sources.tables import stream_parquet
from tillstream.workspace import (
    SHUFFLE_PARTITIONS_CONF_KEY,
    create_temp_dir,
    get_parallelism,
    with_session_conf,
)

Job = Callable[[DataFrame], StreamingQuery]

MIN_SLICES = 3
# Micro-batch size scales with the cluster so that each core's share of the rows and job state fits in memory.
ROWS_PER_CORE = 500_000
MIN_ROWS_PER_FILE = 10_000
BYTES_PER_TASK = 64 * 2**20
BYTES_PER_STATE_PARTITION = 16 * 2**20

# A slice's row count may deviate from its target by a relative error of 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 50


class Replay:
    """Range-partition a table into slices by `arrival_ts` and release them into `folder` one at a time.

    The table is written once, without a shuffle. Each slice has roughly one file per core, so a micro-batch has
    the parallelism of a batch job, and rows with the same arrival time stay in the same slice. There are always
    multiple slices, and their number grows with the table. If given, `stop` is one of the slice boundaries.
    """

    def __init__(self, df: DataFrame, stop: datetime | None = None):
        self._spark = df.sparkSession
        self._schema = df.schema
        root = create_temp_dir(self._spark, "replay")
        self.folder = f"{root}/released"
        self._waiting = f"{root}/waiting"
        self._files = FileSystem(self._spark, root)

        total_rows_per_core = math.ceil(
            df.count() / self._spark.sparkContext.defaultParallelism
        )
        target_slices = math.ceil(total_rows_per_core / ROWS_PER_CORE)
        if stop is None:
            boundaries = _quantile_boundaries(df, max(target_slices, MIN_SLICES))
        else:
            boundaries = sorted(
                {*_quantile_boundaries(df, target_slices), to_micros(stop)}
            )
        self._slices = len(boundaries) + 1
        self._slices_to_stop = (
            self._slices if stop is None else boundaries.index(to_micros(stop)) + 1
        )
        self._released = 0

        sliced_df = df.withColumn(
            "slice", range_bucket_index(F.unix_micros("arrival_ts"), boundaries, "long")
        )
        rows_per_file = max(total_rows_per_core // self._slices, MIN_ROWS_PER_FILE)
        sliced_df.write.partitionBy("slice").option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(self._waiting)
        if not self._files.names(self._waiting):
            # Emit one empty micro-batch for an empty table so that the job still creates its outputs.
            df.write.parquet(f"{self._waiting}/slice=0")
        self._files.make_folder(self.folder)

    def stream(self) -> DataFrame:
        """Read the released slices as a stream."""
        return stream_parquet(self._spark, self.folder, self._schema)

    def run_to_stop(self, process_available: Callable[[], object]) -> None:
        """Like `run`, but replay only the rows that arrived before `stop`."""
        self._release(self._slices_to_stop, process_available)

    def run(self, process_available: Callable[[], object]) -> None:
        """Release the remaining slices in order, calling `process_available` to consume each before the next."""
        self._release(self._slices, process_available)

    def _release(
        self, num_slices: int, process_available: Callable[[], object]
    ) -> None:
        while self._released < num_slices:
            slice_dir = f"slice={self._released}"
            if self._files.exists(f"{self._waiting}/{slice_dir}"):
                self._files.move(
                    f"{self._waiting}/{slice_dir}", f"{self.folder}/{slice_dir}"
                )
            self._released += 1
            process_available()


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of Parquet data that one micro-batch should read from a backlog."""
    return BYTES_PER_TASK * get_parallelism(spark)


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    start: Job,
    in_arrival_order: bool,
) -> None:
    """Replay a Parquet table in multiple micro-batches through a job that stops after processing all available data.

    If arrival order is not required and the table has enough files, it is streamed in place.
    """
    num_files, total_bytes = FileSystem(spark, path).usage(path)
    # Spark cannot coalesce state partitions as it does in batch jobs, and checkpoints each one in every micro-batch.
    max_partitions = max(
        math.ceil(total_bytes / BYTES_PER_STATE_PARTITION),
        spark.sparkContext.defaultParallelism,
    )
    shuffle_conf = {
        SHUFFLE_PARTITIONS_CONF_KEY: min(
            int(spark.conf.get(SHUFFLE_PARTITIONS_CONF_KEY)), max_partitions
        )
    }

    def process_available(stream: DataFrame) -> None:
        start(with_session_conf(stream, shuffle_conf)).awaitTermination()

    if in_arrival_order or num_files <= MIN_SLICES:
        replay = Replay(spark.read.schema(schema).parquet(path))
        replay.run(lambda: process_available(replay.stream()))
    else:
        process_available(
            stream_parquet(
                spark,
                path,
                schema,
                min(math.ceil(total_bytes / MIN_SLICES), max_batch_bytes(spark)),
            )
        )


def _quantile_boundaries(df: DataFrame, num_slices: int) -> list[int]:
    """Return the arrival times, in epoch microseconds, that split the rows into roughly equal slices."""
    if num_slices <= 1:
        return []
    probabilities = [i / num_slices for i in range(1, num_slices)]
    (boundaries,) = df.agg(
        F.percentile_approx(
            F.unix_micros("arrival_ts"), probabilities, _QUANTILE_ACCURACY * num_slices
        )
    ).first()
    return sorted(set(boundaries or []))
