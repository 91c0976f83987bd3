"""Utilities for storing intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.sources.files import FileSystem

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"

# By default, an Arrow batch of long strings can reach 64 MB, held in both the JVM and the Python worker.
_SCRATCH_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all cluster nodes. It must be configured unless running in local mode."""
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    return Path(_get_local_temp_dir().name).as_uri()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillstream-", ignore_cleanup_errors=True)


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a unique, empty subdirectory of the shared directory that lasts until the application exits."""
    return FileSystem(spark, get_shared_dir(spark)).make_temporary_folder(label)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work whose cost does not scale with data size, since AQE only adapts to size."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_CONF_KEY)),
        spark.sparkContext.defaultParallelism,
    )


def with_session_conf(rows: DataFrame, conf: Mapping[str, object]) -> DataFrame:
    """Return `rows` bound to a cloned session with `conf` applied. The session shared across threads is unchanged."""
    spark = rows.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in conf.items():
        cloned_session.conf.set(key, value)
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(cloned_session._jsparkSession, rows._jdf.logicalPlan()),
        cloned_session,
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to the shared directory and read them back to avoid recomputation and truncate lineage."""
    path = create_temp_dir(rows.sparkSession, label)
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def trigger_executor_gc(spark: SparkSession) -> None:
    """Request a full GC on the executors to release heap memory allocated during a large shuffle.

    An executor's memory limit includes its Python workers, so this frees memory for a step that runs in Python.
    """
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        cores = spark.sparkContext.defaultParallelism
        gc_df = spark.range(cores, numPartitions=cores).select(
            F.reflect(F.lit("java.lang.System"), F.lit("gc"))
        )
        gc_df.write.format("noop").mode("append").save()


class ScratchSpace:
    """Context manager that stores a job's intermediate tables and deletes them on exit.

    Shuffle files are deleted as soon as each table is written, so a multi-step job only needs enough shuffle disk
    space for its largest step.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._files = FileSystem(spark, get_shared_dir(spark))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.remove_temporary_folders()

    def keep(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize `rows` in the shared directory until the context exits."""
        return self._write(rows, self._files.make_temporary_folder(label))

    def result(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize the job's output like `keep`, but retain it until the application exits."""
        return self._write(rows, create_temp_dir(self._spark, label))

    def _write(self, rows: DataFrame, path: str) -> DataFrame:
        with_session_conf(rows, _SCRATCH_CONF).write.mode("append").parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lineage is preserved, so lost blocks can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that a small action does not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
