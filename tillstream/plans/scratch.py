"""Temporary archives and stores that built-in queries create in the shared directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillstream.sources.archive import Archive
from tillstream.sources.counter_store import CounterStore
from tillstream.sources.store import Store
from tillstream.sources.tables import read_table, read_versions
from tillstream.sources.view_store import ViewStore
from tillstream.workspace import create_temp_dir


def new_store(spark: SparkSession) -> Store:
    """Create an empty store."""
    return Store(spark, create_temp_dir(spark, "store"))


def new_counters(spark: SparkSession) -> CounterStore:
    """Create an empty counter store."""
    return CounterStore(spark, create_temp_dir(spark, "counters"))


def new_views(spark: SparkSession) -> ViewStore:
    """Create an empty view store."""
    return ViewStore(spark, create_temp_dir(spark, "views"))


def new_archive(spark: SparkSession) -> Archive:
    """Create an empty archive."""
    return Archive(spark, create_temp_dir(spark, "archive"))


def restore_views(spark: SparkSession, data_dir: str) -> ViewStore:
    """Create a view store populated from the three version tables."""
    store = new_views(spark)
    store.import_versions(read_versions(spark, data_dir))
    return store


def restore_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Create an archive of partitioned gzip files from `archive_lines`."""
    archive = new_archive(spark)
    archive.add(read_table(spark, data_dir, "archive_lines"))
    return archive
