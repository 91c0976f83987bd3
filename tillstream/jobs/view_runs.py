"""Jobs that update the batch views from the raw archive.

Each run scans its input files once to produce the three views, the rejected lines and the list of processed
files with their event days. All outputs are written by the executors and published in a single commit.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import day_filter, collect_days_up_to_limit, to_day
from tillstream.operators import orders, views
from tillstream.operators.frames import sum_or_zero
from tillstream.schema import Metric
from tillstream.sources.archive import FILE_SCHEMA, PARTITION_COLUMNS, Archive
from tillstream.sources.store import REJECTS_TABLE, Commit, Snapshot
from tillstream.sources.view_store import ViewStore
from tillstream.workspace import cached, run_concurrently

COVERED_TABLE = "covered_files"
BACKFILL_REJECTS_TABLE = "backfill_rejects"
FILES_PER_REFRESH_RUN = 10_000

_SOURCE_COLUMNS = ("dt", "archive_hour", "file_name", "day", "reject_reason", "value")

log = logging.getLogger(__name__)


class RejectedLinesError(ValueError):
    """Raised when a strict run finds lines that are not valid orders. Nothing is published."""


@dataclass(frozen=True)
class RunReport:
    """Input counts for a run. A run with no input files writes nothing."""

    files: int
    lines: int
    rejected: int


def build(archive: Archive, store: ViewStore, strict: bool = False) -> RunReport:
    """Compute the views from the full archive and upsert them as a new run."""
    with store.commit() as commit:
        return rebuild(archive, store, commit, strict)


def rebuild(
    archive: Archive, store: ViewStore, commit: Commit, strict: bool = False
) -> RunReport:
    """Build the views as in `build`, using an already open commit."""
    with _aggregate_with_report(archive.lines()) as (totals_df, report):
        if strict and report.rejected:
            raise RejectedLinesError(
                f"{report.rejected} of {report.lines} lines are not valid orders"
            )
        if report.files:
            commit.notes["first_covering_run"], *_ = run_concurrently(
                store.spark,
                lambda: store.add_run(commit, views.split(totals_df)),
                lambda: commit.replace(REJECTS_TABLE, _get_rejects(totals_df)),
                lambda: commit.replace(COVERED_TABLE, _files(totals_df)),
            )
    return report


def recompute(
    archive: Archive, store: ViewStore, strict: bool = False
) -> tuple[RunReport, dict[str, int]]:
    """Build and compact the views, returning the run report and each view's row count. Safe to retry."""
    return build(archive, store, strict), store.compact()


def backfill(
    archive: Archive, store: ViewStore, first_day: date | str, last_day: date | str
) -> RunReport:
    """Recompute the event days from `first_day` to `last_day` inclusive, from all partitions that contain them.

    If the store tracks processed files, it is refreshed first so that late-arriving orders are included and not
    double-counted later. Only the partitions known to contain those days are then scanned.
    """
    day_range = _validate_day_range(first_day, last_day)
    if COVERED_TABLE not in store.snapshot().tables:
        return recompute_days(archive.lines(), store, *day_range)
    refresh(archive, store)
    return recompute_days(
        _select_lines_for_days(archive.lines(), store.read(COVERED_TABLE), *day_range),
        store,
        *day_range,
    )


def recompute_days(
    lines: DataFrame, store: ViewStore, first_day: date | str, last_day: date | str
) -> RunReport:
    """Aggregate archive `lines` and upsert the totals for a range of event days, leaving other days unchanged."""
    first_day, last_day = _validate_day_range(first_day, last_day)
    with store.commit() as commit, _aggregate_with_report(lines) as (totals_df, report):
        if report.files:
            in_range_df = totals_df.filter(F.col("day").between(first_day, last_day))
            run_concurrently(
                store.spark,
                lambda: store.add_run(commit, views.split(in_range_df)),
                lambda: commit.replace(BACKFILL_REJECTS_TABLE, _get_rejects(totals_df)),
            )
    return report


def refresh(
    archive: Archive, store: ViewStore, files_per_run: int = FILES_PER_REFRESH_RUN
) -> list[RunReport]:
    """Incrementally update the views, reading only unprocessed files. A large backlog is split across runs.

    The archive is listed once. If it was rewritten, e.g. by compaction, the views are fully rebuilt instead.
    """
    snapshot = store.snapshot()
    files_df = archive.files()
    if COVERED_TABLE not in snapshot.tables or was_rewritten(files_df, snapshot):
        return [build(archive, store)]
    new_files = (
        filter_uncovered(files_df, snapshot)
        .select("path")
        .hint("rebalance")
        .toLocalIterator()
    )
    reports = []
    while paths := [row.path for row in islice(new_files, files_per_run)]:
        with store.commit() as commit:
            reports.append(merge_new_lines(archive.lines(paths), store, commit))
    return reports


def was_rewritten(files_df: DataFrame, snapshot: Snapshot) -> bool:
    """Check whether a processed file is missing. Its lines may be in a new file and must not be double-counted."""
    return (
        not snapshot.read(COVERED_TABLE, FILE_SCHEMA)
        .join(files_df, FILE_SCHEMA.names, "left_anti")
        .isEmpty()
    )


def compact_store(store: ViewStore) -> None:
    """Compact the views to one version per key and consolidate the table of processed files."""
    store.compact()
    with store.commit() as commit:
        if COVERED_TABLE in commit.tables:
            commit.replace(
                COVERED_TABLE, commit.before.read(COVERED_TABLE).hint("rebalance")
            )


def filter_uncovered(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the archive lines or files not yet included in the views."""
    return df.join(
        snapshot.read(COVERED_TABLE, FILE_SCHEMA), FILE_SCHEMA.names, "left_anti"
    )


def merge_new_lines(lines: DataFrame, store: ViewStore, commit: Commit) -> RunReport:
    """Merge lines from unprocessed files into the stored totals, writing only the affected keys.

    Versions older than `first_covering_run` are superseded rather than incremented, consistent with `build`.
    """
    with _aggregate_with_report(lines) as (totals_df, report):
        if report.files:
            updates = views.split(totals_df)
            if "first_covering_run" in commit.notes:
                (affected_days,) = totals_df.agg(collect_days_up_to_limit()).first()
                version_filter = day_filter(affected_days) & (
                    F.col("run_id") >= commit.notes["first_covering_run"]
                )
                versions = store.exact_versions(commit.before)
                stored_views = views.current(
                    {
                        metric: df.filter(version_filter)
                        for metric, df in versions.items()
                    }
                )
                updates = {
                    metric: _add_stored_totals(
                        metric, increments_df, stored_views[metric]
                    )
                    for metric, increments_df in updates.items()
                }
            run_id, *_ = run_concurrently(
                store.spark,
                lambda: store.add_run(commit, updates),
                lambda: commit.append(REJECTS_TABLE, _get_rejects(totals_df)),
                lambda: commit.append(COVERED_TABLE, _files(totals_df)),
            )
            commit.notes.setdefault("first_covering_run", run_id)
    return report


@contextmanager
def _aggregate_with_report(lines: DataFrame) -> Iterator[tuple[DataFrame, RunReport]]:
    """Yield cached view totals and a run report. The same aggregation computes counts per file and rejected line."""
    decoded_df = orders.decode_for_metrics(
        lines.withColumnRenamed("hour", "archive_hour")
    )
    with cached(views.aggregate_all(decoded_df, also_by=_SOURCE_COLUMNS)) as totals_df:
        rejected_count = F.when(F.col("reject_reason").isNotNull(), F.col("lines"))
        counts_df = _get_source_counts(totals_df).agg(
            F.count_distinct(*FILE_SCHEMA.names),
            sum_or_zero("lines"),
            sum_or_zero(rejected_count),
        )
        report = RunReport(*counts_df.first())
        log.info(
            "read %d lines in %d files; %d are rejected",
            report.lines,
            report.files,
            report.rejected,
        )
        yield totals_df, report


def _validate_day_range(
    first_day: date | str, last_day: date | str
) -> tuple[date, date]:
    if to_day(first_day) > to_day(last_day):
        raise ValueError(f"the range {first_day} to {last_day} holds no day")
    return to_day(first_day), to_day(last_day)


def _get_source_counts(totals_df: DataFrame) -> DataFrame:
    counts_df = totals_df.dropna(subset="file_name").select(
        *_SOURCE_COLUMNS, "row_count"
    )
    return counts_df.withColumnsRenamed({"archive_hour": "hour", "row_count": "lines"})


def _get_rejects(totals_df: DataFrame) -> DataFrame:
    return (
        _get_source_counts(totals_df)
        .dropna(subset="reject_reason")
        .drop("day")
        .hint("rebalance")
    )


def _files(totals_df: DataFrame) -> DataFrame:
    return (
        _get_source_counts(totals_df)
        .groupBy(*FILE_SCHEMA.names)
        .agg(F.collect_set("day").alias("days"))
    )


def _select_lines_for_days(
    lines: DataFrame, processed_files_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the lines of processed files that contain at least one order in the day range."""
    matching_files_df = processed_files_df.filter(
        F.exists("days", lambda day: day.between(first_day, last_day))
    )
    partition_key = F.concat_ws("/", *PARTITION_COLUMNS)
    # Safe to collect: at most one partition per hour of history. Filtering on literals enables partition pruning.
    partitions = [
        key for (key,) in matching_files_df.select(partition_key).distinct().collect()
    ]
    return lines.filter(partition_key.isin(partitions)).join(
        matching_files_df, FILE_SCHEMA.names, "left_semi"
    )


def _add_stored_totals(
    metric: Metric, increments_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    previous_df = stored_df.select(
        *metric.key, F.struct(*metric.measures).alias("before")
    )
    previous_totals = F.col("before")
    sums = {
        name: F.try_add(
            name, F.when(previous_totals.isNull(), 0).otherwise(previous_totals[name])
        )
        for name in metric.measures
    }
    return (
        increments_df.join(previous_df, metric.key, "left")
        .withColumns(sums)
        .drop("before")
    )
