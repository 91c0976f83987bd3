"""Incremental updates of the batch views from new archive files."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.jobs import view_runs
from tillstream.sources.archive import Archive
from tillstream.sources.store import Commit
from tillstream.sources.view_store import ViewStore
from tillstream.streaming.runner import start_transactional_stream

# Compaction rewrites the data for all days, so it runs infrequently: every four hours at one run per minute.
COMPACTION_THRESHOLD = 240


def start_incremental_view_updates(
    archive: Archive,
    store: ViewStore,
    max_files: int | None = None,
    interval: timedelta | None = None,
    tidy_after: int = COMPACTION_THRESHOLD,
) -> StreamingQuery:
    """Merge new archive files into the views, at most `max_files` per run.

    The views are the job's state. Files already processed by a batch run are skipped, so the job can
    resume from one. As the store's only writer, the job also compacts it every `tidy_after` runs.
    If the archive was rewritten, e.g. by compaction, the views are fully rebuilt.
    """

    def update_views(lines: DataFrame, commit: Commit) -> None:
        if view_runs.was_rewritten(archive.files(), commit.before):
            view_runs.rebuild(archive, store, commit)
        else:
            view_runs.merge_new_lines(
                view_runs.filter_uncovered(lines, commit.before), store, commit
            )

    def compact_if_needed() -> None:
        if len(store.snapshot().folders(view_runs.COVERED_TABLE)) > tidy_after:
            view_runs.compact_store(store)

    return start_transactional_stream(
        archive.stream(max_files),
        store,
        update_views,
        interval,
        after_commit=compact_if_needed,
    )
