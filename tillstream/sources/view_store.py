"""Batch view storage: three tables organized by day, where the latest version of each key is current."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.amounts import EXACT_DECIMAL_TYPE
from tillstream.functions.clock import to_micros, to_utc
from tillstream.operators import views
from tillstream.operators.frames import union_all
from tillstream.schema import METRICS, QUANTITY, REVENUE, Metric, Views, struct_of
from tillstream.sources.store import Commit, Snapshot, Store
from tillstream.workspace import run_concurrently

# The item view grows with the catalogue, so it is partitioned by day. The other two have only a few dozen rows
# per day, so they are written as sorted, unpartitioned files and rely on Parquet statistics for data skipping.
_DAY_PARTITIONED_METRICS = (QUANTITY,)

log = logging.getLogger(__name__)


class ViewStore(Store):
    """Versioned store for the batch views. Each run appends to all three atomically and never deletes a key.

    Revenue is served as a double. The exact integer sum is stored alongside it so that incremental
    updates do not accumulate rounding errors.
    """

    def create(self) -> None:
        """Create the three tables if they do not exist."""
        with self.commit() as commit:
            for metric in METRICS:
                commit.declare(metric.view, _stored_schema(metric))

    def versions(self, snapshot: Snapshot | None = None) -> Views:
        """Return all stored rows of each view, including superseded versions."""
        snapshot = snapshot or self.snapshot()
        return {metric: snapshot.read(metric.view, metric.schema) for metric in METRICS}

    def exact_versions(self, snapshot: Snapshot | None = None) -> Views:
        """Return the same rows as `versions`, with revenue as an exact decimal."""
        stored = _read_stored_versions(snapshot or self.snapshot())
        exact_revenue = F.coalesce(
            "exact_revenue", F.col("revenue").try_cast(EXACT_DECIMAL_TYPE)
        )
        return {
            **stored,
            REVENUE: stored[REVENUE]
            .withColumn("revenue", exact_revenue)
            .drop("exact_revenue"),
        }

    def last_run_id(self) -> int:
        """Return the highest stored run id, or 0 if there are no runs."""
        return self.snapshot().notes.get("run_id", 0)

    def import_versions(self, versions: Views) -> None:
        """Append rows that already have `updated_at` and `run_id`, e.g. when migrating from another system."""
        version_metadata = union_all(
            df.select(*views.VERSION_COLUMNS) for df in versions.values()
        )
        max_version = version_metadata.agg(
            F.max("run_id"), F.max(F.unix_micros("updated_at"))
        )
        imported = {
            metric: df.withColumn("exact_revenue", F.lit(None))
            for metric, df in versions.items()
        }
        with self.commit() as commit:
            (run_id, updated_at), _ = run_concurrently(
                self.spark, max_version.first, lambda: self._write(commit, imported)
            )
            commit.notes["run_id"] = max(commit.notes.get("run_id", 0), run_id or 0)
            commit.notes["updated_at"] = max(
                commit.notes.get("updated_at", 0), updated_at or 0
            )

    def add_run(self, commit: Commit, totals: Views) -> int:
        """Write integer totals as the latest version of their keys, and return the new run id.

        The run's `updated_at` is never earlier than any stored row's, so it takes precedence despite clock skew.
        """
        run_id = commit.notes.get("run_id", 0) + 1
        updated_at = max(
            commit.notes.get("updated_at", 0),
            to_micros(to_utc().replace(microsecond=0)),
        )
        commit.notes.update(run_id=run_id, updated_at=updated_at)
        version_columns = {
            "updated_at": F.timestamp_micros(F.lit(updated_at)),
            "run_id": F.lit(run_id),
        }
        versioned = {
            metric: df.withColumns(version_columns) for metric, df in totals.items()
        }
        self._write(
            commit,
            {
                **versioned,
                REVENUE: versioned[REVENUE].withColumn(
                    "exact_revenue", F.col("revenue")
                ),
            },
        )
        return run_id

    def compact(self) -> dict[str, int]:
        """Rewrite the views with one row per key, and return each view's row count."""
        with self.commit() as commit:
            self._write(
                commit,
                views.current(_read_stored_versions(commit.before)),
                replace=True,
            )
        row_counts = dict(views.row_counts(self.versions()).collect())
        log.info("rows after compaction: %s", row_counts)
        return row_counts

    def _write(self, commit: Commit, versions: Views, replace: bool = False) -> None:
        write = commit.replace if replace else commit.append

        def write_view(metric: Metric) -> None:
            df = versions[metric].to(_stored_schema(metric))
            if metric in _DAY_PARTITIONED_METRICS:
                write(metric.view, df, partition_by=["day"])
            else:
                write(
                    metric.view,
                    df.hint("rebalance", "day").sortWithinPartitions(*metric.key),
                )

        run_concurrently(
            self.spark, *[partial(write_view, metric) for metric in versions]
        )


def _stored_schema(metric: Metric) -> StructType:
    return StructType(
        metric.schema.fields
        + (
            struct_of(exact_revenue=EXACT_DECIMAL_TYPE).fields
            if metric is REVENUE
            else []
        )
    )


def _read_stored_versions(snapshot: Snapshot) -> dict[Metric, DataFrame]:
    return {
        metric: snapshot.read(metric.view, _stored_schema(metric)) for metric in METRICS
    }
