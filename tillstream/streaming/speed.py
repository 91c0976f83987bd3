"""The speed layer: revenue, item and hour counters with a TTL, computed from the order topic."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import (
    day_filter,
    collect_days_up_to_limit,
    to_micros,
    to_utc,
)
from tillstream.operators import counters, orders
from tillstream.operators.frames import union_all
from tillstream.operators.skew import broadcast_if_small
from tillstream.schema import COUNTER_SCHEMA, COUNTER_KEY, COUNTER_TTL
from tillstream.sources.counter_store import COUNTER_TABLE, CounterStore
from tillstream.sources.store import REJECTS_TABLE, Commit
from tillstream.sources.topic import Topic
from tillstream.streaming.runner import (
    KeyedLog,
    arrival_high_watermark,
    start_transactional_stream,
)
from tillstream.workspace import cached

COUNTERS = KeyedLog(COUNTER_TABLE, COUNTER_KEY, partition_by=["day"])


def start_counters(
    topic: Topic,
    store: CounterStore,
    lifetime: timedelta = COUNTER_TTL,
    interval: timedelta | None = None,
    skip_before: datetime | None = None,
    forget_expired: bool = False,
) -> StreamingQuery:
    """Aggregate the topic's orders into counters in `store`, and write invalid messages to its rejects table.

    `skip_before` applies only to the store's first run: pass the current time to start at the latest offsets.
    A restart resumes from the checkpoint and counts orders that arrived during the downtime. With `forget_expired`,
    compaction evicts expired counters, so the changelog size stays proportional to the number of active ones.

    The published counters are the job's state. A per-key state function would route all orders for a hot key
    through one task; `counters.advance` distributes them, and is exact for micro-batches of any length.
    The high watermark is monotonic: an out-of-order record, e.g. from a lagging partition, is treated as arriving
    at the high watermark. A counter that overflows 64 bits is published as null and reported as a reject.
    """
    store.pin(lifetime_micros=to_micros(lifetime))
    with store.commit() as init_commit:
        since = init_commit.notes.setdefault(
            "skip_before", skip_before and to_utc(skip_before).isoformat()
        )

    messages = topic.stream(store.spark, since=since and datetime.fromisoformat(since))
    write_batch = partial(
        _update_counters, lifetime=lifetime, forget_expired=forget_expired
    )
    return start_transactional_stream(
        orders.decode_for_metrics(messages), store, write_batch, interval
    )


def _update_counters(
    batch: DataFrame, commit: Commit, lifetime: timedelta, forget_expired: bool
) -> None:
    seen_at = F.greatest("arrival_ts", arrival_high_watermark(commit.notes))
    with cached(batch) as decoded:
        seen_at_bounds = [F.unix_micros(F.min(seen_at)), F.unix_micros(F.max(seen_at))]
        min_seen_at, max_seen_at, reject_count, days = decoded.agg(
            *seen_at_bounds, F.count("reject_reason"), collect_days_up_to_limit()
        ).first()
        if min_seen_at is None:
            return
        commit.notes["clock"] = max_seen_at
        accepted = orders.filter_accepted(decoded).withColumn("arrival_ts", seen_at)
        # A key's expiry never decreases, so expired rows can be skipped while scanning the changelog.
        is_active = F.col("expires_at") > F.timestamp_micros(F.lit(min_seen_at))
        changelog = commit.before.read(COUNTER_TABLE, COUNTER_SCHEMA).filter(
            is_active & day_filter(days)
        )
        state = counters.current(
            _filter_affected_counters(changelog, accepted)
            if COUNTER_TABLE in commit.tables
            else changelog
        )
        COUNTERS.publish(
            commit,
            counters.advance(state, accepted, lifetime),
            is_active if forget_expired else None,
        )

        overflows = _overflow_rejects(commit.added(COUNTER_TABLE))
        if reject_count or not overflows.isEmpty():
            commit.append(
                REJECTS_TABLE,
                union_all([orders.rejected(decoded), overflows]).hint("rebalance"),
            )


def _filter_affected_counters(changelog: DataFrame, accepted: DataFrame) -> DataFrame:
    """Filter to the counters affected by `accepted`. Small key sets are broadcast to avoid shuffling other rows."""
    affected_keys = counters.increments(accepted).select(*COUNTER_KEY).distinct()
    return changelog.join(
        broadcast_if_small(affected_keys, F.octet_length("dim")),
        list(COUNTER_KEY),
        "left_semi",
    )


def _overflow_rejects(published: DataFrame) -> DataFrame:
    key_json = F.to_json(F.struct(*COUNTER_KEY)).alias("value")
    return published.filter(F.col("value").isNull()).select(
        key_json, F.lit("total_overflow").alias("reject_reason")
    )
