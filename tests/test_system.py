from datetime import timedelta
from itertools import pairwise

from tests.builders import make_order_json, rows, send_messages, utc
from tests.sql_check import sql_rows
from tillstream.plans.serving.queries import live_dashboard_refresh
from tillstream.schema import QUANTITY
from tillstream.sources.topic import FolderTopic
from tillstream.streaming.dashboard import SERIES_TABLE
from tillstream.streaming.runner import running, wait_for
from tillstream.system import OrderAnalytics

CAUGHT_UP_SERIES_SQL = """
    WITH counted AS MATERIALIZED (SELECT * FROM {{topic_orders}} WHERE arrival_ts < '2024-03-11 14:00:00+00'),
    archived AS (SELECT * FROM counted WHERE arrival_ts < '%s'),
    fresh AS MATERIALIZED {{fresh_views archived}},
    days AS (SELECT DATE '2024-03-11' AS day),
    batch AS (
        SELECT metric, day, dim, value FROM fresh
        UNION ALL
        SELECT metric, day, dim, value FROM {{current_versions}} ANTI JOIN fresh USING (metric, day, dim)
    ),
    speed AS MATERIALIZED (SELECT * FROM {{last_counters counted}} WHERE expires_at > '2024-03-11 14:00:00+00')
    SELECT metric, position, label, value FROM {{merged_layers}} WHERE metric <> 'quantity' OR position <= 5
"""


def test_both_streams_keep_running_as_messages_arrive(spark, tmp_path):
    topic_dir = tmp_path / "topic"
    trigger_interval = timedelta(milliseconds=200)
    system = OrderAnalytics(
        spark, FolderTopic(str(topic_dir)), str(tmp_path / "system")
    )
    with system.ingesting(trigger_interval, trigger_interval) as queries:
        for quantity in (1, 2):
            send_messages(
                topic_dir, ("2024-03-01T08:00", make_order_json(quantity=quantity))
            )
            for query in queries:
                query.processAllAvailable()
    assert not any(query.isActive for query in queries)
    assert system.archive.files().count() == 2
    assert rows(
        system.metrics(now=utc("2024-03-01T09:00")).table(QUANTITY),
        "item_id",
        "quantity",
    ) == [("i-1", 3)]


def test_dashboard_refreshes_once_per_interval(spark, tmp_path):
    system = OrderAnalytics(
        spark, FolderTopic(str(tmp_path / "topic")), str(tmp_path / "system")
    )
    with running(
        system.start_dashboard(timedelta(seconds=4), keep_history=True)
    ) as query:
        wait_for(query, lambda: len(query.recentProgress) >= 4)
    refresh_times = rows(
        system.board.read(SERIES_TABLE).select("refreshed_at").distinct()
    )
    # The first refresh is not aligned to a trigger boundary and may overrun into the next interval.
    intervals = [refreshed_at.timestamp() // 4 for (refreshed_at,) in refresh_times[1:]]
    assert {later - earlier for earlier, later in pairwise(intervals)} == {1}


def test_dashboard_refreshes_are_complete_while_other_jobs_run(spark, awkward_dir):
    dashboard_df = live_dashboard_refresh(
        spark, awkward_dir, interval=timedelta(seconds=2)
    )
    hours_per_refresh = rows(
        dashboard_df.filter("metric = 'orders'").groupBy("refresh").count()
    )
    last_refresh = len(hours_per_refresh)
    assert last_refresh > 1
    assert hours_per_refresh == [
        (refresh, 24) for refresh in range(1, last_refresh + 1)
    ]
    # The recompute runs concurrently with the last flush, so it may or may not see the final hour.
    possible_results = [
        sql_rows(CAUGHT_UP_SERIES_SQL % f"2024-03-11 {hour}:00:00+00", awkward_dir)
        for hour in (13, 14)
    ]
    assert rows(
        dashboard_df.filter(dashboard_df.refresh == last_refresh),
        "metric",
        "position",
        "label",
        "value",
    ) in map(sorted, possible_results)
