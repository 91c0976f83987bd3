"""Check the physical plan properties that the jobs rely on to scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from tillstream.operators.frames import empty
from tillstream.operators.serving import DailyMetrics
from tillstream.plans import scratch
from tillstream.plans.catalog import all_queries
from tillstream.schema import COUNTER_SCHEMA, QUANTITY, REVENUE

QUERIES = all_queries()


def get_query_plan(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("enrich_orders", 1, 0),
        ("batch_revenue_by_category", 1, 1),
        ("batch_item_quantity", 1, 1),
        ("counter_export", 1, 1),
        ("decimal_revenue", 1, 1),
        ("order_quality_report", 1, 1),
        ("archive_topic_reconcile", 2, 1),
        ("archive_schema_profile", 1, 2),
        ("user_summary", 1, 2),
        ("revenue_rollup", 1, 4),
        ("top_items", 2, 2),
        ("daily_snapshot", 4, 3),
        ("metric_envelope", 4, 4),
    ],
)
def test_reports_stay_in_the_jvm_with_few_scans_and_shuffles(
    spark, sample_dir, name, scans, shuffles
):
    nodes = get_plan_nodes(get_query_plan(QUERIES[name](spark, sample_dir)))
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (scans, shuffles)
    assert not [
        node for node in nodes if re.search("Python|Pandas|Arrow|Join|Cartesian", node)
    ]


@pytest.mark.parametrize(
    "name", ["serve_metric_requests", "revenue_as_served", "ingest_gaps", "peak_load"]
)
def test_temporal_lookups_avoid_nested_loop_joins_and_single_partition(
    spark, awkward_dir, name
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        get_query_plan(QUERIES[name](spark, awkward_dir)),
    )


def test_view_prunes_unused_columns(spark, sample_dir):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)",
        get_query_plan(QUERIES["batch_item_quantity"](spark, sample_dir)),
    )
    assert not re.search("order_id|user_id|arrival_ts", read_schema)


def test_valid_json_line_is_parsed_once(spark, sample_dir):
    assert (
        get_query_plan(QUERIES["archive_day_index"](spark, sample_dir)).count(
            "from_json"
        )
        == 1
    )


@pytest.mark.parametrize("name", ["top_items", "daily_snapshot"])
def test_top_items_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), 5, Partial", get_query_plan(QUERIES[name](spark, sample_dir))
    )


@pytest.mark.parametrize("name", ["view_query", "daily_snapshot"])
def test_latest_version_lookup_avoids_sort_aggregate(spark, sample_dir, name):
    assert "SortAggregate" not in get_query_plan(QUERIES[name](spark, sample_dir))


def test_day_filter_is_pushed_down_to_file_scan(spark, awkward_dir):
    versions = scratch.restore_views(spark, awkward_dir).versions()
    metrics = DailyMetrics.for_days(
        versions, empty(spark, COUNTER_SCHEMA), "2024-03-11"
    )
    assert re.search(
        r"PartitionFilters: .*day#\d+ = 2024-03-11",
        get_query_plan(metrics.table(QUANTITY)),
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(day,2024-03-11\)",
        get_query_plan(metrics.table(REVENUE)),
    )
