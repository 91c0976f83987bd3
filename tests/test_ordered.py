import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, rows
from tillstream.operators import ordered
from tillstream.schema import struct_of

SCHEMA = struct_of(key="string", step="long", value="long")


@pytest.fixture
def records(configure):
    """Return skewed rows in which one hot key spans several range partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(3)
    return sorted(
        (rng.choice(["", "a", "hot", "hot", "hot", "z"]), step, rng.randint(-9, 99))
        for step in range(500)
    )


def reference_running_values(records, cumulative_fn):
    groups = [list(group) for _, group in groupby(records, lambda record: record[0])]
    return [
        (*record, value)
        for group in groups
        for record, value in zip(group, cumulative_fn([row[2] for row in group]))
    ]


def test_running_sums_carry_across_range_partitions(spark, records):
    result_df = ordered.with_running_sums(
        make_df(spark, SCHEMA, records),
        ["key"],
        [F.asc("step")],
        {"total": F.col("value")},
    )
    assert rows(result_df, *SCHEMA.names, "total") == reference_running_values(
        records, accumulate
    )


def test_preceding_max_excludes_current_row(spark, records):
    result_df = ordered.with_preceding_max(
        make_df(spark, SCHEMA, records),
        ["key"],
        [F.asc("step")],
        {"best": F.col("value")},
    )
    assert rows(result_df, *SCHEMA.names, "best") == reference_running_values(
        records, lambda values: [None, *accumulate(values, max)]
    )


def test_row_number_is_global_without_partition_keys(spark, records):
    ranked_df = ordered.with_row_number(
        make_df(spark, SCHEMA, records), [], [F.desc("step")]
    )
    assert rows(ranked_df, "position", "step") == [
        (position, 500 - position) for position in range(1, 501)
    ]


def test_explode_positions_handles_any_count(spark):
    counts_df = make_df(spark, struct_of(count="long"), [[-1], [0], [2], [9000]])
    expected = [
        (-1, 0),
        (0, 0),
        (2, 1),
        (2, 2),
        *[(9000, position) for position in range(1, 9001)],
    ]
    assert rows(ordered.explode_positions(counts_df, F.col("count"))) == expected
