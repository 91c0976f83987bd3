"""Check that each approximate query matches the exact result within its stated error bound."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.builders import rows
from tests.sql_check import sql_rows
from tillstream.plans.estimates import queries


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_users_are_within_five_percent(spark, data_dir):
    sql = """
        WITH bought AS MATERIALIZED (SELECT day, user_id FROM {{valid_orders}} WHERE user_id IS NOT NULL)
        SELECT day, count(*), count(DISTINCT user_id),
               (SELECT count(DISTINCT user_id) FROM bought week WHERE own.day - week.day BETWEEN 0 AND 6)
        FROM bought own GROUP BY day ORDER BY day
    """
    assert rows(queries.approx_active_users(spark, data_dir)) == [
        (
            day,
            order_count,
            pytest.approx(daily_users, rel=0.05, abs=2),
            pytest.approx(weekly_users, rel=0.05, abs=2),
        )
        for day, order_count, daily_users, weekly_users in sql_rows(sql, data_dir)
    ]


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    sql = """
        SELECT arrival_day, list_sort(list(arrival - instant)) FROM {{timed_orders}}
        WHERE instant IS NOT NULL GROUP BY arrival_day
    """
    delays_by_day = dict(sql_rows(sql, data_dir))
    estimates = rows(queries.approx_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (day, len(delays)) for day, delays in delays_by_day.items()
    )
    for day, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles):
            assert delay in delays_by_day[day]
            assert (
                bisect_left(delays_by_day[day], delay)
                <= (probability + 0.005) * count + 1
            )
            assert (
                bisect_right(delays_by_day[day], delay)
                >= (probability - 0.005) * count - 1
            )


def test_heavy_hitters_are_all_reported_and_infrequent_items_excluded(
    spark, configure, data_dir
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2000)
    sql = """
        SELECT day, item_id, sum(quantity)::BIGINT, (sum(sum(quantity)) OVER (PARTITION BY day))::BIGINT
        FROM {{valid_orders}} WHERE quantity > 0 GROUP BY day, item_id
    """
    exact = {
        (day, item): (units, total)
        for day, item, units, total in sql_rows(sql, data_dir)
    }
    estimates = {
        (day, item): rest
        for day, item, *rest in rows(queries.approx_heavy_items(spark, data_dir))
    }
    assert {
        key for key, (units, total) in exact.items() if units >= 0.02 * total
    } <= estimates.keys()
    for key, (estimate, day_quantity) in estimates.items():
        units, total = exact[key]
        assert day_quantity == total
        assert units >= 0.01 * total
        assert abs(estimate - units) <= 0.005 * total


def test_sampled_totals_are_within_six_standard_errors(spark, data_dir):
    sql = """
        SELECT category, count(*), sum(amount)::BIGINT, sum(amount::DOUBLE ** 2) FROM {{valid_orders}} GROUP BY category
    """
    exact = {category: totals for category, *totals in sql_rows(sql, data_dir)}
    estimates = {
        category: rest
        for category, *rest in rows(queries.sampled_revenue_estimate(spark, data_dir))
    }
    assert {
        category
        for category, (exact_orders, _, _) in exact.items()
        if exact_orders >= 200
    } <= estimates.keys()
    for category, (
        sample_size,
        estimated_orders,
        estimated_revenue,
    ) in estimates.items():
        exact_orders, exact_revenue, sum_of_squares = exact[category]
        assert estimated_orders == 10 * sample_size
        assert abs(estimated_orders - exact_orders) <= 18 * math.sqrt(exact_orders)
        assert abs(estimated_revenue - exact_revenue) <= 18 * math.sqrt(sum_of_squares)


def test_sample_depends_on_seed_but_not_input_partitioning(spark, configure, large_dir):
    baseline = rows(queries.sampled_revenue_estimate(spark, large_dir))
    configure("spark.sql.files.maxPartitionBytes", "256k")
    assert rows(queries.sampled_revenue_estimate(spark, large_dir)) == baseline
    assert rows(queries.sampled_revenue_estimate(spark, large_dir, seed=2)) != baseline
