"""Evaluate the models on a held-out week: each must outperform its baseline without data leakage."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import rows
from tests.sql_check import run_sql, sql_rows
from tillstream.plans.learning import queries
from tillstream.sources.tables import table_path

PERIODS_CTE = """
    WITH past AS MATERIALIZED (SELECT * FROM {{valid_orders}} WHERE day BETWEEN '2024-02-05' AND '2024-03-03'),
    held_out AS MATERIALIZED (SELECT * FROM {{valid_orders}} WHERE day BETWEEN '2024-03-04' AND '2024-03-10'),
    week AS (SELECT DATE '2024-03-04' + range::INTEGER AS day FROM range(7))
"""


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def small_dir(request):
    return request.getfixturevalue(request.param)


def query_model_output(sql, data_dir, result_df):
    """Run `sql` with the training and holdout CTEs and the model output as table `result`, and return its rows."""
    return sql_rows(PERIODS_CTE + sql, data_dir, result=result_df.toArrow())


def test_hourly_forecast_beats_hourly_mean_baseline(spark, large_dir):
    sql = """
        SELECT sum(abs(predicted_orders - actual_orders)), sum(abs(coalesce(mean, 0) - actual_orders))
        FROM result LEFT JOIN (SELECT hour, count(*) / 28 AS mean FROM past GROUP BY hour) USING (hour)
    """
    [(error, baseline_error)] = query_model_output(
        sql, large_dir, queries.forecast_hourly_orders(spark, large_dir)
    )
    assert error < baseline_error


def test_hourly_forecast_covers_full_holdout_week(spark, small_dir):
    sql = """
        SELECT day, hour, count(item_id) FROM (SELECT day, unnest(range(24)) AS hour FROM week)
        LEFT JOIN held_out USING (day, hour) GROUP BY day, hour ORDER BY day, hour
    """
    forecast = rows(queries.forecast_hourly_orders(spark, small_dir))
    assert [row[:3] for row in forecast] == sql_rows(PERIODS_CTE + sql, small_dir)
    assert all(predicted >= 0 for *_, predicted in forecast)


def test_item_forecast_beats_item_mean_baseline(spark, large_dir):
    sql = """
        SELECT sum(abs(predicted_quantity - actual_quantity)), sum(abs(mean - actual_quantity))
        FROM result JOIN (SELECT item_id, sum(quantity) / 28 AS mean FROM past GROUP BY item_id) USING (item_id)
    """
    [(error, baseline_error)] = query_model_output(
        sql, large_dir, queries.forecast_item_demand(spark, large_dir)
    )
    assert error < baseline_error


def test_item_forecast_covers_every_known_item(spark, small_dir):
    sql = """
        SELECT item_id, day, coalesce(sum(quantity), 0) FROM (SELECT DISTINCT item_id, week.day FROM past, week)
        LEFT JOIN held_out USING (item_id, day) GROUP BY item_id, day ORDER BY item_id, day
    """
    forecast = rows(queries.forecast_item_demand(spark, small_dir))
    assert [row[:3] for row in forecast] == sql_rows(PERIODS_CTE + sql, small_dir)
    assert all(predicted >= 0 for *_, predicted in forecast)


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    sql = """
        , popular AS (
            SELECT user_id, item_id
            FROM (SELECT DISTINCT user_id FROM past)
            CROSS JOIN (SELECT item_id, count(DISTINCT user_id) AS buyers FROM past GROUP BY item_id)
            ANTI JOIN past USING (user_id, item_id)
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY buyers DESC, item_id) <= 5
        )
        SELECT (SELECT count(*) FROM result SEMI JOIN held_out USING (user_id, item_id)),
               (SELECT count(*) FROM popular SEMI JOIN held_out USING (user_id, item_id))
    """
    [(hits, baseline_hits)] = query_model_output(
        sql, large_dir, queries.recommend_items(spark, large_dir)
    )
    assert hits > baseline_hits


def test_recommends_up_to_five_unpurchased_items_per_user(spark, small_dir):
    sql = "SELECT user_id, list(item_id) FROM past WHERE user_id IS NOT NULL GROUP BY user_id"
    purchases_by_user = dict(sql_rows(PERIODS_CTE + sql, small_dir))
    recommendations = rows(queries.recommend_items(spark, small_dir))
    assert {user for user, *_ in recommendations} <= purchases_by_user.keys()
    for user in purchases_by_user:
        unpurchased = set().union(*purchases_by_user.values()) - set(
            purchases_by_user[user]
        )
        user_recs = [row[1:] for row in recommendations if row[0] == user]
        scores = [score for *_, score in user_recs]
        assert [position for position, *_ in user_recs] == list(
            range(1, min(5, len(unpurchased)) + 1)
        )
        assert len({item for _, item, _ in user_recs} & unpurchased) == len(user_recs)
        assert scores == sorted(scores, reverse=True)


def test_return_predictions_beat_constant_baseline_and_reach_recency_auc(
    spark, large_dir
):
    sql = """
        SELECT (SELECT avg((probability - returned::INTEGER) ** 2) FROM result),
               (SELECT var_pop(returned::INTEGER) FROM result),
               avg(sign(back.probability - gone.probability) + 1) / 2,
               avg(sign(back.last_day - gone.last_day) + 1) / 2
        FROM result back, result gone WHERE back.returned AND NOT gone.returned
    """
    predictions_df = queries.predict_user_return(spark, large_dir)
    [(brier_score, baseline_brier_score, auc, recency_auc)] = query_model_output(
        sql, large_dir, predictions_df
    )
    assert brier_score < baseline_brier_score
    assert auc >= recency_auc


def test_return_predictions_cover_every_known_user(spark, small_dir):
    sql = """
        SELECT user_id, max(day), EXISTS (SELECT 1 FROM held_out WHERE held_out.user_id = past.user_id)
        FROM past WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY user_id
    """
    predictions = rows(queries.predict_user_return(spark, small_dir))
    assert [row[:3] for row in predictions] == sql_rows(PERIODS_CTE + sql, small_dir)
    assert all(0 <= probability <= 1 for *_, probability in predictions)


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_segment_inertia_does_not_exceed_favourite_daypart_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sql = """
        , users AS (SELECT *, [morning_share, midday_share, afternoon_share, evening_share] AS shares FROM result),
        spread AS (
            SELECT segment, list_position(shares, list_max(shares)) AS favourite, count(*) * (
                var_pop(morning_share) + var_pop(midday_share) + var_pop(afternoon_share) + var_pop(evening_share)
            ) AS squares
            FROM users GROUP BY GROUPING SETS (segment, favourite)
        )
        SELECT sum(squares) FILTER (segment BETWEEN 0 AND 3), sum(squares) FILTER (favourite IS NOT NULL),
               (SELECT count(DISTINCT (shares, segment)) - count(DISTINCT shares) FROM users)
        FROM spread
    """
    [(inertia, baseline_inertia, split_profiles)] = query_model_output(
        sql, data_dir, queries.segment_users(spark, data_dir)
    )
    assert inertia <= baseline_inertia + 1e-9
    assert split_profiles == 0


def test_segments_cover_every_user(spark, small_dir):
    sql = """
        SELECT user_id, count(*), avg((hour < 11)::INTEGER), avg((hour BETWEEN 11 AND 13)::INTEGER),
               avg((hour BETWEEN 14 AND 17)::INTEGER), avg((hour > 17)::INTEGER)
        FROM {{valid_orders}} WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY user_id
    """
    users = rows(queries.segment_users(spark, small_dir))
    assert [row[:-1] for row in users] == [
        pytest.approx(row) for row in sql_rows(sql, small_dir)
    ]
    assert {row[-1] for row in users} <= {0, 1, 2, 3}


@pytest.mark.parametrize(
    "query, outcome",
    [
        (queries.forecast_hourly_orders, ["actual_orders"]),
        (queries.forecast_item_demand, ["actual_quantity"]),
        (queries.recommend_items, []),
        (queries.predict_user_return, ["returned"]),
    ],
)
def test_orders_outside_training_period_do_not_affect_predictions(
    spark, sample_dir, tmp_path, query, outcome
):
    training_orders = run_sql(
        PERIODS_CTE + "SELECT * EXCLUDE (day, hour, amount) FROM past", sample_dir
    )
    pq.write_table(training_orders, Path(table_path(str(tmp_path), "order_events")))
    assert rows(query(spark, str(tmp_path)).drop(*outcome)) == rows(
        query(spark, sample_dir).drop(*outcome)
    )
