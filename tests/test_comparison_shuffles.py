"""Tests for shuffle volume in the recommender comparison."""

from matinee.operators.comparison import recommend_popular_unseen
from matinee.operators.lookup import KeySet
from tests.helpers import rows_of
from tests.shuffles import sum_shuffle_metric


def test_scans_deeper_ranks_only_for_users_who_rated_top_movies(spark):
    rated_mids_expr = "if(id = 0, sequence(0L, 29), concat(array(0L), sequence(100 * id, 100 * id + 49)))"
    ratings = spark.range(200).selectExpr(
        "id AS uid", f"explode({rated_mids_expr}) AS mid"
    )
    result = recommend_popular_unseen(spark.range(201).toDF("uid"), ratings, limit=2)
    typical_recs = [(uid, pos, pos) for uid in range(1, 200) for pos in (1, 2)]
    assert rows_of(result) == [
        (0, 1, 100),
        (0, 2, 101),
        *typical_recs,
        (200, 1, 0),
        (200, 2, 1),
    ]
    assert sum_shuffle_metric(result) < 200


def test_history_of_large_user_set_is_not_reshuffled_per_consumer(spark, tiny_limits):
    ratings = spark.range(20).selectExpr("id % 10 AS uid", "id AS mid")
    history = KeySet(spark.range(2).toDF("uid"), 2).joined_once(ratings)
    assert rows_of(history) == [(0, 0), (0, 10), (1, 1), (1, 11)]
    assert sum_shuffle_metric(history) == 0
