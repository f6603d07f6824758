"""Tests for excluding a user's rated movies from the search."""

from matinee.operators.search import recommend
from matinee.session import override_settings
from tests.helpers import rows_of, table, vectors
from tests.shuffles import sum_shuffle_metric


def test_exclusions_do_not_reshuffle_vectors(spark):
    users = vectors(spark, {uid: [uid + 1] * 50 for uid in range(500)})
    movies = vectors(spark, {1: [1] * 50})
    rated = table(spark, "uid BIGINT, mid BIGINT", [(1, 1)])
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        bytes_with_exclusions = sum_shuffle_metric(
            recommend(users, movies, rated=rated), "dataSize"
        )
    assert bytes_with_exclusions < 1.2 * sum_shuffle_metric(
        recommend(users, movies), "dataSize"
    )


def test_exclusions_apply_only_to_matching_user_across_batches(spark):
    users = vectors(spark, {uid: [1] for uid in (2, 4, 6)})
    movies = vectors(spark, {7: [2], 8: [1]})
    pairs = [(1, 7), (2, 7), (3, 8), (6, 7), (6, 8), (7, 7), (None, 8), (4, None)]
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        recs = rows_of(
            recommend(users, movies, rated=table(spark, "uid INT, mid BIGINT", pairs))
        )
    assert recs == [(2, [(8, 1.0)]), (4, [(7, 2.0), (8, 1.0)])]
