"""Tests for reading rating history when a batch has too many users to broadcast."""

from matinee.operators.lookup import KeySet
from tests.helpers import rows_of
from tests.shuffles import sum_shuffle_metric


def test_table_is_prefiltered_only_when_no_shuffle_is_needed(spark, request):
    users = spark.range(2).toDF("uid")
    ratings = spark.range(9).toDF("uid")
    assert rows_of(KeySet(users, 2).narrowed(ratings)) == [(0,), (1,)]
    request.getfixturevalue("tiny_limits")
    history = KeySet(users, 2).narrowed(ratings)
    assert rows_of(history) == rows_of(ratings)
    assert sum_shuffle_metric(history) == 0
