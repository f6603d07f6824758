"""Tests for scoring candidate movie pairs by tag similarity."""

from matinee.operators.tag_similarity import find_tag_neighbours
from tests.helpers import rows_of
from tests.shuffles import sum_shuffle_metric


def test_pairs_are_not_shuffled_once_per_term(spark, tiny_limits):
    tag_expr = "explode(transform(sequence(1, 60), n -> string(n))) AS tag"
    tags = spark.range(50).selectExpr("id AS mid", tag_expr)
    pairs = find_tag_neighbours(spark.range(200).toDF("mid"), tags)
    assert rows_of(pairs.selectExpr("count(*)", "min(score)", "max(score)")) == [
        (1000, 1.0, 1.0)
    ]
    assert sum_shuffle_metric(pairs) < 1000 * 60 / 3
