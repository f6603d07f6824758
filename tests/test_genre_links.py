"""Tests for similarity lookups by genre profile."""

from matinee.plans.realtime import build_genre_neighbours
from tests.helpers import rows_of
from tests.shuffles import sum_shuffle_metric


def test_lookup_shuffles_profile_pairs_instead_of_movie_pairs(
    spark, tiny_limits, warehouse
):
    movies = spark.range(4000).selectExpr(
        "id AS mid", "if(id < 2000, 'Drama', 'War') AS genres"
    )
    warehouse.replace("movies", movies)
    neighbours = build_genre_neighbours(warehouse)
    labelled_movies = neighbours.labelled(
        movies.select("mid").filter("mid IN (0, 1, 3000)")
    )
    others_expr = ", ".join(
        f"struct({mid}L AS other_mid, {list_id}L AS other_list_id)"
        for mid, list_id in labelled_movies.collect()
    )
    result = neighbours.against(
        labelled_movies.selectExpr("*", f"array({others_expr}) AS others"),
        "others",
        0.7,
    )
    assert rows_of(result.select("mid", "other_mid", "sim")) == [
        (0, 1, 1.0),
        (1, 0, 1.0),
    ]
    assert sum_shuffle_metric(result) < 20
