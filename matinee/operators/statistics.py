"""Popularity and mean scores. All metrics are built from sums, allowing map-side aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.months import has_month, year_month
from matinee.functions.numbers import is_finite
from matinee.operators.catalogue import GENRES, match_genres
from matinee.operators.ranking import collect_recs, top_k

TOP_MOVIES = 10
TOTAL_COLUMNS = ("n_ratings", "n_scores", "score_sum")
MOVIE_TOTALS_SCHEMA = "mid BIGINT, n_ratings BIGINT, n_scores BIGINT, score_sum DOUBLE"


def filter_finite_scores(ratings: DataFrame) -> DataFrame:
    """Return the ratings that have a finite score."""
    return ratings.filter(is_finite("score"))


def with_month(ratings: DataFrame) -> DataFrame:
    """Add ``yearmonth``, which is null where the timestamp is missing or out of range."""
    return ratings.withColumn("yearmonth", year_month("ts"))


def score_totals(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate batch or streaming ratings into mergeable totals per group.

    ``n_ratings`` counts all rows; ``n_scores`` and ``score_sum`` include only finite scores.
    """
    finite_score = F.when(is_finite("score"), F.col("score"))
    return ratings.groupBy(*group_cols).agg(
        F.count("*").alias("n_ratings"),
        F.count(finite_score).alias("n_scores"),
        F.coalesce(F.sum(finite_score), F.lit(0.0)).alias("score_sum"),
    )


def merge_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Sum partial totals computed from disjoint sets of ratings."""
    return totals.groupBy(*group_cols).agg(
        *(F.sum(column).alias(column) for column in TOTAL_COLUMNS)
    )


def with_mean(totals: DataFrame) -> DataFrame:
    """Add ``avg_score`` to totals; it is null for groups with no finite scores."""
    return totals.withColumn("avg_score", F.try_divide("score_sum", "n_scores"))


def mean_scores(movie_totals: DataFrame) -> DataFrame:
    """Compute ``(mid, avg_score)`` from totals, for movies with at least one finite score."""
    return with_mean(movie_totals.filter("n_scores > 0")).select("mid", "avg_score")


def average_scores(ratings: DataFrame) -> DataFrame:
    """Return ``(mid, avg_score)``: the unweighted mean of finite scores, with no minimum count."""
    return (
        filter_finite_scores(ratings)
        .groupBy("mid")
        .agg(F.avg("score").alias("avg_score"))
    )


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Return all-time popularity as ``(mid, n_ratings)``, counting every row."""
    return ratings.groupBy("mid").agg(F.count("*").alias("n_ratings"))


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Return ``(yearmonth, mid, n_ratings)`` for all months of batch or streaming ratings."""
    ratings_with_month = with_month(ratings.filter(has_month("ts")))
    return ratings_with_month.groupBy("yearmonth", "mid").agg(
        F.count("*").alias("n_ratings")
    )


def monthly_top_movies(
    ratings: DataFrame, movies: DataFrame, k: int = TOP_MOVIES
) -> DataFrame:
    """Return each month's ``k`` most-rated movies, with catalogue titles where available."""
    top_movies = top_k(
        monthly_rating_counts(ratings), ["yearmonth"], [F.desc("n_ratings"), "mid"], k
    )
    with_titles = top_movies.join(movies.select("mid", "title"), "mid", "left")
    return with_titles.select("yearmonth", "pos", "mid", "n_ratings", "title")


def movies_with_score(movies: DataFrame, averages: DataFrame) -> DataFrame:
    """Return the catalogue's rated movies, each with its ``avg_score``."""
    return movies.join(averages, "mid")


def genre_top_movies(
    movies: DataFrame,
    averages: DataFrame,
    genres: Sequence[str] = GENRES,
    k: int = TOP_MOVIES,
) -> DataFrame:
    """Return ``(genre, recs)`` with each genre's top ``k`` movies by mean score."""
    rated_movies = movies_with_score(movies.select("mid", "genres"), averages)
    genre_scores = match_genres(rated_movies, genres).selectExpr(
        "genre", "mid", "avg_score AS score"
    )
    return collect_recs(
        top_k(genre_scores, ["genre"], [F.desc("score"), "mid"], k), ["genre"]
    )


def rated_ids(ratings: DataFrame) -> DataFrame:
    """Return the distinct user and movie ids as ``(side, id)``, scanning the ratings once."""
    return ratings.selectExpr(
        "explode(map('user', uid, 'movie', mid)) AS (side, id)"
    ).distinct()
