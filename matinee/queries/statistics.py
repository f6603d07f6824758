"""Popularity, mean score and ranking queries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import statistics
from matinee.operators.catalogue import latest_movies, match_genres
from matinee.operators.ranking import flatten
from matinee.plans.load import Delivery, load_typed
from matinee.plans.statistics import (
    register_views,
    run_statistics,
    store_monthly_counts,
)
from matinee.sources.tables import Warehouse


def statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the four statistics tables, and return their union; ``result`` identifies the table."""
    target = Warehouse.temporary(spark)
    run_statistics(Warehouse(spark, folder), target)
    counts = target.read("rating_counts").selectExpr(
        "'counts' AS result",
        "'' AS label",
        "mid",
        "n_ratings AS n",
        "double(NULL) AS score",
        "int(NULL) AS pos",
    )
    monthly = target.read("monthly_rating_counts")
    averages = target.read("average_scores")
    genre_top = flatten(target.read("genre_top_movies"))
    other_results = [
        monthly.selectExpr(
            "'monthly'", "yearmonth", "mid", "n_ratings", "NULL", "NULL"
        ),
        averages.selectExpr("'averages'", "''", "mid", "NULL", "avg_score", "NULL"),
        genre_top.selectExpr("'genre_top'", "genre", "mid", "NULL", "score", "pos"),
    ]
    return reduce(DataFrame.union, other_results, counts)


def rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return each movie's rating count."""
    source = Warehouse(spark, folder)
    target = Warehouse.temporary(spark)
    target.replace("rating_counts", statistics.rating_counts(source.read("ratings")))
    return target.read("rating_counts")


def monthly_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return each movie's rating count per UTC month."""
    source = Warehouse(spark, folder)
    target = Warehouse.temporary(spark)
    store_monthly_counts(
        statistics.monthly_rating_counts(source.read("ratings")), target
    )
    return target.read("monthly_rating_counts")


def average_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return each movie's mean score."""
    source = Warehouse(spark, folder)
    target = Warehouse.temporary(spark)
    target.replace("average_scores", statistics.average_scores(source.read("ratings")))
    return target.read("average_scores")


def genre_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ten top-rated movies of each genre, and return one row per genre and rank."""
    source = Warehouse(spark, folder)
    return _rank_genres(
        source.read("movies"), source.read("ratings"), Warehouse.temporary(spark)
    )


def files_to_genre_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered movies and ratings into tables, then use them to rank movies per genre."""
    source = Warehouse(spark, folder)
    target = Warehouse.temporary(spark)
    load_typed(Delivery.stored_in(source, "movie_lines", "rating_lines"), target)
    movies = latest_movies(target.read("delivered_movies"))
    top_movies = _rank_genres(movies, target.read("delivered_ratings"), target)
    return top_movies.join(movies, "mid").select(
        "genre", "pos", "mid", "title", "score"
    )


def movies_with_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return every rated movie in the catalogue with its mean score."""
    source = Warehouse(spark, folder)
    averages = statistics.average_scores(source.read("ratings"))
    return statistics.movies_with_score(source.read("movies"), averages)


def genre_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per catalogue movie and matching genre, for the genres used in rankings."""
    return match_genres(Warehouse(spark, folder).read("movies")).select(
        "genre", "mid", "title"
    )


def user_score_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mergeable sum and count of each user's finite scores."""
    totals = statistics.score_totals(Warehouse(spark, folder).read("ratings"), "uid")
    return totals.select("uid", "score_sum", "n_scores")


def sql_ratings_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Register the SQL views, and query them for every rating with its month."""
    register_views(Warehouse(spark, folder))
    return spark.sql("SELECT mid, score, yearmonth FROM ratings_by_month")


def monthly_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most-rated movies of each month."""
    source = Warehouse(spark, folder)
    return statistics.monthly_top_movies(source.read("ratings"), source.read("movies"))


def rated_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct user and movie IDs in the ratings."""
    return statistics.rated_ids(Warehouse(spark, folder).read("ratings"))


def _rank_genres(movies: DataFrame, ratings: DataFrame, target: Warehouse) -> DataFrame:
    rankings = statistics.genre_top_movies(movies, statistics.average_scores(ratings))
    target.replace("genre_top_movies", rankings)
    return flatten(target.read("genre_top_movies"))
