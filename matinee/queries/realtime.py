"""Batch queries that run each step of the real-time recommender over full tables."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import history, neighbours
from matinee.operators.ranking import flatten
from matinee.operators.realtime import Recommender, compute_recent_similarities
from matinee.plans.realtime import (
    run_backfill,
    seed_from_recent_lists,
    load_stored_neighbours,
    upsert_neighbour_lists,
)
from matinee.sources.delimited import (
    parse_list_ratings,
    rating_events,
    parse_user_lists,
)
from matinee.sources.tables import Warehouse
from matinee.streaming.recommender import recs_table


def recent_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's 20 latest stored ratings."""
    latest_ratings = history.recent_ratings(Warehouse(spark, folder).read("ratings"))
    return latest_ratings.select("uid", "pos", "mid", "score", "ts")


def parse_recent_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the list store snapshot into typed rows of each user's 20 most recent ratings."""
    return _read_recent_ratings(Warehouse(spark, folder))


def neighbour_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the stored neighbour lists into a table of pairwise similarities."""
    return neighbours.neighbour_edges(Warehouse(spark, folder).read("movie_neighbours"))


def replace_stored_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a copy of the neighbour lists with entries above the threshold, and return it."""
    neighbour_lists = Warehouse(spark, folder).read("movie_neighbours")
    table = Warehouse.temporary(spark).table("movie_neighbours")
    table.replace(neighbour_lists)
    table.replace(neighbours.prune_lists(neighbour_lists, Recommender.evidence_above))
    return flatten(table.read(), "other_mid")


def similarity_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the similarity of each newly rated movie to each of the user's recent movies."""
    source = Warehouse(spark, folder)
    return compute_recent_similarities(
        _read_events(source),
        _read_recent_ratings(source),
        load_stored_neighbours(source),
    )


def candidate_movies(spark: SparkSession, folder: str) -> DataFrame:
    """For each message, return the 20 most similar movies that the user has not rated."""
    source = Warehouse(spark, folder)
    return _build_recommender(source).candidates(
        _read_events(source), source.read("ratings")
    )


def candidate_score_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's recommendations with their base score, likes, dislikes and boost."""
    source = Warehouse(spark, folder)
    return _build_recommender(source).explain(
        _read_events(source), _read_recent_ratings(source), source.read("ratings")
    )


def realtime_recs_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the real-time table from rating history, and return one row per user and rank."""
    source = Warehouse(spark, folder)
    target = Warehouse.temporary(spark)
    run_backfill(source, target, load_stored_neighbours(source))
    return flatten(recs_table(target).read().drop("last_seq"), keep_empty=True)


def realtime_recs_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the messages, and return the point-in-time recommendations for each one."""
    source = Warehouse(spark, folder)
    recs = _build_recommender(source).replay(
        _read_events(source), source.read("ratings")
    )
    return flatten(recs, keep_empty=True).select("seq", "pos", "uid", "mid", "score")


def upsert_user_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a table from the recent lists, upsert users' lists from the messages, and return it."""
    source = Warehouse(spark, folder)
    target = Warehouse.temporary(spark)
    table = recs_table(target, "upserted_recs")
    seed_from_recent_lists(source.read("recent_lists"), table)
    upsert_neighbour_lists(_read_events(source), load_stored_neighbours(source), table)
    return flatten(table.read(), keep_empty=True).select(
        "uid", "pos", "mid", "score", "last_seq"
    )


def _read_events(source: Warehouse) -> DataFrame:
    return rating_events(source.read("rating_messages"))


def _read_recent_ratings(source: Warehouse) -> DataFrame:
    return parse_list_ratings(parse_user_lists(source.read("recent_lists")))


def _build_recommender(source: Warehouse) -> Recommender:
    return Recommender(load_stored_neighbours(source))
