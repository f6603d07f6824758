"""Populate and serve the real-time recommendations table."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.functions.lists import empty_if_null
from matinee.operators.neighbours import Neighbours, SharedNeighbours
from matinee.operators.ranking import get_latest_by_key, collect_recs
from matinee.operators.realtime import Recommender
from matinee.operators.search import LIST_LENGTH, find_similar_movies
from matinee.operators.vectors import N_FACTORS, Vectors
from matinee.plans.content import genre_profiles
from matinee.sources.delimited import parse_list_ratings, parse_user_lists
from matinee.sources.scratch import cached
from matinee.sources.tables import Warehouse
from matinee.sources.topic import Topic
from matinee.sources.versioned import VersionedTable
from matinee.streaming.batches import BATCH_INTERVAL
from matinee.streaming.recommender import (
    recs_table,
    start_recommender,
    unkeyed_recs_table,
)


def load_stored_neighbours(source: Warehouse) -> Neighbours:
    """Load the neighbours from ``movie_neighbours``, regardless of which job wrote the table."""
    return Neighbours.from_stored(source.read("movie_neighbours"))


def rebuild_factor_neighbours(
    source: Warehouse, target: Warehouse, n_factors: int = N_FACTORS
) -> Neighbours:
    """Rebuild ``movie_neighbours`` from ``movie_factors``, and load the result."""
    movie_vectors = Vectors.usable(source.read("movie_factors"), "mid", n_factors)
    target.replace("movie_neighbours", find_similar_movies(movie_vectors))
    return Neighbours.from_ranked(target.read("movie_neighbours"))


def build_genre_neighbours(source: Warehouse) -> Neighbours:
    """Build all genre-based neighbours, which also cover unrated (cold-start) movies."""
    profiles = genre_profiles(source.read("movies"))
    return SharedNeighbours.from_profiles(
        profiles.lists(), profiles.members(), profiles.links()
    )


def serve(
    source: Warehouse,
    target: Warehouse,
    neighbours: Neighbours,
    messages: DataFrame | None = None,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Start the streaming recommender on ``messages``, by default the ``rating_messages`` table."""
    if messages is None:
        messages = source.table("rating_messages").stream()
    ratings = source.table("ratings")
    recent_lists = source.table("recent_lists")
    recommender = Recommender(neighbours)
    return start_recommender(
        messages, recommender, ratings, recent_lists, target, interval
    )


def process_backlog(
    source: Warehouse, target: Warehouse, topic: Topic, neighbours: Neighbours
) -> DataFrame:
    """Process all available records of an unkeyed topic, and return the stored recommendations.

    The topic's options limit the batch size. If interrupted, repeat the call to resume.
    """
    serve(source, target, neighbours, topic.records(), interval=None).awaitTermination()
    return unkeyed_recs_table(target).read()


def swap_neighbours(
    query: StreamingQuery,
    source: Warehouse,
    target: Warehouse,
    new_neighbours: Neighbours,
    messages: DataFrame | None = None,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Restart a query from :func:`serve` with new neighbours, resuming at its next message.

    Preloaded neighbours keep downtime short. A user's list is unchanged until their next rating.
    """
    query.stop()
    return serve(source, target, new_neighbours, messages, interval)


def run_backfill(
    source: Warehouse, target: Warehouse, neighbours: Neighbours, keyed: bool = True
) -> bool:
    """Backfill initial recommendations for every user, and return whether the backfill ran.

    A table that already has seed rows or updates is left unchanged.
    """
    table = recs_table(target) if keyed else unkeyed_recs_table(target)
    if table.live_folders():
        return False
    table.commit(Recommender(neighbours).backfill(source.read("ratings")), 0)
    return True


def seed_from_recent_lists(recent_lists: DataFrame, table: VersionedTable) -> None:
    """Seed the table with each user's own recent ratings from the list store."""
    user_lists = parse_user_lists(recent_lists)
    recs = user_lists.select("uid").join(
        collect_recs(parse_list_ratings(user_lists), ["uid"]), "uid", "left"
    )
    table.commit(recs.withColumn("recs", empty_if_null("recs")), 0)


def upsert_neighbour_lists(
    events: DataFrame, neighbours: Neighbours, table: VersionedTable, n_batches: int = 3
) -> None:
    """Upsert each user's list with the nearest neighbours of the movie in their latest event.

    Events are split into even ``seq`` ranges and committed as versions 1 to ``n_batches``.
    Repeating the call after an interruption skips batches that are already committed.
    """
    with cached(events.select("seq", "uid", "mid")) as updates:
        min_seq, max_seq = updates.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is None:
            return
        bounds = [
            min_seq + (max_seq + 1 - min_seq) * i // n_batches
            for i in range(n_batches + 1)
        ]
        for version, (start, end) in enumerate(pairwise(bounds), start=1):
            latest_events = get_latest_by_key(
                updates.filter(f"seq >= {start} AND seq < {end}"), "uid", ["seq"]
            )
            recs = neighbours.attach(latest_events, str(LIST_LENGTH), how="left")
            batch = recs.select(
                "uid", F.expr("seq AS last_seq"), empty_if_null("recs").alias("recs")
            )
            table.commit(batch, version)
    table.compact()
