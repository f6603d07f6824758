"""Statistics updated incrementally from the rating topic.

Running totals use Spark's streaming aggregation state. There is no watermark, so late ratings are
always counted. The state is one small row per movie, or per movie and month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matinee.operators.catalogue import GENRES
from matinee.operators.lookup import KeySet
from matinee.operators.statistics import (
    MOVIE_TOTALS_SCHEMA,
    TOP_MOVIES,
    genre_top_movies,
    mean_scores,
    merge_totals,
    monthly_rating_counts,
    score_totals,
)
from matinee.schemas import RECS, TABLES
from matinee.sources.delimited import rating_events
from matinee.sources.tables import Warehouse
from matinee.sources.versioned import VersionedTable
from matinee.streaming.batches import BATCH_INTERVAL, Batch, maintain


def monthly_counts_table(target: Warehouse) -> VersionedTable:
    location = target.path("live_monthly_counts")
    schema = TABLES["monthly_rating_counts"]
    return VersionedTable(target.spark, location, schema, ["yearmonth", "mid"])


def start_monthly_counts(
    messages: DataFrame, target: Warehouse, interval: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Upsert the counts that each batch changes, grouping ratings by event-time month (``ts``)."""
    counts = monthly_rating_counts(rating_events(messages))
    return maintain(
        monthly_counts_table(target), counts, lambda batch: batch.rows, interval
    )


def movie_totals_table(target: Warehouse) -> VersionedTable:
    return VersionedTable(
        target.spark, target.path("live_movie_totals"), MOVIE_TOTALS_SCHEMA, ["mid"]
    )


def start_movie_totals(
    messages: DataFrame,
    ratings: DataFrame,
    target: Warehouse,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Upsert totals for the movies in each batch. ``ratings`` is only read on the first start."""
    table = movie_totals_table(target)
    table.commit(score_totals(ratings, "mid"), 0)
    stream_totals = score_totals(rating_events(messages), "mid")
    return maintain(
        table,
        stream_totals,
        lambda batch: _merge_initial_totals(batch, table),
        interval,
    )


def genre_lists_table(target: Warehouse) -> VersionedTable:
    location = target.path("live_genre_top_movies")
    return VersionedTable(
        target.spark, location, f"genre STRING, recs {RECS}", ["genre"]
    )


def start_genre_lists(
    messages: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    target: Warehouse,
    genres: Sequence[str] = GENRES,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Upsert a genre's list of top movies whenever a batch changes it.

    Each batch ranks its movies against the current top movies. Any other movie can only enter a
    list if a listed movie's mean drops to or below the list's minimum score, so only those genres
    are fully recomputed from all totals. ``ratings`` is only read on the first start.
    """
    lists = genre_lists_table(target)
    totals = VersionedTable(
        target.spark, f"{lists.location}/totals", MOVIE_TOTALS_SCHEMA, ["mid"]
    )
    totals.commit(score_totals(ratings, "mid"), 0)

    def rank_movies(selected_genres: Sequence[str]) -> DataFrame:
        return genre_top_movies(movies, mean_scores(totals.read()), selected_genres)

    def compute_upserts(batch: Batch) -> DataFrame:
        totals.commit(_merge_initial_totals(batch, totals), batch.version)
        current_top = lists.read().selectExpr(
            "genre", "array_min(recs.score) AS last", "inline(recs)"
        )
        ids = batch.rows.select("mid").union(current_top.select("mid"))
        candidates = KeySet(ids, batch.size + TOP_MOVIES * len(genres))
        means = mean_scores(totals.current(candidates.rows_of(totals.read_versions())))
        demoted = current_top.join(means, "mid").filter(
            "avg_score < score AND avg_score <= last"
        )
        updated = genre_top_movies(candidates.rows_of(movies), means, genres)
        if stale_genres := [
            genre for (genre,) in demoted.select("genre").distinct().collect()
        ]:
            updated = updated.filter(~updated.genre.isin(stale_genres)).union(
                rank_movies(stale_genres)
            )
        return updated.join(lists.read(), ["genre", "recs"], "left_anti")

    lists.commit(rank_movies(genres), 0)
    stream_totals = score_totals(rating_events(messages), "mid")
    return maintain(lists, stream_totals, compute_upserts, interval, [totals])


def _merge_initial_totals(batch: Batch, table: VersionedTable) -> DataFrame:
    initial_totals = batch.keys("mid").rows_of(table.starting_rows())
    return merge_totals(initial_totals.unionByName(batch.rows), "mid")
