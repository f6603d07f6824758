"""Offline evaluation of recommendations against held-out likes."""

import math
from collections.abc import Mapping
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import ROW_BYTES, broadcast_or_salted_join
from matinee.operators.lookup import KeySet
from matinee.operators.ranking import explode_count, add_global_rank, top_k
from matinee.operators.realtime import Recommender
from matinee.operators.search import LIST_LENGTH
from matinee.operators.statistics import rating_counts
from matinee.sources.scratch import (
    checkpoint_and_count,
    checkpoint_eagerly,
    write_and_observe,
)

METRICS = ("precision_at_20", "recall_at_20", "ndcg_at_20")

# Size of the head of the popularity ranking, as a multiple of the recommendation list length.
_HEAD_SIZE_FACTOR = 5


def get_holdout_likes(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(uid, mid)`` pairs liked in ``events`` and absent from ``ratings``."""
    liked = (
        events.filter(F.col("score") > Recommender.like_above)
        .select("uid", "mid")
        .distinct()
    )
    return liked.join(
        ratings.select("uid", "mid").distinct(), ["uid", "mid"], "left_anti"
    )


def recommend_popular_unseen(
    users: DataFrame, ratings: DataFrame, limit: int = LIST_LENGTH
) -> DataFrame:
    """Return ``(uid, pos, mid)`` for the most-rated movies that each user has not rated.

    Nearly every list is filled from the head of the ranking, so only the ratings of those movies
    are shuffled. Users who have rated most of the head fall back to the full ranking.
    """
    ranking = add_global_rank(
        rating_counts(ratings), [F.desc("n_ratings"), "mid"]
    ).select("mid", "rank")
    ranking, n_movies = checkpoint_and_count(ranking)
    n_head = _HEAD_SIZE_FACTOR * limit
    head = ranking.filter(f"rank <= {n_head}")
    head_ratings = broadcast_or_salted_join(
        ratings.select("uid", "mid"), head, ["mid"], lookup_bytes=n_head * ROW_BYTES
    )
    seen = head_ratings.groupBy("uid").agg(F.collect_set("rank").alias("seen"))
    unseen_sql = f"slice(array_except(sequence(1L, {n_head}), coalesce(seen, array())), 1, {limit})"
    is_full = F.size("ranks") == limit
    unseen_ranks, metrics = write_and_observe(
        users.join(seen, "uid", "left").selectExpr("uid", f"{unseen_sql} AS ranks"),
        n_others=F.count_if(~is_full),
    )
    positions = unseen_ranks.filter(is_full).selectExpr(
        "uid", "posexplode(ranks) AS (place, rank)"
    )
    with_movie_ids = broadcast_or_salted_join(
        positions, head, ["rank"], lookup_bytes=n_head * ROW_BYTES
    )
    head_recs = with_movie_ids.selectExpr("uid", "place + 1 AS pos", "mid")
    if not metrics["n_others"]:
        return head_recs
    fallback_users = unseen_ranks.filter(~is_full).select("uid")
    fallback_ratings = KeySet(fallback_users, metrics["n_others"]).rows_of(ratings)
    return head_recs.union(
        _get_top_unseen(fallback_users, fallback_ratings, ranking, n_movies, limit)
    )


def _get_top_unseen(
    users: DataFrame, ratings: DataFrame, ranking: DataFrame, n_movies: int, limit: int
) -> DataFrame:
    """Return ``(uid, pos, mid)`` for each user's top unrated movies in the full ranking.

    Only rated movies are skipped, so a user's search depth is ``limit`` plus the number of movies
    they have rated. The cost therefore scales with the ratings, not with users times movies.
    """
    ranking_bytes = n_movies * ROW_BYTES
    seen = broadcast_or_salted_join(
        ratings.select("uid", "mid").distinct(),
        ranking,
        ["mid"],
        lookup_bytes=ranking_bytes,
    )
    seen = checkpoint_eagerly(seen.select("uid", "rank"))
    depths = users.join(seen.groupBy("uid").count(), "uid", "left").selectExpr(
        "uid", f"least({limit} + coalesce(count, 0), {n_movies}L) AS depth"
    )
    unseen = explode_count(depths, "depth", "rank").join(
        seen, ["uid", "rank"], "left_anti"
    )
    top_unseen = top_k(unseen, ["uid"], ["rank"], limit)
    return broadcast_or_salted_join(
        top_unseen, ranking, ["rank"], lookup_bytes=ranking_bytes
    ).select("uid", "pos", "mid")


def compute_ranking_metrics(
    recs_by_name: Mapping[str, DataFrame], targets: DataFrame
) -> DataFrame:
    """Evaluate each recommender's ``(uid, pos, mid)`` against the distinct ``targets(uid, mid)``.

    Return one row per recommender and user with a target. A missing list is treated as empty.
    """
    all_recs = reduce(
        DataFrame.union,
        (
            df.select(F.lit(name).alias("recommender"), "uid", "pos", "mid")
            for name, df in recs_by_name.items()
        ),
    )
    hit_stats = (
        all_recs.join(targets.withColumn("hit", F.lit(1)), ["uid", "mid"], "left")
        .groupBy("recommender", "uid")
        .agg(
            F.expr("int(count(*)) AS n_listed"),
            F.expr("int(count(hit)) AS n_hits"),
            F.expr("sum(hit / log2(pos + 1)) AS gain"),
        )
    )
    ideal_dcg_lookup = F.lit(
        list(accumulate(1 / math.log2(pos + 2) for pos in range(LIST_LENGTH)))
    )
    ideal_dcg = ideal_dcg_lookup[F.expr(f"int(least(n_targets, {LIST_LENGTH})) - 1")]
    return (
        targets.groupBy("uid")
        .agg(F.count("*").alias("n_targets"))
        .withColumn("recommender", F.explode(F.lit(list(recs_by_name))))
        .join(hit_stats, ["recommender", "uid"], "left")
        .fillna(0)
        .select(
            "recommender",
            "uid",
            "n_listed",
            "n_targets",
            "n_hits",
            F.expr(f"n_hits / {LIST_LENGTH} AS precision_at_20"),
            F.expr("n_hits / n_targets AS recall_at_20"),
            (F.col("gain") / ideal_dcg).alias("ndcg_at_20"),
        )
    )


def average_ranking_metrics(user_metrics: DataFrame) -> DataFrame:
    """Average the per-user output of :func:`compute_ranking_metrics` for each recommender."""
    means = (F.avg(metric).alias(metric) for metric in METRICS)
    return user_metrics.groupBy("recommender").agg(
        F.count("*").alias("n_users"), *means
    )
