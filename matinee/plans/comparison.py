"""Offline comparison of the recommenders on holdout ratings."""

from matinee.operators.comparison import (
    get_holdout_likes,
    compute_ranking_metrics,
    average_ranking_metrics,
    recommend_popular_unseen,
)
from matinee.operators.lookup import KeySet
from matinee.operators.ranking import flatten
from matinee.operators.realtime import Recommender
from matinee.operators.search import recommend
from matinee.operators.vectors import N_FACTORS, Vectors
from matinee.plans.realtime import load_stored_neighbours
from matinee.session import run_concurrently
from matinee.sources.delimited import rating_events
from matinee.sources.scratch import checkpoint_and_count, checkpoint_eagerly
from matinee.sources.tables import Warehouse


def run_comparison(
    source: Warehouse, target: Warehouse, n_factors: int = N_FACTORS
) -> None:
    """Overwrite ``comparison_by_user`` with metrics and ``comparison_report`` with their means.

    The factor model, popularity baseline and real-time recommender each recommend unseen movies
    from the stored tables. The likes in ``rating_messages`` serve as the ground truth.
    """
    ratings = source.read("ratings")
    events = rating_events(source.read("rating_messages"))
    holdout_likes = checkpoint_eagerly(get_holdout_likes(events, ratings))
    uids, n_users = checkpoint_and_count(holdout_likes.select("uid").distinct())
    eval_users = KeySet(uids, n_users)
    users = Vectors.usable(
        eval_users.joined_once(source.read("user_factors")), "uid", n_factors
    )
    movies = Vectors.usable(source.read("movie_factors"), "mid", n_factors)
    history = eval_users.joined_once(ratings)
    model_recs, popular_recs, realtime_recs = run_concurrently(
        source.spark,
        lambda: flatten(recommend(users, movies, rated=history)),
        lambda: recommend_popular_unseen(uids, ratings),
        lambda: flatten(Recommender(load_stored_neighbours(source)).backfill(history)),
    )
    recs_by_recommender = {
        "model": model_recs,
        "popular": popular_recs,
        "realtime": realtime_recs,
    }
    target.replace(
        "comparison_by_user",
        compute_ranking_metrics(recs_by_recommender, holdout_likes),
    )
    target.replace(
        "comparison_report", average_ranking_metrics(target.read("comparison_by_user"))
    )
