"""Tests for real-time scoring against hand-calculated results."""

import pytest
from matinee.operators.neighbours import Neighbours, SharedNeighbours
from matinee.operators.realtime import Recommender
from matinee.schemas import RATING, RECS, TABLES
from tests.helpers import rows_of, table

EVENT_SCHEMA = f"seq BIGINT, {RATING}"
LOOKUP_REQUEST_SCHEMA = "mid BIGINT, others ARRAY<STRUCT<other_mid: BIGINT>>"

SIMILARITIES = {
    (1, 2): 0.90,
    (1, 10): 0.95,
    (1, 11): 0.80,
    (1, 12): 0.65,
    (1, 13): 0.70,
    (2, 10): 0.80,
    (2, 12): 0.70,
    (3, 10): 0.75,
    (3, 11): 0.90,
    (4, 11): 0.72,
}


def make_recommender(spark, similarities: dict, **options) -> Recommender:
    neighbour_lists = {}
    for (mid, other_mid), sim in similarities.items():
        neighbour_lists.setdefault(mid, []).append((other_mid, sim))
        neighbour_lists.setdefault(other_mid, []).append((mid, sim))
    neighbours_df = table(spark, TABLES["movie_neighbours"], neighbour_lists.items())
    return Recommender(Neighbours.from_stored(neighbours_df), **options)


def test_scores_follow_the_formula(spark, any_limits):
    ratings = [(7, 4, 1.0, 1), (7, 3, 3.0, 2), (7, 2, 4.0, 3), (7, 1, 5.0, 4)]
    ratings += [(8, 4, 2.0, 4), (9, 99, 4.0, 4)]
    # Movie 10: (0.95*5 + 0.80*4 + 0.75*3) / 3 + log10(2).
    # Movie 11 has two dislikes because a rating of 3 counts as a dislike.
    assert rows_of(
        make_recommender(spark, SIMILARITIES).backfill(table(spark, RATING, ratings))
    ) == [
        (7, [(10, 3.70103), (11, 2.172303)]),
        (8, [(11, 1.44)]),
        (9, []),
    ]


def test_finds_candidates_at_any_depth_in_long_neighbour_list(spark, any_limits):
    similarities = {(0, mid): 1 - mid / 10_000 for mid in range(1, 1001)}
    recommender = make_recommender(spark, similarities, n_candidates=2)
    seen = table(
        spark, RATING, [(7, mid, None, None) for mid in range(1, 999) if mid != 500]
    )
    events = table(spark, EVENT_SCHEMA, [(1, 7, 0, 5.0, 0), (2, 8, 0, 5.0, 0)])
    candidates = recommender.candidates(events, seen).select("seq", "pos", "mid")
    assert rows_of(candidates) == [(1, 1, 500), (1, 2, 999), (2, 1, 1), (2, 2, 2)]


def test_replay_does_not_use_future_events(spark, any_limits):
    recommender = make_recommender(
        spark, {(0, mid): 1 - mid / 1000 for mid in range(1, 41)}, n_candidates=2
    )
    rated_mids = [mid for step in range(1, 41) for mid in (0, step)]
    events = table(
        spark,
        EVENT_SCHEMA,
        [(seq, 7, mid, 4.0, 0) for seq, mid in enumerate(rated_mids)],
    )
    recommendations = recommender.replay(
        events, table(spark, RATING, [(7, 3, None, 0)])
    )
    expected = [
        (
            seq,
            (
                []
                if mid
                else [other for other in range(seq // 2 + 1, 41) if other != 3][:2]
            ),
        )
        for seq, mid in enumerate(rated_mids)
    ]
    assert rows_of(recommendations.select("seq", "recs.mid")) == expected


def test_shared_neighbours_exclude_self_matches(spark):
    shared_neighbours = SharedNeighbours.from_profiles(
        table(
            spark,
            f"profile BIGINT, recs {RECS}",
            [(-1, [(1, 1.0), (2, 1.0), (3, 0.8)])],
        ),
        table(spark, "mid BIGINT, profile BIGINT", [(1, -1), (2, -1)]),
    )
    neighbour_lists = shared_neighbours.attach(
        table(spark, "mid BIGINT", [(1,), (2,), (9,)]), depth="2"
    )
    assert rows_of(neighbour_lists) == [
        (1, [(2, 1.0), (3, 0.8)]),
        (2, [(1, 1.0), (3, 0.8)]),
    ]
    requests = table(spark, LOOKUP_REQUEST_SCHEMA, [(1, [(1,), (2,)]), (9, [(1,)])])
    assert rows_of(shared_neighbours.against(requests, "others")) == [
        (1, 1, 0.0),
        (1, 2, 1.0),
        (9, 1, 0.0),
    ]


def test_lookup_returns_each_id_once_across_neighbour_list_pages(spark, any_limits):
    sims = {mid: 0.6 + mid * 7 % 40 / 100 for mid in range(2, 1500, 2)}
    neighbours = make_recommender(
        spark, {(-1, mid): sim for mid, sim in sims.items()}
    ).neighbours
    ids = [-(2**63), *range(1502), 2**63 - 1]
    result = neighbours.against(
        table(spark, LOOKUP_REQUEST_SCHEMA, [(-1, [(mid,) for mid in ids])]), "others"
    )
    assert rows_of(result) == [(-1, mid, round(sims.get(mid, 0), 6)) for mid in ids]
