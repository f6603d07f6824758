"""Tests for exact and approximate search against brute-force results."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from matinee.operators.approximate import (
    approximate_recommend,
    approximate_similar_pairs,
)
from matinee.operators.ranking import flatten
from matinee.operators.search import recommend, find_similar_movies
from matinee.operators.tile import MatchCriteria, Tile
from matinee.operators.vectors import Vectors
from matinee.sources.tables import Warehouse
from tests.helpers import rows_of, table, vectors

MOVIES = {1: [1, 0], 2: [4, 3], 3: [3, 4], 4: [-1, 0], 5: [0, 0]}


def scores_by_pair(result, left_col: str, right_col: str) -> dict:
    columns = result.to_pydict()
    scores = dict(zip(zip(columns[left_col], columns[right_col]), columns["score"]))
    assert len(scores) == len(result)
    return scores


def test_cosine_similarity_threshold_is_exclusive(spark):
    assert rows_of(find_similar_movies(vectors(spark, MOVIES))) == [
        (1, [(2, 0.8)]),
        (2, [(3, 0.96), (1, 0.8)]),
        (3, [(2, 0.96)]),
    ]


def test_extreme_magnitudes_do_not_change_neighbours(spark):
    scaled = {1: [1e300, 0], 2: [4e-300, 3e-300]}
    assert rows_of(find_similar_movies(vectors(spark, scaled))) == [
        (1, [(2, 0.8)]),
        (2, [(1, 0.8)]),
    ]


def test_only_positive_predictions_are_recommended(spark):
    users = vectors(spark, {1: [1, 0], 2: [0, -1]})
    movies = vectors(spark, MOVIES)
    assert rows_of(recommend(users, movies)) == [(1, [(2, 4.0), (3, 3.0), (1, 1.0)])]


def test_rated_movies_are_excluded_before_applying_limit(spark, any_limits):
    movies = vectors(spark, {mid: [mid] for mid in range(1, 101)})
    rated = table(
        spark,
        "uid BIGINT, mid BIGINT",
        [(1, mid) for mid in [*range(4, 200), 100, 100]],
    )
    recs = recommend(vectors(spark, {1: [1], 2: [1]}), movies, limit=2, rated=rated)
    assert rows_of(recs) == [(1, [(3, 3.0), (2, 2.0)]), (2, [(100, 100.0), (99, 99.0)])]


def test_ties_between_duplicate_vectors_are_broken_by_id(spark, any_limits):
    recs = dict(
        rows_of(
            find_similar_movies(vectors(spark, dict.fromkeys(range(200), [1, 2, 3])), 3)
        )
    )
    assert recs[1] == [(0, 1.0), (2, 1.0), (3, 1.0)]
    assert all(recs[mid] == [(0, 1.0), (1, 1.0), (2, 1.0)] for mid in range(3, 200))


def matrices(max_rows: int):
    """Return a strategy for matrices drawn from a small set of values.

    The values give exact products, and some are indistinguishable in single precision.
    """
    elements = st.sampled_from([-1, 0, 2**-6, 1, 1 + 2**-36, 1 + 2**-27, 64])
    return arrays(
        float, st.tuples(st.integers(1, max_rows), st.just(3)), elements=elements
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    matrices(5).map(np.rint),
    matrices(80),
    st.sampled_from([2.0**-500, 1.0, 2.0**400]),
    st.none() | st.integers(1, 6),
    st.booleans(),
)
def test_tile_search_matches_full_sort(queries, items, scale, limit, skip_self):
    queries, items = queries * scale, items * scale
    rows = [
        {"id": id, "features": features.tolist(), "is_query": matrix is queries}
        for matrix in (queries, items)
        for id, features in enumerate(matrix)
    ]
    tile = Tile(
        pa.Table.from_pylist(rows), MatchCriteria(0.0, limit, skip_self=skip_self), 3
    )
    actual = [row for batch in tile.search() for row in batch.to_pylist()]
    expected = [
        (query, item, scores[item])
        for query, scores in enumerate((queries @ items.T).tolist())
        for _, item in sorted(
            (-round(score, 9), item)
            for item, score in enumerate(scores)
            if score > 0 and not (skip_self and item == query)
        )[:limit]
    ]
    assert [
        (row["id"], *entry.values()) for row in actual for entry in row["recs"]
    ] == expected


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_dir, odd_folder):
    return odd_folder if request.param == "odd" else data_dir / request.param


@pytest.mark.parametrize("seed", range(6))
def test_approximate_search_finds_rare_pairs_in_random_vectors(spark, seed):
    matrix = np.random.default_rng(seed).normal(size=(5000, 50))
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    exact = {
        (a, b)
        for a, b in np.argwhere(normalized @ normalized.T > 0.6).tolist()
        if a != b
    }
    movies = vectors(spark, dict(enumerate(matrix)))
    for bits in (None, 5):
        approx = {
            pair[:2] for pair in rows_of(approximate_similar_pairs(movies, bits=bits))
        }
        assert approx <= exact and len(approx) >= 0.9 * len(exact)


def test_recall_with_many_cells_on_largest_sample(spark, data_dir):
    source = Warehouse(spark, str(data_dir / "sf0.1"))
    users = Vectors.usable(source.read("user_factors"), "uid")
    movies = Vectors.usable(source.read("movie_factors"), "mid")
    n_pairs = flatten(find_similar_movies(movies), "other_mid").count()
    assert (
        0.99 * n_pairs <= approximate_similar_pairs(movies, bits=5).count() <= n_pairs
    )
    exact = flatten(recommend(users, movies))
    approx = flatten(approximate_recommend(users, movies, bits=5))
    assert approx.join(exact, ["uid", "mid"]).count() >= 0.95 * exact.count()


@pytest.mark.parametrize("bits", [None, 2])
def test_recall_with_unclustered_vectors_and_skewed_cell(spark, any_limits, bits):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(300, 12))
    matrix[:100] = matrix[0]
    movies = vectors(spark, dict(enumerate(matrix)))
    exact = {
        (mid, other)
        for mid, recs in rows_of(find_similar_movies(movies))
        for other, _ in recs
    }
    pairs = rows_of(approximate_similar_pairs(movies, bits=bits))
    approx = {(mid, other) for mid, other, _ in pairs}
    assert {(a, b) for a in range(100) for b in range(100) if a != b} <= approx <= exact
    assert len(approx) >= 0.9 * len(exact)
    assert len(approx) == len(pairs)
    assert rows_of(approximate_similar_pairs(movies, bits=bits)) == pairs

    users = vectors(spark, dict(enumerate(rng.normal(size=(100, 12)))))
    exact, approx = (
        {(uid, mid) for uid, recs in rows_of(search(users, movies)) for mid, _ in recs}
        for search in (recommend, partial(approximate_recommend, bits=bits))
    )
    assert len(approx & exact) >= 0.9 * len(exact)
