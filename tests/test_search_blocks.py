"""Tests for searches whose blocks span multiple tiles."""

import numpy as np
import pyarrow as pa
import pytest

from matinee.operators.search import recommend
from matinee.operators.tile import MatchCriteria, Tile, compute_top_k_lists
from tests.helpers import rows_of, table, vectors
from tests.shuffles import sum_shuffle_metric


def brute_force(users, movies, rated, limit) -> list[tuple]:
    recs = []
    for uid, scores in enumerate((users @ movies.T).tolist()):
        candidates = [
            (mid, s) for mid, s in enumerate(scores) if s > 0 and mid not in rated[uid]
        ]
        if candidates:
            recs.append((uid, sorted(candidates, key=lambda entry: -entry[1])[:limit]))
    return recs


@pytest.fixture(scope="module")
def model():
    """Return user factors, movie factors and rated movie IDs.

    The factors are small integers so that many scores tie.
    """
    rng = np.random.default_rng(0)
    users, movies = (rng.integers(-2, 3, (n, 4)).astype(float) for n in (200, 700))
    return users, movies, rng.integers(0, 700, (200, 30)).tolist()


def test_users_are_shuffled_once_per_movie_block_not_per_tile(
    spark, tiny_limits, model
):
    users, movies, rated = model
    factors = [vectors(spark, dict(enumerate(matrix))) for matrix in (users, movies)]
    assert sum_shuffle_metric(recommend(*factors, limit=5)) < 6_000
    pairs = [(uid, mid) for uid, mids in enumerate(rated) for mid in mids]
    recs = recommend(
        *factors, limit=5, rated=table(spark, "uid BIGINT, mid BIGINT", pairs)
    )
    assert rows_of(recs) == brute_force(users, movies, rated, 5)


@pytest.mark.parametrize(
    "side, batch, limit", [(64, 37, 3), (100, 200, 20), (1000, 10_000, 2)]
)
def test_top_k_lists_are_merged_across_tiles(model, side, batch, limit):
    users, movies, rated = model
    rows = pa.table(
        {
            "id": [*range(len(users)), *range(len(movies))],
            "features": users.tolist() + movies.tolist(),
            "is_query": [True] * len(users) + [False] * len(movies),
            "excluded": rated + [[]] * len(movies),
        }
    )
    criteria = MatchCriteria(0.0, limit)
    top_k = compute_top_k_lists(
        Tile.stack(rows.to_batches(batch), criteria, 4, side), criteria
    )
    actual = [
        (row["id"], [tuple(entry.values()) for entry in row["recs"]])
        for result_batch in top_k
        for row in result_batch.to_pylist()
    ]
    assert actual == brute_force(users, movies, rated, limit)
