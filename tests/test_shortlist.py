"""Tests for approximate recommendations from a shortlist of candidate movies."""

import numpy as np
import pyarrow as pa
import pytest

from matinee.operators import approximate
from matinee.operators.ranking import flatten
from matinee.operators.vectors import Vectors, to_lists


def as_vectors(spark, matrix: np.ndarray) -> Vectors:
    rows = pa.table({"id": np.arange(len(matrix)), "features": to_lists(matrix)})
    return Vectors(spark.createDataFrame(rows), matrix.shape[1], len(matrix))


@pytest.mark.parametrize("in_common, most_scored", [(0, 2000), (3, 200)])
def test_candidates_are_pruned_when_recall_allows(
    spark, monkeypatch, in_common, most_scored
):
    rng = np.random.default_rng(0)
    users, movies = (rng.normal(size=(n, 16)) + in_common for n in (21_000, 2000))
    # Add an outlier user who matches only the last movie, which matches no other user.
    users[0], movies[-1] = -1, -1
    shortlists = []
    original_shortlist = approximate.shortlist

    def shortlist_spy(*args):
        shortlists.append(original_shortlist(*args))
        return shortlists[-1]

    monkeypatch.setattr(approximate, "shortlist", shortlist_spy)
    recs = approximate.approximate_recommend(
        *(as_vectors(spark, x) for x in (users, movies)), 5
    )
    actual = flatten(recs).toArrow().to_pandas()
    scores = users @ movies.T
    assert shortlists[0].count <= most_scored
    np.testing.assert_allclose(actual.score, scores[actual.uid, actual.mid])
    top5_cutoff = np.partition(scores, -5, axis=1)[:, -5]
    assert (
        scores[actual.uid, actual.mid] >= top5_cutoff[actual.uid]
    ).sum() >= 0.95 * 5 * len(users)
    assert (
        actual.uid.nunique() == len(users)
        and not actual.duplicated(["uid", "pos"]).any()
    )
    assert actual[actual.uid == 0].mid.iloc[0] == len(movies) - 1
