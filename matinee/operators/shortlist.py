"""Candidate pruning: select the movies that cover nearly all top-k recommendations.

When user vectors are highly correlated, as they are when fitted to uncentred scores, most movies
are very unlikely to be recommended. Each movie gets a z-score (``promise``): the number of standard
deviations by which its mean score exceeds the typical top-k cutoff. One bounded user sample
estimates the mean and standard deviations. Exact results for a second sample calibrate the z-score
threshold for the target recall, so recall is measured even if the z-score is a poor predictor.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.vectors import norm
from matinee.operators.search import prediction_criteria, search
from matinee.operators.vectors import Vectors, to_matrix, normalize_rows
from matinee.sources.scratch import checkpoint_eagerly, stored

# Number of users in each of the two samples. Standard error is at most 0.6% at a recall of 0.97.
SAMPLE_USERS = 1_000
# Minimum fraction of users with a full list. Below it, too many would need a fallback search.
_FULL_LIST_SHARE = 0.85


@dataclass(frozen=True)
class _UserDistribution:
    """Mean and covariance of the normalized user vectors, and the median top-k cutoff score."""

    mean: np.ndarray
    covariance: np.ndarray
    to_beat: float

    @classmethod
    def of(cls, sample: pa.Table, size: int) -> Self:
        unit_vectors = normalize_rows(to_matrix(sample["features"], size))
        # Drop outliers, which would dominate the variance along the mean direction.
        distances = np.linalg.norm(unit_vectors - unit_vectors.mean(axis=0), axis=1)
        inliers = unit_vectors[distances <= 2 * np.median(distances)]
        mean = inliers.mean(axis=0)
        covariance = (inliers - mean).T @ (inliers - mean) / len(inliers)
        return cls(mean, covariance, np.median(sample["to_beat"]))

    def with_promise(self, movies: Vectors) -> DataFrame:
        size = movies.size
        features_df = movies.table.select("id", "features")

        def add_z_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = to_matrix(batch["features"], size).astype(
                    np.float64, copy=False
                )
                with np.errstate(all="ignore"):
                    stddevs = np.sqrt(np.vecdot(matrix @ self.covariance, matrix))
                    z_scores = (matrix @ self.mean - self.to_beat) / stddevs
                yield batch.append_column("promise", pa.array(np.nan_to_num(z_scores)))

        return features_df.mapInArrow(
            add_z_scores, features_df.withColumn("promise", F.lit(0.0)).schema
        )


def shortlist(
    users: Vectors, movies: Vectors, limit: int, recall: float, seed: int
) -> Vectors:
    """Return candidate movies that achieve the target ``recall`` on full, exact top-k lists."""
    sample_hash = F.xxhash64("id", F.lit(seed)).alias("draw")
    randomized_users = (
        users.nonzero()
        .table.select("id", "features", sample_hash)
        .orderBy("draw", "id")
    )
    sample = Vectors(
        checkpoint_eagerly(randomized_users.limit(2 * SAMPLE_USERS)),
        users.size,
        2 * SAMPLE_USERS,
    )
    exact_recs = search(sample, movies, prediction_criteria(limit)).filter(
        F.size("recs") == limit
    )
    exact_recs = checkpoint_eagerly(exact_recs.join(F.broadcast(sample.table), "id"))

    cutoff_score = (F.col("recs")[limit - 1]["score"] / norm("features")).alias(
        "to_beat"
    )
    fit_sample = (
        exact_recs.filter("draw % 2 = 0")
        .select("id", "features", cutoff_score)
        .toArrow()
    )
    if len(fit_sample) < SAMPLE_USERS * _FULL_LIST_SHARE:
        return movies
    scored_movies = stored(
        _UserDistribution.of(fit_sample.sort_by("id"), users.size).with_promise(movies)
    )

    calibration_recs = exact_recs.filter("draw % 2 != 0").selectExpr(
        "explode(recs.mid) AS id"
    )
    threshold_expr = F.expr(
        f"percentile_disc({1 - recall!r}D) WITHIN GROUP (ORDER BY promise)"
    )
    threshold = (
        scored_movies.join(F.broadcast(calibration_recs), "id")
        .agg(threshold_expr)
        .first()[0]
    )
    candidates = scored_movies.filter(F.col("promise") >= threshold).drop("promise")
    return Vectors(candidates, movies.size, candidates.count())


def search_shortlist(
    users: Vectors, candidates: Vectors, movies: Vectors, limit: int
) -> DataFrame:
    """Return ``(id, recs)`` from ``candidates``, falling back to all movies for short lists."""
    criteria = prediction_criteria(limit)
    complete_recs = stored(
        search(users, candidates, criteria).filter(F.size("recs") == limit)
    )
    fallback_users = stored(
        users.table.select("id", "features").join(complete_recs, "id", "left_anti")
    )
    return complete_recs.union(
        search(
            Vectors(fallback_users, users.size, fallback_users.count()),
            movies,
            criteria,
        )
    )
