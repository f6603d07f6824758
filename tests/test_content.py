"""Tests for genre and tag similarity on handwritten cases and on skewed data against brute force."""

import math
import random
from collections import Counter

import pytest
from pyspark.ml.feature import Tokenizer

from matinee.operators import tag_similarity
from tests.helpers import rows_of, table

GENRE_SCHEMA = "mid BIGINT, genres STRING"


def brute_force_neighbours(
    n_movies: int, tags: list, limit: int, threshold: float
) -> list[tuple]:
    term_freq = Counter(tags)
    doc_freq = Counter(term for _, term in term_freq)
    weights = {}
    for (mid, term), n in term_freq.items():
        weights.setdefault(mid, {})[term] = n * math.log(
            (n_movies + 1) / (doc_freq[term] + 1)
        )
    norms = {
        mid: math.hypot(*vector.values()) or math.inf for mid, vector in weights.items()
    }
    rows = []
    for mid, query_vector in weights.items():
        candidates = []
        for other_mid, vector in weights.items():
            dot = sum(
                weight * vector.get(term, 0) for term, weight in query_vector.items()
            )
            cosine = dot / norms[mid] / norms[other_mid]
            if other_mid != mid and cosine > threshold:
                candidates.append((-round(cosine, 9), other_mid, round(cosine, 6)))
        rows += [
            (mid, pos, *entry[1:])
            for pos, entry in enumerate(sorted(candidates)[:limit], 1)
        ]
    return sorted(rows)


def tag_neighbours(
    spark, n_movies: int, tags: list, limit: int, threshold: float = 0.6
):
    movies_df = spark.range(n_movies).toDF("mid")
    tags_df = table(spark, "mid BIGINT, tag STRING", tags)
    return tag_similarity.find_tag_neighbours(movies_df, tags_df, limit, threshold)


@pytest.mark.parametrize("seed, limit, above", [(1, 2, 0.6), (2, 5, 0.3)])
def test_tag_neighbours_are_exact_under_skew(spark, any_limits, seed, limit, above):
    rng, n_movies = random.Random(seed), 240
    zipf_weights = [1 / rank for rank in range(1, 61)]
    tags = [
        (rng.randrange(160), f"t{term}")
        for term in rng.choices(range(60), zipf_weights, k=700)
    ]
    hot_term_tags = [(rng.randrange(120), "hot") for _ in range(700)]
    hot_movie_tags = [(0, f"t{rng.randrange(300)}") for _ in range(700)]
    duplicate_vector_tags = [
        (mid, term)
        for mid in range(160, 230)
        for term in ("t1", "twin", f"own{mid // 2}")
    ]
    universal_tags = [(mid, "film") for mid in range(n_movies)]
    tags += hot_term_tags + hot_movie_tags + duplicate_vector_tags + universal_tags
    expected = brute_force_neighbours(n_movies, tags, limit, above)
    assert rows_of(tag_neighbours(spark, n_movies, tags, limit, above)) == expected


@pytest.fixture
def proposed(monkeypatch) -> list[int]:
    """Record the number of candidate pairs scored in each round of a tag search."""
    pair_counts = []
    original_cosines = tag_similarity._cosines

    def cosines_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_cosines(pairs, *args)

    monkeypatch.setattr(tag_similarity, "_cosines", cosines_spy)
    return pair_counts


def test_candidate_count_is_linear_with_hot_tag_and_duplicate_vectors(spark, proposed):
    hot_term_tags = [
        (mid, tag)
        for mid in range(1000)
        for tag in ["hot"] * (20 + mid % 40) + [f"own{mid}"]
    ]
    duplicate_vector_tags = [
        (mid, tag) for mid in range(1000, 2000) for tag in ("a", "b")
    ]
    assert (
        tag_neighbours(
            spark, 3000, hot_term_tags + duplicate_vector_tags, limit=3
        ).count()
        == 2000 * 3
    )
    assert sum(proposed) <= 2000 * 4


def test_two_popular_tags_give_exact_results_without_scoring_all_pairs(spark, proposed):
    rng, n_tagged = random.Random(3), 1200
    movie_tag_pairs = [(mid, tag) for mid in range(n_tagged) for tag in "ab"]
    tags = [pair for pair in movie_tag_pairs for _ in range(rng.randint(1, 60))]
    expected = brute_force_neighbours(3 * n_tagged, tags, 3, 0.6)
    assert rows_of(tag_neighbours(spark, 3 * n_tagged, tags, limit=3)) == expected
    assert len(proposed) == 3
    assert sum(proposed) < n_tagged**2 / 5


def test_candidate_join_output_grows_subquadratically(spark, monkeypatch):
    pair_counts = Counter()
    original_join = tag_similarity._meetings

    def join_spy(*args):
        pair_counts[n_tagged] += (pairs := original_join(*args)).count()
        return pairs

    monkeypatch.setattr(tag_similarity, "_meetings", join_spy)
    for n_tagged in (1000, 4000):
        tags = spark.range(n_tagged).selectExpr(
            "id AS mid", "explode(array('a', 'b')) AS tag"
        )
        tags = tags.selectExpr("*", "explode(sequence(0, pmod(hash(mid, tag), 300)))")
        tag_similarity.find_tag_neighbours(
            spark.range(3 * n_tagged).toDF("mid"), tags, 3
        )
    assert pair_counts[4000] < 6 * pair_counts[1000]
    assert pair_counts[4000] < 2 * 4000**2 / 10
