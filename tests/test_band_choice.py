"""Tests for when approximate search replicates vectors across LSH bands."""

from matinee.operators.approximate import _LshBands
from matinee.operators.vectors import Vectors


def choose_bands(n_movies: int) -> _LshBands:
    return _LshBands.cheapest(
        Vectors(None, 50, n_movies), cosine=0.6, recall=0.999, seed=0
    )


def test_uses_lsh_bands_only_when_savings_exceed_replication_cost():
    assert choose_bands(500_000).needed(0.6) == 1
    large_catalog_bands = choose_bands(100_000_000)
    assert large_catalog_bands.needed(0.6) / 2**large_catalog_bands.bits < 0.25
