"""Tests for ALS half-steps whose blocks read stored vectors instead of shuffled copies."""

import numpy as np
import pytest

from matinee.operators import als
from matinee.session import BLOCK_RATINGS, override_settings
from tests.helpers import rows_of, vectors

NO_COPY_SETTINGS = {"spark.matinee.trainingCopyBytes": "0"}


@pytest.fixture(scope="module")
def ratings(spark):
    uid_expr = "if(id % 5 = 0, 0, id % 397) AS uid"
    mid_expr = "if(id % 3 = 0, 0, id % 101) AS mid"
    return spark.range(4000).selectExpr(uid_expr, mid_expr, "id % 7 / 2 AS score")


def bytes_shuffled(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def assert_same_model(actual: als.Factors, expected: als.Factors) -> None:
    assert rows_of(actual.users.table) == rows_of(expected.users.table)
    assert rows_of(actual.movies.table) == rows_of(expected.movies.table)


def test_warm_start_does_not_shuffle_vector_copies(spark, ratings):
    initial_factors = vectors(
        spark, dict(enumerate(np.random.default_rng(1).normal(size=(100, 50))))
    )
    start_bytes = bytes_shuffled(spark)
    expected = als.refit(ratings, initial_factors, iterations=2)
    baseline_end_bytes = bytes_shuffled(spark)
    with override_settings(spark, NO_COPY_SETTINGS):
        factors = als.refit(ratings, initial_factors, iterations=2)
    assert (
        bytes_shuffled(spark) - baseline_end_bytes
        < (baseline_end_bytes - start_bytes) / 4
    )
    assert_same_model(factors, expected)


def test_direct_reads_are_disabled_for_large_or_sparsely_used_tables(spark):
    assert als._BlockLayout(24, 0, 6 << 30, 1 << 29).suits_reading(spark)
    assert not als._BlockLayout(240, 0, 6 << 30, 1 << 29).suits_reading(spark)
    assert not als._BlockLayout(24, 0, 60 << 30, 5 << 30).suits_reading(spark)
