"""Tests for ALS half-steps that run in waves to limit shuffle disk usage."""

import numpy as np
import pytest

from matinee.operators import als
from matinee.session import TRAINING_SHUFFLE_BYTES, get_parallelism, override_settings
from tests.helpers import rows_of, vectors


@pytest.fixture(scope="module")
def ratings(spark):
    mid_expr = "if(id % 3 = 0, 0, id % 41) AS mid"
    return spark.range(1200).selectExpr(
        "id % 97 AS uid", mid_expr, "id % 7 / 2 AS score"
    )


def assert_same_model_with_waves(spark, monkeypatch, train) -> None:
    expected = train()
    block_counts = []
    original_stored = als.stored

    def stored_spy(df, folder):
        df = original_stored(df, folder)
        if "block" in df.columns:
            block_counts.append(len(np.unique(df.toArrow()["block"])))
        return df

    monkeypatch.setattr(als, "stored", stored_spy)
    with override_settings(spark, {TRAINING_SHUFFLE_BYTES.setting: "1"}):
        factors = train()
    assert block_counts == [get_parallelism(spark)] * 8
    assert rows_of(factors.users.table) == rows_of(expected.users.table)
    assert rows_of(factors.movies.table) == rows_of(expected.movies.table)


def test_warm_start_in_waves_produces_same_model(
    spark, ratings, tiny_limits, monkeypatch
):
    initial_factors = vectors(spark, {mid: [1, mid % 5] for mid in range(40)})
    assert_same_model_with_waves(
        spark, monkeypatch, lambda: als.refit(ratings, initial_factors, iterations=2)
    )
