"""Tests for shuffle volume in real-time scoring when neighbour lists are too large to broadcast."""

import pytest

from matinee.operators.neighbours import Neighbours
from matinee.operators.pair_filter import PairColumns, PairBloomFilter
from matinee.operators.realtime import Recommender
from matinee.queries import realtime, realtime_sql
from matinee.session import BROADCAST_BYTES, override_settings
from tests.helpers import assert_same_rows, rows_of, run_sql, table
from tests.shuffles import sum_shuffle_metric


@pytest.fixture
def small_broadcasts(spark):
    with override_settings(spark, {BROADCAST_BYTES.setting: "8000"}):
        yield


def neighbours(spark, n_lists: int, length: int) -> Neighbours:
    recs_expr = f"transform(sequence(1L, {length}), n -> struct(id + n AS mid, 0.9D AS score)) AS recs"
    return Neighbours.from_ranked(
        spark.range(n_lists).selectExpr("id AS mid", recs_expr)
    )


def test_bloom_filter_keeps_inserted_pairs_and_handles_null_and_extreme_ids(spark):
    schema = "a BIGINT, others ARRAY<STRUCT<b: BIGINT>>"
    pair_columns = PairColumns("a", "others", "b")
    inserted_rows = [(-(2**63), [(2**63 - 1,)]), (1, [(2,), (3,)])]
    probe_rows = [
        (1, None),
        (1, []),
        (None, [(2,)]),
        inserted_rows[0],
        (1, [(2,), (None,), (9,), (3,)]),
    ]
    bloom_filter = PairBloomFilter.of(
        table(spark, schema, inserted_rows), pair_columns, 1000
    )
    assert (
        rows_of(bloom_filter.thinned(table(spark, schema, probe_rows), pair_columns))
        == inserted_rows
    )


def test_unmatched_pairs_are_not_shuffled(spark, small_broadcasts):
    others_expr = "transform(sequence(0, 19), n -> struct(mid + 1 + n * (1000 + id) AS other_mid))"
    requests = spark.range(5000).selectExpr(
        "id", "id % 3 AS mid", f"{others_expr} AS others"
    )
    result = neighbours(spark, 3, 600).against(requests, "others", 0.7)
    assert result.count() == 5000
    assert sum_shuffle_metric(result) < 5000 * 20 / 10


def test_unrequested_neighbours_are_not_shuffled(spark, small_broadcasts):
    long_lists = neighbours(spark, 20, 5000)
    requests = spark.range(20).selectExpr(
        "id AS mid", "array(struct(4000L AS other_mid)) AS others"
    )
    result = long_lists.against(requests, "others", 0.7)
    assert rows_of(result) == [(mid, 4000, 0.9) for mid in range(20)]
    assert sum_shuffle_metric(result) < 20 * 5000 / 10
    nearest_neighbours = long_lists.attach(requests.select("mid"), depth="1")
    assert rows_of(nearest_neighbours) == [(mid, [(mid + 1, 0.9)]) for mid in range(20)]
    assert sum_shuffle_metric(nearest_neighbours, "dataSize") < 20 * 5000


def test_candidate_selection_does_not_shuffle_one_row_per_neighbour(
    spark, small_broadcasts
):
    events = spark.range(500).selectExpr("id AS seq", "id AS uid", "id % 50 AS mid")
    seen = events.selectExpr("uid", "mid + 1 AS mid")
    result = Recommender(neighbours(spark, 50, 100)).candidates(events, seen)
    expected = [
        (n, pos, n, n % 50 + 1 + pos, 0.9) for n in range(500) for pos in range(1, 21)
    ]
    assert rows_of(result) == expected
    assert sum_shuffle_metric(result) < 500 * 10


def test_bloom_filtered_replay_matches_sql(spark, data_dir, small_broadcasts):
    result = realtime.realtime_recs_replay(spark, str(data_dir / "sf0.01")).toArrow()
    assert_same_rows(
        result, run_sql(realtime_sql.REALTIME_RECS_REPLAY, data_dir / "sf0.01")
    )


def test_lookup_does_not_replicate_recent_ratings_per_candidate(
    spark, small_broadcasts
):
    schema = "id INT, mids ARRAY<BIGINT>, others ARRAY<STRUCT<other_mid: BIGINT>>"
    rows = [
        (1, [0, None, 2, 9], [(1,), (602,)]),
        (2, None, [(1,)]),
        (3, [], []),
        (4, [0], None),
    ]
    result = neighbours(spark, 3, 600).against(
        table(spark, schema, rows * 300), "others", 0.7
    )
    assert rows_of(result) == [(1, 0, 1, 0.9)] * 300 + [(1, 2, 602, 0.9)] * 300


def test_score_breakdown_shuffles_scores_as_one_row_per_event(spark, small_broadcasts):
    events = spark.range(200).selectExpr("id AS seq", "id AS uid", "0L AS mid")
    recent_ratings = events.selectExpr("uid", "21L AS mid", "4D AS score")
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = Recommender(neighbours(spark, 21, 20)).explain(
            events, recent_ratings, recent_ratings
        )
        scores = (1, 0, 3.6, 0.0, 3.6)
        assert rows_of(result) == [
            (n, mid, *scores) for n in range(200) for mid in range(1, 21)
        ]
        assert sum_shuffle_metric(result) < 2.5 * 200 * 20


def test_backfill_shuffles_matched_ratings_once_for_scoring_and_ranking(
    spark, small_broadcasts
):
    ratings_expr = "inline(array((0L, 2L), (21L, 1L))) AS (mid, ts)"
    ratings = spark.range(200).selectExpr("id AS uid", "4D AS score", ratings_expr)
    result = Recommender(neighbours(spark, 21, 20)).backfill(ratings)
    assert rows_of(result) == [
        (uid, [(mid, 3.6) for mid in range(1, 21)]) for uid in range(200)
    ]
    assert sum_shuffle_metric(result) < 2.2 * 200 * 20
