"""Tests for the log of rating events enriched with movie neighbours."""

from matinee.operators.neighbours import Neighbours
from matinee.sources.versioned import VersionedTable
from matinee.streaming import ingest
from tests.helpers import get_query_plan


def test_event_log_is_not_shuffled_after_explode(spark, warehouse, monkeypatch):
    input_messages = spark.range(200).selectExpr(
        "id AS seq", "concat(id, '|7|4.0|0') AS payload"
    )
    warehouse.replace("rating_messages", input_messages)
    recs_expr = (
        "transform(sequence(1L, 100), n -> struct(n AS mid, 0.9D AS score)) AS recs"
    )
    neighbours = Neighbours.from_ranked(
        spark.range(7, 8).selectExpr("id AS mid", recs_expr)
    )
    plans, original_commit = [], VersionedTable.commit

    def commit_spy(table, rows, version):
        plans.append(get_query_plan(rows))
        original_commit(table, rows, version)

    monkeypatch.setattr(VersionedTable, "commit", commit_spy)
    message_stream = warehouse.table("rating_messages").stream()
    ingest.start_event_neighbours(
        message_stream, neighbours, warehouse, None
    ).awaitTermination()
    assert ingest.event_neighbours_table(warehouse).read().count() == 200 * 100
    after_explode, _, before_explode = plans[0].partition("Generate")
    assert "Exchange" not in after_explode and "Exchange" in before_explode
