"""Tests that streaming results are unaffected by batching, read order, crashes and restarts."""

import re
import shutil
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from matinee.plans.realtime import (
    run_backfill,
    serve,
    load_stored_neighbours,
    process_backlog,
)
from matinee.schemas import TABLES
from matinee.session import BROADCAST_BYTES
from matinee.sources.tables import Table, Warehouse
from matinee.sources.topic import Topic as PartitionedTopic
from matinee.sources.topic import as_messages, from_kafka
from matinee.sources.versioned import VersionedTable
from matinee.streaming import history, ingest, statistics
from tests.helpers import arrow_table, rows_of, table


class FakeTopic:
    """File-backed topic that adds one file per write to a warehouse's ``rating_messages``."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("rating_messages")
        self.folder = Path(self.table.location)
        self.folder.mkdir(parents=True)
        self.seq = 0

    def add(self, messages) -> None:
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        pq.write_table(messages, self.folder / f".{filename}")
        (self.folder / f".{filename}").rename(self.folder / filename)

    def send(self, *payloads: str | None) -> None:
        rows = [
            (seq, None, payload) for seq, payload in enumerate(payloads, self.seq + 1)
        ]
        self.seq += len(payloads)
        self.add(arrow_table(TABLES["rating_messages"], rows))


def store_tables(warehouse: Warehouse, **tables) -> None:
    for name, rows in tables.items():
        warehouse.replace(name, table(warehouse.spark, TABLES[name], rows))


def read_last_batch(versioned_table: VersionedTable) -> list[tuple]:
    batch_df = versioned_table.read_versions().filter(
        f"version = {versioned_table.latest_version()}"
    )
    return rows_of(batch_df.drop("version"))


@pytest.fixture
def lasting_target(spark, tmp_path, monkeypatch) -> Warehouse:
    """Give every run of a query the same target, so that a second run resumes the first."""
    target = Warehouse(spark, str(tmp_path / "target"))
    monkeypatch.setattr(Warehouse, "temporary", lambda _: target)
    return target


def test_ingest_logs_each_message_once_and_quarantines_malformed_messages(warehouse):
    # The malformed payloads are synthetic test data.
    topic = FakeTopic(warehouse)
    for payloads in (["7|1|5.0|400", "7;1", None], ["7|1|5.0|400", "7|x|1|1"], []):
        topic.send(*payloads)
        ingest.start_ingest(
            topic.table.stream(), warehouse, interval=None
        ).awaitTermination()
    assert rows_of(ingest.logged_events(warehouse)) == [
        (1, 7, 1, 5.0, 400),
        (4, 7, 1, 5.0, 400),
    ]
    assert rows_of(ingest.rejected_messages(warehouse)) == [
        (2, "too_few_fields", "7;1"),
        (3, "blank", None),
        (5, "bad_mid", "7|x|1|1"),
    ]


@pytest.fixture
def two_users(warehouse) -> FakeTopic:
    store_tables(
        warehouse,
        ratings=[(7, 1, 5.0, 1), (8, 1, 2.0, 1)],
        recent_lists=[("uid:7", ["1:5.0"]), ("uid:8", ["1:2.0"])],
        movie_neighbours=[(1, [(10, 0.9)]), (10, [(1, 0.9)])],
    )
    return FakeTopic(warehouse)


def test_recent_lists_stay_bounded_and_only_changes_are_published(warehouse):
    topic = FakeTopic(warehouse)
    for payloads in (
        ["1|1|5|30", "1|2|5|20", "1|3|5|10", "2|1|5|30"],
        ["1|4|5|15", "2|4|5|15"],
    ):
        topic.send(*payloads)
        history.start_recent_ratings(
            topic.table.stream(), warehouse, 2, None
        ).awaitTermination()
    recent_ratings = history.recent_ratings_table(warehouse)
    assert rows_of(recent_ratings.read().select("uid", "recents.mid")) == [
        (1, [1, 2]),
        (2, [1, 4]),
    ]
    assert [uid for uid, _ in read_last_batch(recent_ratings)] == [2]


def test_unchanged_movie_enters_genre_list_when_another_mean_rating_drops(warehouse):
    movies = [
        (mid, *[""] * 6, "Drama" if mid else "Crime", "", "") for mid in range(12)
    ]
    store_tables(
        warehouse, movies=movies, ratings=[(1, mid, 4.0, 0) for mid in range(12)]
    )
    topic = FakeTopic(warehouse)
    topic.send("2|1|1.0|5")
    inputs = topic.table.stream(), warehouse.read("movies"), warehouse.read("ratings")
    statistics.start_genre_lists(*inputs, warehouse, interval=None).awaitTermination()
    changed_rows = read_last_batch(statistics.genre_lists_table(warehouse))
    assert changed_rows == [("Drama", [(mid, 4.0) for mid in range(2, 12)])]


def test_kafka_records_get_unique_increasing_seq_and_utc_timestamp(spark):
    rows = [(0, 1, b"a"), (1, 0, None), (1, 1, b"c")]
    kafka_df = table(spark, "`offset` BIGINT, `partition` INT, value BINARY", rows)
    records = from_kafka(
        kafka_df.selectExpr("*", "timestamp_seconds(1700000000) AS timestamp")
    )
    messages = as_messages(records)
    assert [payload for _, payload in rows_of(messages)] == ["a", None, "c"]
    assert messages.select("seq").distinct().count() == 3
    assert records.first().arrived_at == datetime(2023, 11, 14, 22, 13, 20)


def test_latest_arrival_takes_precedence_across_lagging_partitions(
    spark, warehouse, two_users
):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 1, 2)
    location = warehouse.table("topic_records").location
    neighbours = load_stored_neighbours(warehouse)
    topic = PartitionedTopic(spark, location, "json", {"maxFilesPerTrigger": "1"})
    runs = [
        [
            [(late, 0, 1, "7|1|5|0"), (late, 0, 9, "8|1|5|0")],
            [(late, 1, 2, "8|99|5|0")],
        ],
        [[(early, 2, 500, "7|99|5|0"), (late, 2, 501, "not a rating")]],
    ]
    for files in runs:
        for rows in files:
            table(spark, TABLES["topic_records"], rows).coalesce(1).write.json(
                location, "append"
            )
        recs = process_backlog(warehouse, warehouse, topic, neighbours)
    assert rows_of(recs) == [(7, late, 0, 1, [(10, 4.5)]), (8, late, 1, 2, [])]
    assert len({Path(file).parent for file in recs.inputFiles()}) == 3


def test_skewed_user_history_is_written_by_multiple_tasks(spark, warehouse):
    topic = FakeTopic(warehouse)
    topic.send("1|1|5|0")
    ratings = spark.range(600_000).selectExpr("1L AS uid", "xxhash64(id) AS mid")
    history.start_user_history(
        topic.table.stream(), ratings, warehouse, None
    ).awaitTermination()
    files = history.user_history_table(warehouse).read().inputFiles()
    row_counts = [
        pq.read_metadata(file.removeprefix("file://")).num_rows for file in files
    ]
    assert sum(row_counts) == 600_001 and max(row_counts) < 400_000


def test_topic_supports_json_format(spark, warehouse, tmp_path):
    topic = Table(spark, str(tmp_path / "topic"), "seq BIGINT, payload STRING", "json")
    topic.replace(table(spark, topic.schema, [(1, "7|1|5.0|0")]))
    statistics.start_monthly_counts(
        topic.stream(), warehouse, interval=None
    ).awaitTermination()
    assert rows_of(statistics.monthly_counts_table(warehouse).read()) == [
        ("197001", 1, 1)
    ]
