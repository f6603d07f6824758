"""Per-user state, updated incrementally from the rating topic.

The output table itself holds the state. Each micro-batch is reduced before it is merged with its
users' stored rows, so a hot user's messages are never shuffled to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.operators.joins import ROW_BYTES, broadcast_or_salted_join
from matinee.operators.lookup import KeySet
from matinee.operators.ranking import top_k
from matinee.sources.delimited import MAX_RECENT_RATINGS, rating_events
from matinee.sources.tables import Warehouse
from matinee.sources.versioned import VersionedTable
from matinee.streaming.batches import BATCH_INTERVAL, Batch, maintain


def recent_ratings_table(target: Warehouse) -> VersionedTable:
    """Return the table of each user's recent ratings (``recents``), newest first."""
    schema = "uid BIGINT, recents ARRAY<STRUCT<ts BIGINT, seq BIGINT, mid BIGINT, score DOUBLE>>"
    return VersionedTable(
        target.spark, target.path("live_recent_ratings"), schema, ["uid"]
    )


def start_recent_ratings(
    messages: DataFrame,
    target: Warehouse,
    limit: int = MAX_RECENT_RATINGS,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Track each user's latest ratings by ``ts``, then ``seq``, and upsert the lists that change.

    Late messages are ordered by event time, and user state never expires.
    """
    table = recent_ratings_table(target)

    def compute_upserts(batch: Batch) -> DataFrame:
        existing = table.current(batch.keys("uid").rows_of(table.read_versions()))
        ratings = existing.selectExpr(
            "uid", "inline(recents)", "false AS is_new"
        ).unionByName(batch.rows.selectExpr("*", "true AS is_new"))
        newest_first = F.sort_array(
            F.collect_list(F.struct("ts", "seq", "mid", "score")), False
        )
        return (
            top_k(ratings, ["uid"], [F.desc("ts"), F.desc("seq")], limit)
            .groupBy("uid")
            .agg(
                newest_first.alias("recents"), F.bool_or("is_new").alias("has_changed")
            )
            .filter("has_changed")
            .drop("has_changed")
        )

    return maintain(table, rating_events(messages), compute_upserts, interval)


def user_history_table(target: Warehouse) -> VersionedTable:
    schema = "uid BIGINT, mid BIGINT, n_stored BIGINT, n_streamed BIGINT"
    return VersionedTable(
        target.spark, target.path("live_user_history"), schema, ["uid", "mid"]
    )


def start_user_history(
    messages: DataFrame,
    ratings: DataFrame,
    target: Warehouse,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Count stored and streamed ratings per user and movie, for users seen in the stream.

    A user's stored ratings are backfilled once, in the batch where the user first appears.
    """
    table = user_history_table(target)

    def compute_upserts(batch: Batch) -> DataFrame:
        existing = batch.keys("uid").rows_of(table.read_versions())
        batch_users, existing_users = (
            df.select("uid").distinct() for df in (batch.rows, existing)
        )
        new_users = KeySet(
            batch_users.join(existing_users, "uid", "left_anti"), batch.size
        )
        backfill = new_users.rows_of(ratings.select("uid", "mid"))
        pairs = batch.rows.distinct()
        size_bytes = batch.size * ROW_BYTES
        matched = broadcast_or_salted_join(
            existing, pairs, ["uid", "mid"], "left_semi", lookup_bytes=size_bytes
        )
        return (
            table.current(matched)
            .unionByName(backfill.selectExpr("*", "1L AS n_stored", "0L AS n_streamed"))
            .unionByName(
                batch.rows.selectExpr("*", "0L AS n_stored", "1L AS n_streamed")
            )
            .groupBy("uid", "mid")
            .agg(
                F.sum("n_stored").alias("n_stored"),
                F.sum("n_streamed").alias("n_streamed"),
            )
        )

    return maintain(
        table, rating_events(messages).select("uid", "mid"), compute_upserts, interval
    )
