"""Ingest the rating topic into logs of typed events and of events enriched with neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.operators.joins import ROW_BYTES, repartition_for_compute
from matinee.operators.neighbours import Neighbours
from matinee.schemas import RATING
from matinee.sources.delimited import parse_messages, rating_events
from matinee.sources.tables import Table, Warehouse
from matinee.sources.versioned import VersionedTable
from matinee.streaming.batches import BATCH_INTERVAL, Batch, maintain, resumable_writer


def _message_log(target: Warehouse) -> Table:
    schema = f"seq BIGINT, {RATING}, payload STRING, reason STRING, status STRING"
    return Table(target.spark, target.path("message_log"), schema)


def start_ingest(
    messages: DataFrame, target: Warehouse, interval: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Log every message once, routing malformed ones to a separate partition with the reason."""
    location = _message_log(target).location
    parsed = parse_messages(messages).withColumns(
        {
            "status": F.expr("if(reason IS NULL, 'accepted', 'rejected')"),
            "payload": F.expr("if(reason IS NULL, NULL, payload)"),
        }
    )
    writer = resumable_writer(parsed, location, interval)
    return writer.partitionBy("status").start(location, "parquet")


def logged_events(target: Warehouse) -> DataFrame:
    """``(seq, uid, mid, score, ts)`` of the well-formed messages so far."""
    events = _message_log(target).read().filter("status = 'accepted'")
    return events.select("seq", "uid", "mid", "score", "ts")


def rejected_messages(target: Warehouse) -> DataFrame:
    """Return ``(seq, reason, payload)`` for the malformed messages logged so far."""
    rejected = _message_log(target).read().filter("status = 'rejected'")
    return rejected.select("seq", "reason", "payload")


def event_neighbours_table(target: Warehouse) -> VersionedTable:
    schema = "seq BIGINT, other_mid BIGINT, uid BIGINT, mid BIGINT, sim DOUBLE"
    return VersionedTable(target.spark, target.path("event_neighbours"), schema)


def start_event_neighbours(
    messages: DataFrame,
    neighbours: Neighbours,
    target: Warehouse,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Log each rating once per neighbour of the rated movie."""

    def enrich_batch(batch: Batch) -> DataFrame:
        lookup = neighbours.for_requests_within(batch.size * ROW_BYTES)
        # An outer join's sides are not swapped, so a hot movie's messages stay spread across tasks.
        return lookup.of(repartition_for_compute(batch.rows, ["seq"]), how="left").drop(
            "rank"
        )

    events = rating_events(messages).select("seq", "uid", "mid")
    # Messages are repartitioned before the join fans out, so the much larger log is never shuffled.
    return maintain(
        event_neighbours_table(target), events, enrich_batch, interval, rebalance=False
    )
