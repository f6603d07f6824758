"""A partitioned rating topic, backed by Kafka or by files in any format."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from matinee.schemas import TABLES
from matinee.sources.tables import Table

_MAX_PARTITIONS = 1 << 16

_KAFKA_DEFAULTS = {"startingOffsets": "latest", "maxOffsetsPerTrigger": "1000000"}


@dataclass(frozen=True)
class Topic:
    """A topic's location and reader options, such as the micro-batch size limit."""

    spark: SparkSession
    location: str | None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def on_kafka(
        cls,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ) -> Self:
        """Configure a Kafka source. Requires Spark's Kafka connector.

        By default, it reads from the latest offset in bounded micro-batches.
        """
        connection_options = {"kafka.bootstrap.servers": servers, "subscribe": name}
        return cls(
            spark,
            None,
            "kafka",
            {**connection_options, **_KAFKA_DEFAULTS, **(options or {})},
        )

    def records(self) -> DataFrame:
        """Return a stream of ``(arrived_at, topic_partition, topic_offset, payload)``."""
        if self.format == "kafka":
            return from_kafka(
                self.spark.readStream.options(**self.options).load(format="kafka")
            )
        schema = TABLES["topic_records"]
        return Table(
            self.spark, self.location, schema, self.format, self.options
        ).stream()


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to the :meth:`Topic.records` schema, with timestamps in UTC."""
    return records.selectExpr(
        "timestampadd(MICROSECOND, unix_micros(`timestamp`), TIMESTAMP_NTZ '1970-01-01')"
        " AS arrived_at",
        "`partition` AS topic_partition",
        "`offset` AS topic_offset",
        "string(value) AS payload",
    )


def as_messages(records: DataFrame) -> DataFrame:
    """Convert topic records to ``(seq, payload)``.

    ``seq`` is unique and increases monotonically within a partition. It orders a user's messages
    as long as producers key them by user.
    """
    seq = f"topic_offset * {_MAX_PARTITIONS} + topic_partition AS seq"
    return records.selectExpr(seq, "payload")
