"""A Parquet sink that applies versioned batches of upserts exactly once."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.sources.folders import exists
from matinee.sources.layout import lookup_options

_MAX_VERSION = 2**32


@dataclass(frozen=True)
class VersionedTable:
    """A table that stores batch N in the folder ``version=N``; version 0 holds any initial rows.

    A folder is visible only once it has a ``_SUCCESS`` marker, so commits are atomic and
    idempotent. Each batch writes only its own rows. To limit read amplification, :meth:`compact`
    merges every ``fold`` batches into one folder, then every ``fold`` of those folders, and so on.
    Nothing is deleted here: a retention policy may expire any folder that is not in
    :meth:`live_folders`. One writer and one compaction may run concurrently.

    Rows are deduplicated by ``key``, keeping the highest ``precedence`` values and breaking ties
    by latest version. A table without a key is an append-only log that keeps all rows.
    """

    spark: SparkSession
    location: str
    schema: str
    key: Sequence[str] = ()
    precedence: Sequence[str] = ()
    fold: int = 16

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        live_spans = self._live()
        versions = self._scan(live_spans)
        return (
            self.current(versions) if len(live_spans) > 1 else versions.drop("version")
        )

    def read_versions(self) -> DataFrame:
        """Read current and superseded rows with their ``version``, for cheap filtering by key."""
        return self._scan(self._live())

    def starting_rows(self) -> DataFrame:
        """Read the rows of version 0, ignoring later upserts."""
        return self._scan({0: 1}).drop("version")

    def current(self, versions: DataFrame) -> DataFrame:
        """Deduplicate rows from :meth:`read_versions`, keeping the current row for each key."""
        if not self.key:
            return versions.drop("version")
        sort_order = [F.desc(column) for column in (*self.precedence, "version")]
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(*sort_order)
        )
        return (
            versions.withColumn("_age", row_number)
            .filter("_age = 1")
            .drop("_age", "version")
        )

    def commit(self, df: DataFrame, version: int) -> None:
        """Commit ``df`` (at most one row per key) as ``version``, unless already committed."""
        if self.is_due(version):
            self._write(df, version, 1)

    def is_due(self, version: int) -> bool:
        """Return whether ``version`` is uncommitted. Raise ValueError if it would leave a gap."""
        if version == 0:
            return not self._is_complete(0, 1)
        next_version = max(self.latest_version(), 0) + 1
        if version > next_version:
            raise ValueError(f"Version {version} of {self.location} would leave a gap.")
        return version == next_version

    def compact(self) -> None:
        """Compact every complete range of batches not yet compacted, without changing results."""
        latest = self.latest_version()
        for span in self._spans()[:-1]:
            parent_span = span * self.fold
            for end in range(
                max(latest, 0) // parent_span * parent_span + span, latest + 1, span
            ):
                if not self._is_complete(end, span):
                    input_spans = {
                        v: s for v, s in self._live().items() if end - span < v <= end
                    }
                    self._write(self.current(self._scan(input_spans)), end, span)

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self._live(), default=-1)

    def live_folders(self) -> list[str]:
        """Return the folders that make up the current snapshot, oldest first."""
        return [self._folder(version, span) for version, span in self._live().items()]

    def _live(self) -> dict[int, int]:
        """Map the last version in each live folder to the number of batches the folder spans."""
        live_spans = {0: 1} if self._is_complete(0, 1) else {}
        latest = 0
        for span in self._spans():
            while self._is_complete(latest + span, span):
                latest += span
                live_spans[latest] = span
        return live_spans

    def _spans(self) -> list[int]:
        """Return the number of batches per folder at each compaction level, largest first."""
        spans = [1]
        while spans[0] * self.fold < _MAX_VERSION:
            spans.insert(0, spans[0] * self.fold)
        return spans

    def _base(self, span: int) -> str:
        return self.location if span == 1 else f"{self.location}/folded-{span}"

    def _folder(self, version: int, span: int) -> str:
        return f"{self._base(span)}/version={version}"

    def _is_complete(self, version: int, span: int) -> bool:
        return exists(self.spark, f"{self._folder(version, span)}/_SUCCESS")

    def _write(self, df: DataFrame, version: int, span: int) -> None:
        if self.key:
            df = df.sortWithinPartitions(*self.key)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if self.key:
            writer = writer.options(**lookup_options(self.key[0]))
        writer.parquet(self._folder(version, span), "overwrite")

    def _scan(self, spans: Mapping[int, int]) -> DataFrame:
        schema = f"{self.schema}, version BIGINT"
        if not spans:
            return self.spark.createDataFrame([], schema).limit(0)
        scans = (
            self.spark.read.schema(schema)
            .option("basePath", self._base(span))
            .parquet(
                *(
                    self._folder(version, span)
                    for version in spans
                    if spans[version] == span
                )
            )
            for span in sorted(set(spans.values()))
        )
        return reduce(DataFrame.union, scans)
