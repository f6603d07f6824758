"""Persistent tables used to exchange data between jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from matinee.schemas import TABLES
from matinee.sources.folders import qualify_path, is_file
from matinee.sources.scratch import scratch_folder

# By default, text formats turn unparseable records into nulls, including records that exceed the
# string length limit.
_STRICT_READ_OPTIONS = {
    "json": {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)},
    "csv": {"mode": "FAILFAST"},
}

_BATCH_LIMIT_OPTIONS = {"maxbytespertrigger", "maxfilespertrigger"}
_BATCH_BYTES = 16 << 30


@dataclass(frozen=True)
class Table:
    """A table with a declared schema in any Spark data source.

    Use ``None`` as the location for connectors configured only through options, such as a
    document store or a search index.
    """

    spark: SparkSession
    location: str | None
    schema: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the table with its declared schema, failing on malformed records."""
        reader = self.spark.read.options(**self._read_options)
        return reader.load(self.location, self.format, self.schema)

    def stream(self, **options: str) -> DataFrame:
        """Read the table as a stream that picks up every file added to it.

        A backlog is processed in micro-batches of bounded size, configurable through the options.
        """
        location = self.location
        options = {**self._read_options, **options}
        if _BATCH_LIMIT_OPTIONS.isdisjoint(map(str.lower, options)):
            options["maxBytesPerTrigger"] = str(_BATCH_BYTES)
        if location and is_file(self.spark, location):
            # The file source requires a folder or a glob, so express a single file as a glob.
            location = f"{location[:-1]}[{location[-1]}]"
        return self.spark.readStream.options(**options).load(
            location, self.format, self.schema
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, so reruns leave no stale or duplicate rows."""
        rows.write.options(**self.options).save(self.location, self.format, "overwrite")

    def is_kept_with(self, other: "Table") -> bool:
        """Return whether both tables resolve to the same fully qualified path."""
        if not (self.location and other.location):
            return False
        return qualify_path(self.spark, self.location) == qualify_path(
            self.spark, other.location
        )

    @property
    def _read_options(self) -> dict[str, str]:
        return {**_STRICT_READ_OPTIONS.get(self.format.lower(), {}), **self.options}


@dataclass(frozen=True)
class Warehouse:
    """A folder of tables, each named as in :mod:`matinee.schemas` and stored as ``name.format``.

    ``options`` apply to every read and write. The ``{table}`` placeholder in an option value is
    replaced with the table name, which lets a connector address a collection or an index.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in shared scratch storage."""
        return cls(spark, scratch_folder(spark))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str) -> Table:
        location = self.path(f"{name}.{self.format}")
        options = {
            key: value.replace("{table}", name) for key, value in self.options.items()
        }
        return Table(self.spark, location, TABLES[name], self.format, options)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def replace(self, name: str, rows: DataFrame) -> None:
        self.table(name).replace(rows)
