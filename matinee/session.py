"""SparkSession utilities and configurable size limits for operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column costs more than planning a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class Limit:
    """A size limit configurable per session. Limits affect query plans, never results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum measured size of a broadcast table.
BROADCAST_BYTES = Limit("spark.matinee.broadcastBytes", 64 << 20)
# A join key with more rows than this is treated as skewed and split across tasks.
HOT_KEY_ROWS = Limit("spark.matinee.hotKeyRows", 2_000)
# Maximum number of distinct keys that a lookup pushes down to the file scan as a filter.
PUSHDOWN_KEYS = Limit("spark.matinee.pushedKeys", 20_000)
# A micro-batch with more rows than this is scored by multiple tasks.
BATCH_ROWS_PER_TASK = Limit("spark.matinee.batchRowsPerTask", 1_000)
# Maximum number of rated pairs per least-squares block.
BLOCK_RATINGS = Limit("spark.matinee.blockRatings", 2_000_000)
# After shuffling this many bytes of vectors, training materializes them and frees the shuffle
# files. Also caps the size of the table from which a block looks up its vectors.
TRAINING_SHUFFLE_BYTES = Limit("spark.matinee.trainingShuffleBytes", 2 << 30)
# If an ALS half-step would shuffle more than this, its blocks read vectors from storage instead.
TRAINING_COPY_BYTES = Limit("spark.matinee.trainingCopyBytes", 128 << 20)
# Per-task memory budget for the vectors on each side when scoring given pairs.
IN_MEMORY_VECTOR_BYTES = Limit("spark.matinee.heldVectorBytes", 128 << 20)
# Number of vectors on each side of a similarity search tile.
TILE_VECTORS = Limit("spark.matinee.tileVectors", 65_536)


def build_session(
    app_name: str = "matinee",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the job defaults. Operators also work on any other session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, skipping those that already match."""
    current = {name: spark.conf.get(name, None) for name in settings}
    to_restore = {
        name: value for name, value in current.items() if value != settings[name]
    }
    try:
        for name in to_restore:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in to_restore.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` without affecting other queries."""
    new_session = spark.newSession()
    inherited = new_session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if inherited.get(name) != value:
            new_session.conf.set(name, value)
    return new_session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a DataFrame's logical plan to another session in the same application."""
    view = f"matinee_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
