"""Intermediate results that survive executor loss.

They are written to the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matinee.session import override_settings
from matinee.sources.folders import make_temporary_folder, temporary_folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Once a table is written, its upstream shuffle files are never read again.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        folder = make_temporary_folder(spark, f"file:{tempfile.gettempdir()}")
    if checkpoint_dir is None:
        context.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted on application exit."""
    return make_temporary_folder(spark, shared_folder(spark))


@contextmanager
def work_folder(spark: SparkSession) -> Iterator[str]:
    """Create an empty folder in shared storage that is deleted on context exit."""
    with temporary_folder(spark, shared_folder(spark)) as folder:
        yield folder


def stored(rows: DataFrame, folder: str | None = None, **options: str) -> DataFrame:
    """Materialize rows as a new Parquet table in ``folder`` (default: a new scratch folder).

    Unlike a checkpoint, the table is compressed, has a known size and supports column pruning.
    """
    spark = rows.sparkSession
    location = f"{folder or scratch_folder(spark)}/{uuid.uuid4().hex}"
    with override_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**options).parquet(location, compression="zstd")
    return spark.read.schema(rows.schema).parquet(location)


def write_and_observe(
    rows: DataFrame,
    folder: str | None = None,
    options: Mapping[str, str] | None = None,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows as Parquet and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        stored(rows.observe(observation, *metric_cols), folder, **(options or {})),
        observation.get,
    )


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint rows to truncate their lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_observe(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint rows and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint_eagerly(rows.observe(observation, *metric_cols)), observation.get


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    rows, metrics = checkpoint_and_observe(rows, n=F.count("*"))
    return rows, metrics["n"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows until the context exits. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
