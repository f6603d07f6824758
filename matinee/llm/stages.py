"""Run checkpointed pipeline stages so an interrupted job resumes after its last completed stage."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.folders import exists

# A stage takes the Spark session, the previous stage's output, and the directory of input tables.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    docs: DataFrame,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    output_dir: str,
) -> dict[str, str]:
    """Run the stages in order and return their Parquet output paths, keyed by stage name.

    Each stage writes to ``output_dir/<name>/attempt-<n>`` and is skipped if an attempt has already
    completed. Partial output from an interrupted attempt is neither read nor deleted. An
    ``output_dir`` is tied to one input and one list of stages: use a new one when either changes.
    """
    if len(dict(stages)) < len(stages):
        raise ValueError("Every stage needs a name of its own.")
    spark, output_paths = docs.sparkSession, {}
    for name, stage in stages:
        path, is_complete = _resolve_attempt(spark, f"{output_dir}/{name}")
        if not is_complete:
            stage(spark, docs, input_dir).write.parquet(path, compression="zstd")
        docs, output_paths[name] = spark.read.parquet(path), path
    return output_paths


def _resolve_attempt(spark: SparkSession, stage_dir: str) -> tuple[str, bool]:
    """Return ``(path, is_complete)`` for the first attempt that is complete or not yet started."""
    for attempt in count(1):
        path = f"{stage_dir}/attempt-{attempt}"
        is_complete = exists(spark, f"{path}/_SUCCESS")
        if is_complete or not exists(spark, path):
            return path, is_complete
