"""Joins for skewed data, where one user, movie or tag accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.session import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    get_parallelism,
    get_shuffle_partitions,
)

# Caps the broadcast list of hot keys. Any key left out has under 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000

# Estimated size in a hash table of a row with a few numeric columns.
ROW_BYTES = 64


def row_salt(df: DataFrame) -> Column:
    """Return a hash that spreads the rows of one key and is stable across task retries."""
    return F.xxhash64(F.spark_partition_id(), *df.columns)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive work, only if it has fewer partitions than cores."""
    n_cores = get_parallelism(df.sparkSession)
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def repartition_for_compute(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition small, compute-heavy rows that Spark would otherwise coalesce into few tasks."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    counted_on: DataFrame | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``facts`` across tasks.

    Only the ``lookup`` rows of hot keys are replicated. Keys are counted eagerly on ``facts``, or
    on ``counted_on`` when a cheaper table has the same hot keys.
    """
    spark, join_keys = facts.sparkSession, list(on)
    n_partitions = get_shuffle_partitions(spark)
    rows_per_task = rows_per_task or HOT_KEY_ROWS.of(spark)
    hot_keys = (
        (facts if counted_on is None else counted_on)
        .groupBy(join_keys)
        .count()
        .filter(f"count > {rows_per_task}")
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
        .selectExpr(
            *join_keys,
            f"least(ceil(count / {rows_per_task}), {n_partitions}) * 4 AS _salts",
        )
        .toArrow()
    )
    if len(hot_keys):
        hot_keys_df = F.broadcast(spark.createDataFrame(hot_keys))
        n_salts = F.expr("coalesce(_salts, 1)")
        fact_salt = F.pmod(row_salt(facts), n_salts).alias("_salt")
        lookup_salts = F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
        facts = facts.join(hot_keys_df, join_keys, "left").select(
            *facts.columns, fact_salt
        )
        lookup = lookup.join(hot_keys_df, join_keys, "left").select(
            *lookup.columns, lookup_salts
        )
        join_keys.append("_salt")
    return (
        repartition_for_compute(facts, join_keys)
        .join(repartition_for_compute(lookup, join_keys).hint("merge"), join_keys, how)
        .drop("_salt")
    )


def fits_broadcast(df: DataFrame, size_bytes: float) -> bool:
    return size_bytes <= BROADCAST_BYTES.of(df.sparkSession)


def broadcast_or_salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    lookup_bytes: int,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Broadcast ``lookup`` if it fits the broadcast threshold; otherwise use a salted join."""
    if fits_broadcast(lookup, lookup_bytes):
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how, counted_on=counted_on)
