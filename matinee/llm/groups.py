"""Helpers for skewed data, where a single group may hold a third of the table."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.session import Limit, get_shuffle_partitions

# Groups with more rows than this are salted to spread their join across several tasks.
HOT_GROUP_ROWS = Limit("spark.matinee.llm.hotGroupRows", 200)

# Caps the hot groups collected to the driver. Any group left out has under 1/10,000 of the rows.
MAX_HOT_GROUPS = 10_000


def join_skewed_groups(
    rows: DataFrame,
    groups: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    size: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner- or left-join ``rows`` to ``groups``, salting hot join keys.

    ``groups`` must have one row per key, with the key's row count in the column named by ``size``.
    Rows of the largest groups are salted by a hash of their ``spread_by`` columns, and only the
    matching rows of ``groups`` are replicated.
    """
    n_salts = _salt_count_expr(groups, on, size)
    if n_salts is None:
        return rows.join(groups, list(on), how)
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), n_salts))
    groups = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return rows.join(groups, [*on, "_salt"], how).drop("_salt")


def _salt_count_expr(groups: DataFrame, on: Sequence[str], size: str) -> Column | None:
    """Return an expression for the salt count of a row's group, or None if no group is hot."""
    spark = groups.sparkSession
    hash_sql = f"xxhash64({', '.join(on)})"
    threshold = HOT_GROUP_ROWS.of(spark)
    n_partitions = get_shuffle_partitions(spark)
    hot_df = (
        groups.filter(F.col(size) > threshold)
        .selectExpr(hash_sql, size)
        .orderBy(F.desc(size))
    )
    by_salt_count = defaultdict(list)
    for key_hash, n_rows in hot_df.limit(MAX_HOT_GROUPS).collect():
        by_salt_count[2 << min(n_rows // threshold, n_partitions).bit_length()].append(
            f"{key_hash}L"
        )
    cases = (
        f"WHEN {hash_sql} IN ({', '.join(keys)}) THEN {n}L"
        for n, keys in by_salt_count.items()
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 1L END") if by_salt_count else None


def add_random_row_number(
    rows: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Add ``place``, a zero-based row number per group, ordered by a seeded hash of ``id_cols``.

    Each group is numbered by hash range, so the result does not depend on partitioning.
    """
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *id_cols), 33)
    n_ranges = get_shuffle_partitions(rows.sparkSession)
    bucketed = rows.withColumn("_draw", sort_key).withColumn(
        "_range", F.shiftright(F.col("_draw") * n_ranges, 31)
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = (
        bucketed.groupBy(*group_cols, "_range")
        .count()
        .select(
            *group_cols, "_range", (running_count - F.col("count")).alias("_before")
        )
    )
    row_num = F.row_number().over(
        Window.partitionBy(*group_cols, "_range").orderBy("_draw", *id_cols)
    )
    return bucketed.join(offsets, [*group_cols, "_range"]).select(
        *rows.columns, (F.col("_before") + row_num - 1).alias("place")
    )


def tiled(rows: DataFrame, partners: Column) -> DataFrame:
    """Replicate each row to the tiles ``(low, high)`` that pair its ``block`` with a partner block.

    Partner blocks range from 0 to ``partners - 1``. A tile holds at most two blocks, so a group of
    any size can be compared exhaustively in tasks of bounded size.
    """
    replicated = rows.withColumn(
        "_other", F.explode(F.sequence(F.lit(0), partners - 1))
    )
    return replicated.select(
        *rows.columns,
        F.least("block", "_other").alias("low"),
        F.greatest("block", "_other").alias("high"),
    )
