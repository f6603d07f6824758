"""Top-k per group, row numbering, and conversion between flat rows and nested ``recs`` lists."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.numbers import round_score
from matinee.session import get_shuffle_partitions
from matinee.sources.scratch import stored

_CHUNK_SIZE = 1_000


def top_k(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return at most the first ``k`` rows per group, with their 1-based row number as ``pos``.

    For ``k`` below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the
    limit before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("pos", row_number).filter(f"pos <= {k}")


def add_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based row number as ``rank``, numbering range partitions in parallel."""
    partitioned_df = stored(
        df.repartitionByRange(*order_by).withColumn("_part", F.spark_partition_id())
    )
    # Collects only one row per partition.
    row_counts = dict(partitioned_df.groupBy("_part").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=0,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    )
    local_rank = F.row_number().over(Window.partitionBy("_part").orderBy(*order_by))
    return partitioned_df.select(
        *df.columns, (partition_offset + local_rank).alias("rank")
    )


def explode_count(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Expand each row into ``count_col`` rows, numbered from 1 in ``output_col``.

    Large counts are split into chunks and expanded across tasks. ``count_col`` is dropped.
    """
    small_df = df.filter(f"{count_col} BETWEEN 1 AND {_CHUNK_SIZE}").withColumn(
        "_first", F.lit(1).cast("long")
    )
    large_df = df.filter(f"{count_col} > {_CHUNK_SIZE}").withColumn(
        "_first", F.expr(f"explode(sequence(1L, {count_col}, {_CHUNK_SIZE}))")
    )
    chunks_df = small_df.union(
        large_df.repartition(get_shuffle_partitions(df.sparkSession), *large_df.columns)
    )
    row_numbers = F.expr(
        f"explode(sequence(_first, least(_first + {_CHUNK_SIZE - 1}, {count_col})))"
    )
    return chunks_df.withColumn(output_col, row_numbers).drop(count_col, "_first")


def get_latest_by_key(
    df: DataFrame, key_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key_col``, keeping the row with the highest ``order_by`` values."""
    return top_k(df, [key_col], [F.desc(column) for column in order_by], 1).drop("pos")


def score_sort_order(tiebreak_col: str = "mid") -> list[Column]:
    """Return sort keys for descending rounded score, breaking ties by ascending movie id."""
    return [-round_score("score"), F.col(tiebreak_col)]


def collect_recs(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str] = ("pos",)
) -> DataFrame:
    """Collect each group's ``(mid, score)`` rows into ``recs``, ascending by ``order_by``."""
    sortable_entry = F.struct(
        F.struct(*order_by).alias("key"), F.struct("mid", "score").alias("entry")
    )
    return df.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list(sortable_entry)).entry.alias("recs")
    )


def flatten(
    lists_df: DataFrame, movie_col: str = "mid", keep_empty: bool = False
) -> DataFrame:
    """Explode ``recs`` into a 1-based ``pos``, ``movie_col`` and ``score``, keeping other columns.

    With ``keep_empty``, an empty list produces one row with ``pos`` 0 and nulls.
    """
    other_cols = [column for column in lists_df.columns if column != "recs"]
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    return lists_df.selectExpr(
        *other_cols, f"{explode_fn}(recs) AS (place, entry)"
    ).selectExpr(
        *other_cols,
        "coalesce(place + 1, 0) AS pos",
        f"entry.mid AS {movie_col}",
        "entry.score AS score",
    )
