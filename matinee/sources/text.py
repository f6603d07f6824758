"""Read text files as DataFrames of numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.operators.joins import ROW_BYTES, broadcast_or_salted_join
from matinee.sources.scratch import checkpoint_and_count, checkpoint_eagerly


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read text as ``(line_no, raw_line)``, numbered from 1 across all files in path order.

    Lines are numbered within each file split, so only one row per split is sorted to compute
    offsets. The checkpoint pins the splits, which otherwise depend on the cluster size.
    """
    lines = checkpoint_eagerly(
        spark.read.text(location).selectExpr(
            "struct(_metadata.file_path, _metadata.file_block_start) AS place",
            "xxhash64(place) AS split",
            "monotonically_increasing_id() AS id",
            "value AS raw_line",
        )
    )
    splits = lines.groupBy("place", "split").agg(
        F.count("*").alias("n"), F.max("id").alias("last")
    )
    offset = F.sum("n").over(Window.orderBy("place")) - F.col("last")
    offsets, n_splits = checkpoint_and_count(
        splits.select("split", offset.alias("shift"))
    )
    joined = broadcast_or_salted_join(
        lines.drop("place"), offsets, ["split"], lookup_bytes=n_splits * ROW_BYTES
    )
    return joined.selectExpr("id + shift AS line_no", "raw_line")
