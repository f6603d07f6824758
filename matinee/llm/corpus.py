"""Helpers for normalizing documents for the corpus operators and iterating over their text."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import ROW_BYTES, fits_broadcast
from matinee.session import get_parallelism
from matinee.sources.scratch import write_and_observe

# Word separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_WHITESPACE_RE = re.compile(f"[{WHITESPACE_CHARS}]".encode())

# Approximate number of text bytes that a task holds as Python objects at a time.
_SLICE_BYTES = 1 << 20


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row that sorts highest.

    Ids are checked first to skip the deduplication shuffle when they are already unique. Input with
    too few partitions for the cluster is repartitioned across its cores.
    """
    df = df.withColumn(id_col, F.col(id_col).cast("long")).filter(
        F.col(id_col).isNotNull()
    )
    n_duplicate_ids, n_partitions = (
        df.select(id_col, F.spark_partition_id().alias("split"))
        .groupBy(id_col)
        .agg(F.count("*").alias("n"), F.max("split").alias("split"))
        .agg(F.count_if(F.col("n") > 1), F.approx_count_distinct("split"))
        .first()
    )
    if n_duplicate_ids:
        content = F.struct(*(name for name in df.columns if name != id_col))
        df = (
            df.groupBy(id_col)
            .agg(F.max(content).alias("content"))
            .select(id_col, "content.*")
        )
    n_cores = get_parallelism(df.sparkSession)
    return df.repartition(n_cores, id_col) if 2 * n_partitions <= n_cores else df


def prepare_documents(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per document with ``doc_id``, a non-null ``text`` and ``columns``."""
    return deduplicate_by_id(df.select("doc_id", text_or_empty(), *columns), "doc_id")


def materialize_for_join(
    metadata: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Materialize a narrow table of per-document numbers and add a join strategy hint.

    If the row count allows it, broadcast the table to avoid shuffling document text. Otherwise use
    a shuffle hash join, so the text is shuffled once but never sorted or spilled.
    """
    metadata, metrics = write_and_observe(metadata, scratch_dir, n=F.count("*"))
    can_broadcast = fits_broadcast(metadata, metrics["n"] * ROW_BYTES)
    return metadata.hint("broadcast" if can_broadcast else "shuffle_hash")


def repeat_documents(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate each document according to ``copy_counts(doc_id, copies)``, keeping all columns.

    A missing or null count defaults to one copy.
    """
    row_struct = F.struct(*(docs[f"`{name}`"] for name in docs.columns)).alias("row")
    overrides = materialize_for_join(
        copy_counts.filter("copies != 1").select("doc_id", "copies")
    )
    n_copies = F.coalesce(F.col("copies").cast("int"), F.lit(1))
    return (
        deduplicate_by_id(docs.select("doc_id", row_struct), "doc_id")
        .join(overrides, "doc_id", "left")
        .select("row", F.explode(F.array_repeat(F.lit(0), n_copies)))
        .select("row.*")
    )


def filter_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop documents where ``kept`` is false in ``decisions(doc_id, kept)``. Keeps all columns."""
    return repeat_documents(docs, decisions.selectExpr("doc_id", "int(kept) AS copies"))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``target_bytes`` of ``text`` each, exceeded by at most one row."""
    for batch in batches:
        if len(batch):
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
            starts = np.flatnonzero(np.diff(end_offsets // target_bytes, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
                yield batch.slice(start, end - start)


def iter_word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """Yield whitespace-delimited words in lists of bounded size."""
    start = 0
    while start < len(text):
        separator = _WHITESPACE_RE.search(text, start + _SLICE_BYTES)
        end = separator.end() if separator else len(text)
        yield text[start:end].split()
        start = end
