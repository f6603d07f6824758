"""Exact deduplication by content-defined chunking, using only Spark SQL functions.

Each text is split at content-defined boundaries. The distinct chunks are shuffled once to check for
fingerprint collisions. After that, a document is represented only by its *recipe*, the ordered list
of its chunk identifiers. Two documents are equal if and only if their recipes are equal.
"""

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.corpus import WHITESPACE_CHARS, prepare_documents
from matinee.llm.groups import join_skewed_groups
from matinee.sources.scratch import write_and_observe, stored, work_folder


def find_exact_duplicates(
    docs: DataFrame, *, chunk_bits: int = 9, fingerprint_bits: int = 64
) -> DataFrame:
    """Group documents whose texts are identical after removing all whitespace.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, the hash of the text without whitespace. Each group keeps the document with the
    most code points, breaking ties by smallest id. Null, empty and blank texts form one group.

    Chunks are about ``2 ** chunk_bits`` bytes long. Neither ``chunk_bits`` nor ``fingerprint_bits``
    affects the result: fingerprint collisions are resolved by comparing the chunk bytes.
    """
    normalized = prepare_documents(docs).select(
        "doc_id",
        F.length("text").alias("n_chars"),
        F.regexp_replace("text", f"[{WHITESPACE_CHARS}]+", "")
        .cast("binary")
        .alias("content"),
    )
    with work_folder(docs.sparkSession) as folder:
        chunked = normalized.select(
            "doc_id",
            "n_chars",
            F.sha2("content", 256).alias("text_sha256"),
            content_defined_chunks(F.col("content"), chunk_bits).alias("chunks"),
        ).withColumn(
            "recipe", F.transform("chunks", lambda c: _fingerprint(c, fingerprint_bits))
        )
        recipes = _resolve_fingerprint_collisions(
            stored(chunked, folder), fingerprint_bits, folder
        )
        groups = recipes.groupBy("recipe").agg(
            F.count("*").alias("group_size"),
            F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"].alias("keep_id"),
        )
        grouped = join_skewed_groups(
            recipes,
            stored(groups, folder),
            ["recipe"],
            size="group_size",
            spread_by=["doc_id"],
        )
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return stored(
            grouped.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")
        )


def content_defined_chunks(content: Column, bits: int) -> Column:
    """Split a binary column into chunks whose boundaries shift with the content on insertion.

    A chunk ends after ``bits`` consecutive bytes that each match a fixed pseudorandom half of the
    byte values, chosen per offset. This acts as a rolling hash that a regular expression can test.
    """

    def build_byte_class(offset: int) -> str:
        values = (
            v for v in range(256) if hashlib.sha256(bytes([v])).digest()[offset] % 2
        )
        return "[" + "".join(rf"\x{value:02x}" for value in values) + "]"

    min_size = 1 << (bits - 1)
    max_size = 1 << (bits + 4)
    boundary = "".join(map(build_byte_class, range(bits)))
    pattern = f"(?s).{{{min_size},{max_size}}}?{boundary}|.{{1,{max_size}}}"
    # ISO-8859-1 maps each byte to exactly one character.
    chunks = F.regexp_extract_all(F.decode(content, "ISO-8859-1"), F.lit(pattern), 0)
    return F.transform(chunks, lambda chunk: F.encode(chunk, "ISO-8859-1"))


def _fingerprint(chunk: Column, bits: int) -> Column:
    return F.shiftright(F.xxhash64(chunk), 64 - bits)


def _resolve_fingerprint_collisions(
    chunked: DataFrame, bits: int, folder: str
) -> DataFrame:
    """Add variant numbers to the recipes to distinguish chunks that share a fingerprint."""
    chunks = chunked.select("doc_id", F.posexplode("chunks").alias("position", "chunk"))
    fingerprint = _fingerprint(F.col("chunk"), bits).alias("fingerprint")
    collisions, metrics = write_and_observe(
        chunks.select("chunk")
        .distinct()
        .groupBy(fingerprint)
        .count()
        .filter("count > 1"),
        folder,
        n=F.count("*"),
    )
    if not metrics["n"]:
        return chunked.drop("chunks")

    colliding = stored(
        chunks.select("*", fingerprint).join(collisions, "fingerprint", "semi"), folder
    )
    variant = F.row_number().over(Window.partitionBy("fingerprint").orderBy("chunk"))
    variants = (
        colliding.groupBy("fingerprint", "chunk").count().withColumn("variant", variant)
    )
    resolved = join_skewed_groups(
        colliding,
        variants,
        ["fingerprint", "chunk"],
        size="count",
        spread_by=["doc_id"],
    )
    variants_by_doc = resolved.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "variant"))).alias("variants")
    )
    return chunked.join(variants_by_doc, "doc_id", "left").select(
        "doc_id",
        "n_chars",
        "text_sha256",
        F.struct("recipe", "variants").alias("recipe"),
    )
