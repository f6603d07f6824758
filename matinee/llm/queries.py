"""Predefined queries over the ``documents``, ``embeddings`` and ``labels`` tables in a folder.

Each query takes a Spark session and the folder path. Tokenizer files are loaded from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm import packing, secret_scan
from matinee.llm.byte_network import ByteNetwork
from matinee.llm.embedding_dedup import find_near_duplicate_vectors
from matinee.llm.exact_dedup import find_exact_duplicates
from matinee.llm.licenses import scan_licenses
from matinee.llm.mixing import cyclic_weights, mix_sources
from matinee.llm.near_dedup import find_near_duplicates
from matinee.llm.quality import train_quality_classifier, quality_score
from matinee.llm.repeats import remove_repeated_substrings
from matinee.llm.token_counts import count_tokens
from matinee.operators.joins import ensure_min_partitions
from matinee.sources.scratch import scratch_folder

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_holdout() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_quality_network(docs: DataFrame, folder: str) -> ByteNetwork:
    return train_quality_classifier(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~is_holdout())
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    return packing.tokenize_and_split(
        docs, _tokenizer(tokenizer_dir, "word_bpe_49k.json"), end_id=1
    )


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics on removing repeated passages of at least 200 bytes."""
    return remove_repeated_substrings(
        read_table(spark, folder, "documents"), 200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def build_packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in 4096-token training sequences."""
    pieces = build_training_pieces(
        read_table(spark, folder, "documents"), tokenizer_dir
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def find_similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches and group at a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"), 0.9)


def detect_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses mentioned in each document."""
    licenses = scan_licenses(read_table(spark, folder, "documents"))
    return licenses.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def find_secret_spans(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Find secrets in each document. Texts in a previous run's ``ledger`` are not rescanned."""
    docs = read_table(spark, folder, "documents")
    ledger = ledger or f"{scratch_folder(spark)}/ledger"
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*selected_kinds: str) -> Column:
        return F.filter(
            "findings", lambda finding: finding["kind"].isin(*selected_kinds)
        )

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return secret_scan.scan_secrets(docs, ledger, ["doc_id"]).findings.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_findings(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def count_document_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents longer than one training sequence."""
    model_path = _tokenizer(tokenizer_dir, "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), model_path).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > packing.CAPACITY).alias("over_limit"),
    )


def group_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def compute_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, folder, "documents")
    mix = mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=2, similarity=0.8
    )


def compute_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality using a network trained without the holdout labels."""
    docs = read_table(spark, folder, "documents")
    score = quality_score(train_quality_network(docs, folder))
    return (
        ensure_min_partitions(docs.select("doc_id", "text"))
        .select("doc_id", is_holdout().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))
    )


def _tokenizer(folder: str | None, name: str) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)
