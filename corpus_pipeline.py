"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves the document schema.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm import queries
from matinee.llm.corpus import filter_documents, repeat_documents
from matinee.llm.exact_dedup import find_exact_duplicates
from matinee.llm.mixing import cyclic_weights, mix_sources
from matinee.llm.near_dedup import find_near_duplicates
from matinee.llm.packing import assemble_sequences, pack_pieces
from matinee.llm.quality import quality_score
from matinee.llm.stages import run_stages
from matinee.operators.joins import ensure_min_partitions
from matinee.session import build_session
from matinee.sources.scratch import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop low-scoring rows."""
    score = quality_score(queries.train_quality_network(docs, sf_dir))
    return ensure_min_partitions(docs).filter(score >= queries.MIN_QUALITY)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return filter_documents(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return filter_documents(
        docs, find_near_duplicates(docs, shingle_words=5, similarity=0.8)
    )


def resample_by_source_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample documents by source weight. Copies keep the original id."""
    return repeat_documents(
        docs, mix_sources(docs, cyclic_weights(docs, queries.SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the pieces of all rows, including copies, with their token ids and a checksum."""
    return pack_pieces(
        queries.build_training_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", resample_by_source_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Store every stage's result and the assembled sequences. Started again, the job resumes."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' tables"
    )
    args = parser.parse_args(argv)
    spark = build_session("matinee corpus")
    docs = queries.read_table(spark, args.input, "documents")
    stages = [
        *STAGES,
        ("sequences", lambda spark, pieces, sf_dir: assemble_sequences(pieces)),
    ]
    for name, location in run_stages(docs, stages, args.input, args.output).items():
        print(f"{name}: {spark.read.parquet(location).count()} rows in {location}")


if __name__ == "__main__":
    main()
