"""A byte-level quality classifier whose only input is the full document text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.byte_network import ByteNetwork, train_network
from matinee.llm.corpus import prepare_documents, text_bytes, slice_text_batches


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8000,
    max_bytes: int = 32 << 20,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network on a seeded sample of the documents in ``labels(doc_id, quality)``.

    The sample is limited to ``max_examples`` untruncated texts and ``max_bytes`` in total. Texts
    larger than 1% of ``max_bytes`` are excluded. Labels other than 0 and 1, including null, are
    ignored, and a document with multiple labels uses the lowest. Unless both classes are present,
    all texts get the same score.
    """
    texts = prepare_documents(docs).select("doc_id", text_bytes())
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    candidates = (
        texts.select("doc_id", F.octet_length("text").alias("size"))
        .filter(F.col("size") <= max_bytes // 100)
        .join(valid_labels, "doc_id")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
        .toArrow()
    )
    within_budget = candidates.filter(
        np.cumsum(candidates["size"].to_numpy(), dtype=np.int64) <= max_bytes
    )
    sampled_labels = F.broadcast(docs.sparkSession.createDataFrame(within_budget))
    sample = texts.join(sampled_labels, "doc_id").toArrow().sort_by("doc_id")
    return train_network(
        sample["text"].to_pylist(), sample["label"].to_pylist(), seed=seed
    )


def quality_score(network: ByteNetwork) -> Column:
    """Return the probability that a row's ``text`` has quality 1, treating null as empty text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = slice_text_batches([pa.record_batch({"text": texts})])
            scores = [network.scores(chunk["text"].to_pylist()) for chunk in chunks]
            yield pa.array(np.concatenate([np.zeros(0), *scores]))

    return score(text_bytes())
