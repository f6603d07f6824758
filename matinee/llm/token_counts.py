"""Compute exact token counts, tokenizing long documents in parallel as overlapping chunks.

Adjacent chunks are merged after a *unit* that both contain at the same offset in their overlap.
From that point on, the right chunk's tokens match those of the full text:

- For a SentencePiece BPE model, a unit is a token. A token sequence is the BPE encoding of its text
  if and only if every adjacent pair is the encoding of that pair's text. After merging at a shared
  token, every adjacent pair comes from a single chunk's encoding.
- For a ``tokenizers`` file, a unit is a pre-tokenizer word. Words are encoded independently, and
  the search for the next word depends only on where the previous one ended.

If two adjacent chunks share no unit, the document is retried with a larger overlap.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby
from pathlib import Path

import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.corpus import prepare_documents
from matinee.llm.rows import map_texts
from matinee.sources.scratch import write_and_observe

# Maximum number of characters next to a chunk boundary that an added prefix, a split special token
# or normalization can affect. Units within this margin are not used for alignment.
_MARGIN = 32

_OVERLAP_GROWTH_FACTOR = 8

# ``head`` maps each unit in the left overlap to the number of tokens up to and including it.
# ``tail`` maps each unit in the right overlap to the number of tokens after it.
_ENCODED_SCHEMA = (
    "doc_id BIGINT, n_bytes BIGINT, chunk INT, n_tokens BIGINT,"
    " head MAP<BIGINT, INT>, tail MAP<BIGINT, INT>"
)


@dataclass
class _SentencePieceTokenizer:
    content: bytes

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def count(self, text: str) -> int:
        return len(self._model.encode(text))

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return one character span per token: the unit it ends, or empty if it ends no unit."""
        return self._model.encode_as_offset_mapping(text)["offsets"]


@dataclass
class _HuggingFaceTokenizer:
    content: bytes

    @cached_property
    def _model(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the post-processor, which may trim whitespace from the offsets.
        tokenizer.post_processor = None
        return tokenizer

    def count(self, text: str) -> int:
        return len(self._model.encode(text, add_special_tokens=False))

    def spans(self, text: str) -> list[tuple[int, int]]:
        encoding = self._model.encode(text, add_special_tokens=False)
        spans = []
        for _, tokens in groupby(
            zip(encoding.word_ids, encoding.offsets), lambda token: token[0]
        ):
            offsets = [offset for _, offset in tokens]
            start, end = offsets[0][0], offsets[-1][1]
            spans += [(start, start)] * (len(offsets) - 1) + [(start, end)]
        return spans


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    chunk_chars: int = 16_384,
    overlap: int = 256,
) -> DataFrame:
    """Count each document's tokens, without adding BOS, EOS or other special tokens.

    ``tokenizer_file`` is a ``tokenizers`` ``.json`` file or a SentencePiece BPE model; it is sent
    to the executors. Returns one row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and the
    ``overlap`` at which its chunks aligned, or 0 if it was short enough to skip chunking.
    Null and empty texts have zero tokens. Counts do not depend on the chunk or overlap size.
    """
    if chunk_chars < 1 or overlap < 1:
        raise ValueError("Chunks and overlaps need at least one character.")
    path = Path(tokenizer_file)
    tokenizer = (
        _HuggingFaceTokenizer if path.suffix == ".json" else _SentencePieceTokenizer
    )(path.read_bytes())
    docs = prepare_documents(docs).selectExpr(
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "make_valid_utf8(text) AS text",
    )

    def count_unchunked(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, n_bytes, text in rows:
            yield doc_id, n_bytes, tokenizer.count(text), 0

    is_short = F.col("n_bytes") <= chunk_chars
    schema = "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT, overlap BIGINT"
    count_dfs = [map_texts(docs.filter(is_short), count_unchunked, schema)]
    pending_docs = docs.filter(~is_short)
    while True:
        # Chunks grow with the overlap, so eventually each document fits in one and the loop ends.
        stride = max(chunk_chars, 2 * overlap)
        chunks = _tokenize_chunks(
            _split_into_chunks(pending_docs, stride, overlap),
            tokenizer,
            stride,
            overlap,
        )
        is_unaligned = F.col("n_tokens").isNull()
        merged_counts, metrics = write_and_observe(
            _merge_chunk_counts(chunks), failures=F.count_if(is_unaligned)
        )
        count_dfs.append(
            merged_counts.filter(~is_unaligned).withColumn(
                "overlap", F.lit(overlap).cast("long")
            )
        )
        if not metrics["failures"]:
            return reduce(DataFrame.unionByName, count_dfs)
        pending_docs = docs.join(merged_counts.filter(is_unaligned), "doc_id", "semi")
        overlap *= _OVERLAP_GROWTH_FACTOR


def _split_into_chunks(docs: DataFrame, stride: int, overlap: int) -> DataFrame:
    def generate_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, n_bytes, text in rows:
            for chunk_index, start in enumerate(
                range(0, max(1, len(text) - overlap), stride)
            ):
                yield doc_id, n_bytes, chunk_index, text[
                    start : start + stride + overlap
                ]

    schema = "doc_id BIGINT, n_bytes BIGINT, chunk INT, text STRING"
    return map_texts(docs, generate_chunks, schema).repartition("doc_id", "chunk")


def _tokenize_chunks(
    chunks: DataFrame,
    tokenizer: _SentencePieceTokenizer | _HuggingFaceTokenizer,
    stride: int,
    overlap: int,
) -> DataFrame:
    def index_overlap_units(
        spans: list[tuple[int, int]], overlap_start: int
    ) -> dict[int, int]:
        """Map each unit in the overlap at ``overlap_start`` to its cumulative token count."""
        low = overlap_start + _MARGIN
        high = overlap_start + overlap - _MARGIN
        first = bisect_left(spans, (low,))
        last = bisect_left(spans, (high,))
        return {
            (start - overlap_start) << 32 | (end - overlap_start): token_count
            for token_count, (start, end) in enumerate(spans[first:last], first + 1)
            if start < end <= high
        }

    def encode_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, n_bytes, chunk_index, text in rows:
            spans = tokenizer.spans(text)
            head = list(index_overlap_units(spans, 0).items())
            tail = [
                (unit, len(spans) - token_count)
                for unit, token_count in index_overlap_units(spans, stride).items()
            ]
            yield doc_id, n_bytes, chunk_index, len(spans), head, tail

    return map_texts(chunks, encode_chunks, _ENCODED_SCHEMA)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum tokens per document, counting overlaps once. The sum is null if chunks fail to align."""
    next_head = F.lead("head").over(Window.partitionBy("doc_id").orderBy("chunk"))
    shared_unit = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("following"))
    )
    overlap_tokens = F.when(F.col("following").isNull(), 0).otherwise(
        F.try_element_at("tail", "shared") + F.try_element_at("following", "shared")
    )
    return (
        chunks.withColumn("following", next_head)
        .withColumn("shared", shared_unit)
        .select("doc_id", "n_bytes", (F.col("n_tokens") - overlap_tokens).alias("own"))
        .groupBy("doc_id", "n_bytes")
        .agg(F.when(F.count("own") == F.count("*"), F.sum("own")).alias("n_tokens"))
    )
