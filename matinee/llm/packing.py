"""Pack tokenized documents into as few training sequences as possible, with minimal splitting.

At most two pieces longer than a third of a sequence fit in a bin, so they are paired by greedy
matching. The rest are packed using best-fit decreasing. Pieces of equal length are interchangeable,
so the plan for the whole corpus is built from a length histogram, whose size depends only on the
capacity. Each piece is then joined to its slot in the plan.
"""

import os
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.corpus import text_or_empty, slice_text_batches
from matinee.llm.groups import add_random_row_number
from matinee.llm.rows import map_batches
from matinee.operators.joins import ensure_min_partitions
from matinee.session import override_settings
from matinee.sources.scratch import stored

CAPACITY = 4096

# Limits on the bytes and words a task encodes at a time, and on the distinct words it caches.
_ENCODED_BYTES = 8 << 20
_ENCODED_WORDS = 1_500_000
_KNOWN_WORDS = 1_000_000
_WORDS_PER_JOIN = 512

# Keep text batches small: each has several off-heap copies, in transit and in the Python worker.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_ENCODED_BYTES // 2)
}


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    end_id: int,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split only documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` as little-endian uint32 values. Rows with null or duplicate ids are kept, since a
    mix repeats documents intentionally. A null or empty text yields only ``end_id``.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"file": Path(tokenizer_file).read_bytes()}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        # Python workers reuse broadcast values across tasks, which preserves the word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = _Encoder(
                tokenizer_broadcast.value["file"]
            )
        encoder = tokenizer_broadcast.value["encoder"]
        for batch in slice_text_batches(batches, _ENCODED_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    chunk = ids[start : start + capacity]
                    yield doc_id, piece, start, len(chunk), chunk.tobytes()
            # Arrow would otherwise retain freed buffers for the lifetime of the worker.
            pa.default_memory_pool().release_unused()

    text = F.make_valid_utf8(text_or_empty()).alias("text")
    texts = ensure_min_partitions(docs.select(F.col("doc_id").cast("long"), text))
    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return map_batches(texts, tokenize_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``pieces(doc_id, piece, length, ...)``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Existing columns with these
    two names are replaced, and all others are preserved. Ties are broken by a hash of ``doc_id``
    and ``piece``, so the result is deterministic.
    """
    pieces = pieces.drop("sequence_id", "offset")
    with override_settings(pieces.sparkSession, _SMALL_BATCH_CONF):
        pieces = stored(
            pieces.select("doc_id", "piece", "length", F.struct("*").alias("row"))
        )
    # Group out-of-range lengths under null so the capacity bounds the number of collected rows.
    length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(length).count().collect())
    if None in counts:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")

    slots = np.array(plan_slots(counts, capacity), np.int64).reshape(
        -1, len(Slots._fields)
    )
    plan = pieces.sparkSession.createDataFrame(pa.table(list(slots.T), Slots._fields))
    return (
        add_random_row_number(pieces, ["length"], ["doc_id", "piece"])
        .join(F.broadcast(plan), "length")
        .withColumn("slot", F.col("place") - F.col("first_place"))
        .filter("slot >= 0 AND slot < bins * per_bin")
        .selectExpr(
            "row.*",
            # Assign bins round-robin to separate copies of the same document where possible.
            "first_bin + slot % bins AS sequence_id",
            "filled + slot DIV bins * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and each piece's document and offset."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


class Slots(NamedTuple):
    """Consecutive bins that each hold ``per_bin`` equal-length pieces from offset ``filled``."""

    length: int
    first_place: int
    first_bin: int
    bins: int
    per_bin: int
    filled: int


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[Slots]:
    """Build a bin-packing plan from the piece count for each length.

    Bins with identical contents form one run. Each length adds at most two runs, and a bin holds at
    most ``sqrt(2 * capacity)`` distinct lengths, so the plan size is bounded regardless of counts.
    """
    plan = _PackingPlan(counts, capacity)
    large_lengths = sorted(length for length in counts if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        n_fitting = bisect_right(large_lengths, capacity - longest)
        if n_fitting == len(large_lengths) and plan.left[longest] > 1:
            plan.fill(plan.open(plan.left[longest] // 2), (longest, 2))
        elif n_fitting := min(n_fitting, len(large_lengths) - 1):
            paired_length = large_lengths[n_fitting - 1]
            n_pairs = min(plan.left[longest], plan.left[paired_length])
            plan.fill(plan.open(n_pairs), (longest, 1), (paired_length, 1))
            if not plan.left[paired_length]:
                del large_lengths[n_fitting - 1]
        else:
            plan.fill(plan.open(plan.left[longest]), (longest, 1))
        if not plan.left[longest]:
            large_lengths.pop()

    for length in sorted(counts, reverse=True):
        while plan.left[length]:
            plan.best_fit(length)
    return plan.slots


@dataclass(frozen=True, order=True)
class _BinRun:
    gap: int
    first_bin: int
    bins: int


class _PackingPlan:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.left = dict(counts)
        self.slots: list[Slots] = []
        self._capacity = capacity
        self._placed = defaultdict(int)
        self._n_bins = 0
        self._by_gap: list[_BinRun] = []

    def open(self, n_bins: int) -> _BinRun:
        self._n_bins += n_bins
        return _BinRun(self._capacity, self._n_bins - n_bins, n_bins)

    def fill(self, run: _BinRun, *contents: tuple[int, int]) -> None:
        """Add the same pieces, given as ``(length, count)`` pairs, to every bin in a run."""
        gap = run.gap
        for length, per_bin in contents:
            n_placed = self._placed[length]
            filled = self._capacity - gap
            self.slots.append(
                Slots(length, n_placed, run.first_bin, run.bins, per_bin, filled)
            )
            self._placed[length] += run.bins * per_bin
            self.left[length] -= run.bins * per_bin
            gap -= length * per_bin
        insort(self._by_gap, _BinRun(gap, run.first_bin, run.bins))

    def best_fit(self, length: int) -> None:
        """Fill bins in the best-fitting run. A bin remains the best fit until no more pieces fit."""
        remaining = self.left[length]
        index = bisect_left(self._by_gap, _BinRun(length, 0, 0))
        if index == len(self._by_gap):
            per_bin = min(self._capacity // length, remaining)
            self.fill(self.open(remaining // per_bin), (length, per_bin))
            return
        run = self._by_gap.pop(index)
        per_bin = min(run.gap // length, remaining)
        used_bins = min(run.bins, remaining // per_bin)
        if used_bins < run.bins:
            insort(
                self._by_gap,
                _BinRun(run.gap, run.first_bin + used_bins, run.bins - used_bins),
            )
        self.fill(_BinRun(run.gap, run.first_bin, used_bins), (length, per_bin))


class _Encoder:
    """Text encoder that caches ids by word if the tokenizer marks word ends and drops whitespace."""

    def __init__(self, tokenizer_json: bytes):
        # Disable parallelism because each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._ids_of(" \t\n\0\v\f\r")
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._by_word = word_suffix and len(self._divider) == 1
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.StringArray) -> Iterable[np.ndarray]:
        if not self._by_word:
            return map(self._ids_of, texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten()
        starts = range(0, len(word_lists.values), _ENCODED_WORDS)
        ids = pa.concat_arrays(
            [self._look_up(words.slice(i, _ENCODED_WORDS)) for i in starts]
        )
        return np.split(
            ids.values.to_numpy(), ids.offsets.take(word_lists.offsets[1:-1]).to_numpy()
        )

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        # Frequent words tend to appear early, so keep the oldest cache entries.
        cached_words = self._words[:_KNOWN_WORDS]
        cached_ids = self._ids[:_KNOWN_WORDS]
        dict_array = words.dictionary_encode()
        # Probe the batch's distinct words with the larger cache to keep the hash table small.
        positions = pc.index_in(cached_words, value_set=dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        new_words = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        batches = (
            new_words.slice(i, _WORDS_PER_JOIN)
            for i in range(0, len(new_words), _WORDS_PER_JOIN)
        )
        self._words = pa.concat_arrays([cached_words, new_words])
        self._ids = pa.concat_arrays([cached_ids, *map(self._encode_words, batches)])
        return self._ids.take(cache_indices).take(dict_array.indices)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode delimited words in one call, or individually if any contains the delimiter id."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), " \0 "
        )
        ids = self._ids_of(f"{joined[0].as_py()} \0")
        word_ends = np.flatnonzero(ids == self._divider)
        if len(word_ends) != len(words):
            return pa.array(list(map(self._ids_of, words.to_pylist())), self._ids.type)
        offsets = np.append(0, word_ends - np.arange(len(word_ends)))
        return pa.ListArray.from_arrays(offsets, np.delete(ids, word_ends))

    def _ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)
