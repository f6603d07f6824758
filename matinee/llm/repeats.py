"""Exact substring deduplication across a corpus, using one suffix array per shard.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer, the smallest
hash of its byte n-grams, so equal windows have equal anchors. Consecutive windows with the same
anchor form a *segment*. Sharding segments by anchor therefore co-locates all copies of a window,
which appear in the shard's suffix array as adjacent entries with a long common prefix.

Three optimizations keep shards small without missing a repeat. Segments with a unique anchor are
filtered out. Identical segments are deduplicated and carry a count. Hot anchors, whose segments
would exceed the shard size, are recomputed from longer n-grams, falling back to the hash of the
whole window.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.llm.corpus import prepare_documents, text_bytes, slice_text_batches
from matinee.llm.groups import MAX_HOT_GROUPS, join_skewed_groups
from matinee.llm.induced_sort import sort_suffixes
from matinee.llm.rows import map_texts
from matinee.llm.spill import ArrayWriter, zeros
from matinee.sources.scratch import write_and_observe, stored, work_folder

# Bytes of text to hash per batch, small enough to fit in the CPU cache.
_HASH_BATCH_BYTES = 1 << 15

_DIGEST_DTYPE = np.dtype("V32")


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 200,
    *,
    shard_bytes: int = 2 << 20,
    memory_bytes: int = 16 << 20,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Occurrences may be in the same document and may overlap, but never cross document boundaries.
    All occurrences are removed, so identical documents of at least ``length`` bytes end up empty.

    Returns one row per document: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    ``(start, end)`` UTF-8 byte offsets, and the ``kept`` bytes, which may end mid-character.
    Nothing is removed from null, empty or shorter texts. A new shard starts at the first new anchor
    after ``shard_bytes``, and each queue or array used to sort it spills above ``memory_bytes``.
    """
    if length < 1:
        raise ValueError("A repeat has at least one byte.")
    texts = prepare_documents(docs).select("doc_id", text_bytes())
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    with work_folder(docs.sparkSession) as scratch_dir:
        segments, distinct_segments = _candidates(
            texts, length, shard_bytes, scratch_dir
        )
        shards = (
            distinct_segments.repartition("anchor")
            .sortWithinPartitions("anchor")
            .select("*", digest)
        )
        repeats = stored(
            _find_repeated_runs(shards, length, shard_bytes, memory_bytes), scratch_dir
        )
        occurrences = segments.select(digest, "doc_id", "start")
        span = F.expr("struct(start + run_start AS start, start + run_end AS end)")
        removed_spans = stored(
            join_skewed_groups(
                occurrences,
                repeats,
                ["digest"],
                size="copies",
                spread_by=["doc_id", "start"],
            )
            .select("doc_id", "start", F.inline(F.arrays_zip("run_start", "run_end")))
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(span)).alias("spans"))
            .selectExpr("doc_id", "spans.start AS starts", "spans.end AS ends")
        )
    spans_type = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
    schema = f"doc_id BIGINT, n_bytes BIGINT, spans {spans_type}, kept BINARY"
    return map_texts(texts.join(removed_spans, "doc_id", "left"), _remove_spans, schema)


def _candidates(
    texts: DataFrame, length: int, shard_bytes: int, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return candidate segments and their deduplicated ``(anchor, text, copies)`` rows."""
    ngram_size, *larger_sizes = sorted(
        {max(1, length // 6), length - length // 12, length}
    )
    full_texts = texts.withColumn("start", F.lit(0).cast("long"))
    segments = _with_segment_text(
        _filter_candidate_segments(
            _split_into_segments(full_texts, length, ngram_size, with_text=False),
            scratch_dir,
        ),
        texts,
    )
    levels = []
    while True:
        segments = stored(segments, scratch_dir)
        distinct_segments = segments.groupBy("anchor", "text").agg(
            F.count("*").alias("copies")
        )
        distinct_segments = stored(distinct_segments, scratch_dir)
        hot_anchors, metrics = write_and_observe(
            distinct_segments.groupBy("anchor")
            .agg(F.sum(F.length("text")).alias("bytes"))
            .where(F.col("bytes") > shard_bytes)
            .orderBy(F.desc("bytes"), "anchor")
            .limit(MAX_HOT_GROUPS),
            scratch_dir,
            n=F.count("*"),
        )
        if not metrics["n"] or not larger_sizes:
            levels.append((segments, distinct_segments))
            return tuple(
                reduce(DataFrame.unionByName, dfs) for dfs in zip(*levels, strict=True)
            )
        hot_anchors = F.broadcast(hot_anchors)
        levels.append(
            [
                df.join(hot_anchors, "anchor", "anti")
                for df in (segments, distinct_segments)
            ]
        )
        refined_segments = _split_into_segments(
            segments.join(hot_anchors, "anchor", "semi"), length, larger_sizes.pop(0)
        )
        segments = _filter_candidate_segments(refined_segments, scratch_dir).select(
            "anchor", "doc_id", "start", "text"
        )


def _split_into_segments(
    rows: DataFrame, length: int, ngram_size: int, with_text: bool = True
) -> DataFrame:
    """Split ``rows(doc_id, start, text)`` into segments anchored on ``ngram_size``-byte n-grams.

    ``times`` is 2 if the anchor may occur twice within the segment, and 1 otherwise.
    """
    ddl = "anchor BIGINT, doc_id BIGINT, start BIGINT, size INT, times INT" + (
        ", text BINARY" if with_text else ""
    )
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def generate_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            results = []
            for doc_ids, starts, chunks in _iter_hash_batches(batch, length):
                buffer = b"".join(chunks)
                offsets = np.cumsum([0, *map(len, chunks)])
                anchors, segment_starts, sizes, anchor_counts = _compute_segment_bounds(
                    buffer, offsets, length, ngram_size
                )
                chunk_indices = np.searchsorted(offsets, segment_starts, "right") - 1
                doc_offsets = (
                    np.take(starts, chunk_indices)
                    + segment_starts
                    - offsets[chunk_indices]
                )
                columns = [
                    anchors,
                    np.take(doc_ids, chunk_indices),
                    doc_offsets,
                    sizes,
                    anchor_counts,
                ]
                if with_text:
                    columns.append(_extract_substrings(buffer, segment_starts, sizes))
                results.append(pa.record_batch(columns, schema=schema))
            if results:
                yield pa.concat_batches(results)

    return rows.select("doc_id", "start", "text").mapInArrow(generate_segments, ddl)


def _iter_hash_batches(
    batch: pa.RecordBatch, length: int
) -> Iterator[tuple[tuple, tuple, tuple]]:
    """Yield ``(doc_ids, starts, chunks)`` batches to hash. Each window is in exactly one chunk."""
    chunks, buffered_bytes = [], 0
    for doc_id, start, text in zip(
        *(column.to_pylist() for column in batch.columns), strict=True
    ):
        for offset in range(0, len(text) - length + 1, _HASH_BATCH_BYTES):
            chunk = text[offset : offset + _HASH_BATCH_BYTES + length - 1]
            chunks.append((doc_id, start + offset, chunk))
            buffered_bytes += len(chunk)
            if buffered_bytes >= _HASH_BATCH_BYTES:
                yield tuple(zip(*chunks, strict=True))
                chunks, buffered_bytes = [], 0
    if chunks:
        yield tuple(zip(*chunks, strict=True))


def _compute_segment_bounds(
    buffer: bytes, offsets: np.ndarray, length: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's anchor, start, size and ``times``. ``offsets`` delimits the chunks."""
    ngrams_per_window = length - ngram_size + 1
    hashes = _sliding_reduce(
        _combine_hashes, np.frombuffer(buffer, np.uint8).astype(np.uint64), ngram_size
    )
    anchors = _sliding_reduce(np.minimum, hashes, ngrams_per_window)

    start_limits = offsets[1:] - length + 1
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[:-1] != anchors[1:]
    is_boundary[offsets[:-1]] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    # Split long runs of the same anchor, which only occur in periodic text.
    for i in np.flatnonzero(np.diff(boundaries) > length):
        is_boundary[boundaries[i] : boundaries[i + 1] : length] = True
    boundaries = np.flatnonzero(is_boundary)
    within_chunk = (
        boundaries[:-1]
        < start_limits[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    starts = boundaries[:-1][within_chunk]
    window_counts = np.diff(boundaries)[within_chunk]

    minimizers = hashes[
        hashes
        == _sliding_reduce(
            np.maximum, np.pad(anchors, ngrams_per_window - 1), ngrams_per_window
        )
    ]
    may_repeat = np.isin(
        anchors[starts], minimizers[1:][minimizers[:-1] == minimizers[1:]]
    )
    return (
        anchors[starts].view(np.int64),
        starts,
        window_counts + length - 1,
        1 + may_repeat,
    )


def _sliding_reduce(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, in O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 29
    mixed += right
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def _extract_substrings(
    buffer: bytes, starts: np.ndarray, sizes: np.ndarray
) -> list[bytes]:
    return [
        buffer[start:end]
        for start, end in zip(starts.tolist(), (starts + sizes).tolist(), strict=True)
    ]


def _filter_candidate_segments(segments: DataFrame, scratch_dir: str) -> DataFrame:
    """Keep only segments whose anchor occurs more than once."""
    segments = stored(segments, scratch_dir)
    anchor_counts = segments.groupBy("anchor").agg(F.sum("times").alias("n"))
    anchor_counts = stored(anchor_counts.where("n > 1"), scratch_dir)
    return join_skewed_groups(
        segments.drop("times"),
        anchor_counts,
        ["anchor"],
        size="n",
        spread_by=["doc_id", "start"],
    )


def _with_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each segment's text by offset and return ``(anchor, doc_id, start, text)``."""

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            doc_texts = batch["text"].to_pylist()
            row_indices = np.repeat(
                np.arange(len(batch)), batch["wanted"].value_lengths()
            )
            anchors, starts, sizes = batch["wanted"].flatten().flatten()
            buffer_offsets = (
                np.cumsum([0, *map(len, doc_texts)])[row_indices] + starts.to_numpy()
            )
            segment_texts = _extract_substrings(
                b"".join(doc_texts), buffer_offsets, sizes.to_numpy()
            )
            columns = [
                anchors,
                batch["doc_id"].take(row_indices),
                starts,
                pa.array(segment_texts, pa.binary()),
            ]
            yield pa.record_batch(columns, ["anchor", "doc_id", "start", "text"])

    doc_segments = F.collect_list(F.struct("anchor", "start", "size")).alias("wanted")
    return texts.join(
        segments.groupBy("doc_id").agg(doc_segments), "doc_id"
    ).mapInArrow(
        read_segments, "anchor BIGINT, doc_id BIGINT, start BIGINT, text BINARY"
    )


def _find_repeated_runs(
    sorted_segments: DataFrame, length: int, shard_bytes: int, memory_bytes: int
) -> DataFrame:
    """Return the runs of repeated bytes in each distinct segment, omitting segments with none."""
    ddl = "digest BINARY, copies BIGINT, run_start ARRAY<BIGINT>, run_end ARRAY<BIGINT>"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in groupby(
            _assign_shard_ids(batches, shard_bytes), lambda pair: pair[0]
        ):
            for columns in _find_repeats_in_shard(
                (batch for _, batch in shard), length, memory_bytes
            ):
                yield pa.record_batch(columns, schema=schema)

    return sorted_segments.mapInArrow(sort_shards, ddl)


def _assign_shard_ids(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    shard_id, current_bytes, last_anchor = 0, 0, None
    for batch in slice_text_batches(batches):
        anchors = batch["anchor"].to_numpy()
        if current_bytes >= shard_bytes and anchors[-1] != last_anchor:
            if n_same_anchor := np.count_nonzero(anchors == last_anchor):
                yield shard_id, batch.slice(0, n_same_anchor)
            shard_id = shard_id + 1
            current_bytes = 0
            batch = batch.slice(n_same_anchor)
        yield shard_id, batch
        current_bytes = current_bytes + batch["text"].nbytes
        last_anchor = anchors[-1]


def _find_repeats_in_shard(
    batches: Iterable[pa.RecordBatch], length: int, memory_bytes: int
) -> Iterator[list]:
    """Concatenate a shard's segments, sort the suffixes, and yield each segment's repeated runs."""
    writers = [
        ArrayWriter(dtype, memory_bytes)
        for dtype in (np.uint8, np.uint8, np.int64, _DIGEST_DTYPE, np.int64)
    ]
    text, weights, offsets, digests, copies = writers
    offsets.append([total_bytes := 0])
    for batch in batches:
        segments = batch["text"].to_pylist()
        n_copies = batch["copies"].to_numpy()
        sizes = np.fromiter(map(len, segments), np.int64) + 1
        # 0xFF never occurs in UTF-8, so it breaks up single-symbol runs that would slow the sort.
        text.append(np.frombuffer(b"\xff".join([*segments, b""]), np.uint8))
        # Positions whose window extends past the end of the segment get zero weight.
        values = np.stack([np.minimum(n_copies, 2), np.zeros_like(sizes)], axis=1)
        lengths = np.stack([sizes - length, np.full_like(sizes, length)], axis=1)
        weights.append(np.repeat(values.astype(np.uint8).ravel(), lengths.ravel()))
        offsets.append(total_bytes + np.cumsum(sizes))
        digests.append(
            np.frombuffer(b"".join(batch["digest"].to_pylist()), _DIGEST_DTYPE)
        )
        copies.append(n_copies)
        total_bytes += sizes.sum()
    text, weights, offsets, digests, copies = (writer.finish() for writer in writers)

    is_repeated = _mark_repeated_windows(text, weights, length, memory_bytes)
    batch_size = max(1, memory_bytes // (16 * length))
    for batch_start in range(0, len(digests), batch_size):
        bounds = offsets[batch_start : batch_start + batch_size + 1]
        run_edges = bounds[0] + np.flatnonzero(
            np.diff(is_repeated[bounds[0] : bounds[-1]], prepend=False)
        )
        segment_indices = np.searchsorted(bounds, run_edges[::2], "right") - 1
        rows, list_starts = np.unique(batch_start + segment_indices, return_index=True)
        list_offsets = np.append(list_starts, len(segment_indices))
        yield [
            digests[rows].tolist(),
            copies[rows],
            pa.ListArray.from_arrays(
                list_offsets, run_edges[::2] - bounds[segment_indices]
            ),
            pa.ListArray.from_arrays(
                list_offsets, run_edges[1::2] - bounds[segment_indices] + length - 1
            ),
        ]


def _mark_repeated_windows(
    text: np.ndarray, weights: np.ndarray, length: int, memory_bytes: int
) -> np.ndarray:
    """Return a mask of window starts whose group of equal windows has total weight at least 2."""
    is_repeated = zeros(len(text), bool, memory_bytes)
    n_groups = 0
    prev_window = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    for positions, lcp in sort_suffixes(text, length, memory_bytes):
        group_ids = n_groups + np.cumsum(lcp < length)
        n_groups = group_ids[-1]
        valid_indices = np.flatnonzero(weights[positions])
        positions = np.concatenate([prev_window[0], positions[valid_indices]])
        group_ids = np.concatenate([prev_window[1], group_ids[valid_indices]])
        same_group = np.pad(group_ids[:-1] == group_ids[1:], 1)[: len(group_ids) + 1]
        is_repeated[
            positions[same_group[:-1] | same_group[1:] | (weights[positions] > 1)]
        ] = True
        prev_window = positions[-1:], group_ids[-1:]
    return is_repeated


def _remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, starts, ends in rows:
        spans, kept_parts, prev_end = [], [], 0
        for start, end in zip(starts or (), ends or (), strict=True):
            if spans and start <= prev_end:
                start = spans.pop()[0]
            else:
                kept_parts.append(text[prev_end:start])
            prev_end = max(prev_end, end)
            spans.append((start, prev_end))
        yield doc_id, len(text), spans, b"".join([*kept_parts, text[prev_end:]])
