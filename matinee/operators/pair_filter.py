"""A Bloom filter over id pairs, used to drop non-matching pairs before a join.

Pairs are nested: each row has one id and an array of structs that each hold a second id.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.session import BROADCAST_BYTES

# The false positive rate is about 0.5% at 4 pairs per 64-bit word, and over 50% beyond 32.
_PAIRS_PER_WORD = 4
_MAX_PAIRS_PER_WORD = 32
# Rows processed at a time, sized so that their exploded pairs fit in the CPU cache.
_ROWS_PER_STEP = 256
_WORDS_PER_BATCH = 1 << 18


class PairColumns(NamedTuple):
    """Location of a pair's ids: the ``key`` column, and ``field`` in the ``entries`` array."""

    key: str
    entries: str
    field: str


@dataclass(frozen=True)
class PairBloomFilter:
    """A broadcast Bloom filter of id pairs, with no false negatives and few false positives."""

    words: Broadcast

    @staticmethod
    def can_hold(df: DataFrame, n_pairs: int) -> bool:
        """Return whether a filter small enough to broadcast is still selective for ``n_pairs``."""
        return n_pairs < _MAX_PAIRS_PER_WORD * _max_filter_words(df)

    @classmethod
    def of(cls, df: DataFrame, pair_cols: PairColumns, n_pairs: int) -> Self:
        """Build the filter from a DataFrame containing at most ``n_pairs`` pairs."""
        n_words = min(n_pairs // _PAIRS_PER_WORD + 1, _max_filter_words(df))

        def build_partial_filter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            words = np.zeros(n_words, np.int64)
            for batch in batches:
                np.bitwise_or.at(words, *_compute_bit_masks(batch, pair_cols, n_words))
            for start in range(0, n_words, _WORDS_PER_BATCH):
                word_indices = start + np.flatnonzero(
                    words[start : start + _WORDS_PER_BATCH]
                )
                yield pa.record_batch(
                    {"word": word_indices.astype(np.int32), "bits": words[word_indices]}
                )

        merged_table = (
            df.select(pair_cols.key, pair_cols.entries)
            .mapInArrow(build_partial_filter, "word INT, bits BIGINT")
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        for batch in merged_table.to_batches():
            words[batch["word"].to_numpy()] = batch["bits"].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(words))

    def thinned(self, df: DataFrame, pair_cols: PairColumns) -> DataFrame:
        """Keep the array entries that pass the filter and drop rows with none left."""

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (self._thin(batch, pair_cols) for batch in batches)

        return df.mapInArrow(filter_batches, df.schema)

    def thinned_each(self, df: DataFrame, pair_cols: PairColumns) -> DataFrame:
        """Like :meth:`thinned`, but explode an array-valued key column into one row per id.

        Exploding inside the UDF transfers the entries once per row instead of once per id.
        """
        key_col = pair_cols.key

        def explode_and_filter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_STEP):
                    chunk = batch[start : start + _ROWS_PER_STEP]
                    parent_indices = np.arange(len(chunk)).repeat(
                        _list_lengths(chunk[key_col])
                    )
                    repeated_rows = chunk.drop_columns(key_col).take(parent_indices)
                    yield self._thin(
                        repeated_rows.append_column(key_col, chunk[key_col].flatten()),
                        pair_cols,
                    )

        exploded_df = df.selectExpr(
            f"* EXCEPT ({key_col})", f"explode_outer({key_col}) AS {key_col}"
        )
        return df.mapInArrow(explode_and_filter, exploded_df.schema)

    def _thin(self, batch: pa.RecordBatch, pair_cols: PairColumns) -> pa.RecordBatch:
        words = self.words.value
        lists = batch[pair_cols.entries]
        word_indices, masks = _compute_bit_masks(batch, pair_cols, len(words))
        match_indices = np.flatnonzero(words[word_indices] & masks == masks)
        offsets = np.searchsorted(
            match_indices, np.append(0, np.cumsum(_list_lengths(lists)))
        )
        filtered_lists = pa.ListArray.from_arrays(
            offsets, lists.flatten().take(match_indices), lists.type
        )
        col_index = batch.schema.get_field_index(pair_cols.entries)
        return batch.set_column(
            col_index, batch.field(col_index), filtered_lists
        ).filter(np.diff(offsets) > 0)


def _max_filter_words(df: DataFrame) -> int:
    return BROADCAST_BYTES.of(df.sparkSession) // 8


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _compute_bit_masks(
    batch: pa.RecordBatch, pair_cols: PairColumns, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's word index in the filter and a mask of its four hashed bit positions."""
    lists = batch[pair_cols.entries]
    key_ids, entry_ids = (
        ids.fill_null(0).to_numpy().astype(np.uint64)
        for ids in (batch[pair_cols.key], lists.flatten().field(pair_cols.field))
    )
    hashes = _splitmix64_finalize(
        _splitmix64_finalize(key_ids).repeat(_list_lengths(lists)) + entry_ids
    )
    masks = np.zeros_like(hashes)
    for shift in range(0, 24, 6):
        masks |= 1 << (hashes >> shift & 63)
    return ((hashes >> 32) * n_words >> 32).view(np.int64), masks.view(np.int64)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
