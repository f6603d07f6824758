"""Tiled similarity search: score a block of queries against a block of items and keep matches."""

from collections.abc import Iterable, Iterator
from copy import copy
from dataclasses import dataclass
from itertools import chain, groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.functions.numbers import SCORE_DECIMALS
from matinee.operators.vectors import (
    scale_by_power_of_two,
    to_matrix,
    normalize_rows,
    flatten_lists,
)

# Sized so that the approximate scores for one query batch and one item strip fit in the CPU cache.
_QUERIES_PER_STEP = 1024
_ITEMS_PER_STRIP = 192
_SCORES_PER_STEP = 1 << 21
_MAX_BUFFERED_PAIRS = 1 << 21
_TIE_TOLERANCE = 10.0**-SCORE_DECIMALS
# Above this fraction of a batch's pairs, a second matrix product is cheaper than per-pair scoring.
_DENSITY_THRESHOLD = 0.03


@dataclass(frozen=True)
class MatchCriteria:
    """Criteria that select items scoring strictly ``above`` a threshold, up to the top ``limit``.

    A ``limit`` of None keeps all matches. ``skip_self`` excludes the item with the query's id.
    """

    above: float
    limit: int | None
    cosine: bool = False
    skip_self: bool = False


class Pairs(NamedTuple):
    """Scored pairs, indexed by their query (row) and item (column) positions in the tile."""

    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray

    def take(self, indexer: np.ndarray) -> "Pairs":
        return Pairs(*(values[indexer] for values in self))


class _Queries:
    """Query vectors in float64 (``exact``) and float32 (``rough``, each scaled to a safe range)."""

    def __init__(self, rows: pa.Table, match: MatchCriteria, size: int):
        self.rows = rows.drop_columns("features").combine_chunks()
        self.ids = self.rows["id"].to_numpy()
        self.exact = _to_feature_matrix(rows, match, size)
        scaled, exponents = _scale_to_safe_range(self.exact, match, axis=1)
        self.rough = scaled.astype(np.float32)
        self.exponents = exponents.ravel()
        self.lengths = np.sqrt(np.vecdot(scaled, scaled))
        self.most_excluded = 0
        if "excluded" in rows.column_names:
            self.most_excluded = flatten_lists(self.rows["excluded"])[1].max(initial=0)


class _Items:
    """Item vectors sorted by id, in float64 and in float32 with a shared scale factor.

    ``offered`` holds all candidates; ``can_win`` masks out duplicates that cannot reach the top k.
    """

    def __init__(self, candidates: _Queries, match: MatchCriteria, max_excluded: int):
        self.offered = candidates
        self.can_win = np.ones(len(candidates.ids), bool)
        self.rows = candidates.rows
        self.ids = candidates.ids
        self.exact = candidates.exact
        if match.limit is not None:
            self.can_win = (
                _count_prior_duplicates(self.exact)
                < match.limit + match.skip_self + max_excluded
            )
        if not self.can_win.all():
            self.rows = self.rows.filter(self.can_win)
            self.ids, self.exact = self.ids[self.can_win], self.exact[self.can_win]
        scaled, exponent = _scale_to_safe_range(self.exact, match, axis=None)
        self.rough = scaled.astype(np.float32)
        self.exponent = exponent.item()
        self.longest = np.sqrt(np.vecdot(scaled, scaled).max(initial=0))


class Tile:
    """A block of ``(id, features, is_query)`` rows; a query may list ``excluded`` item ids.

    All pairs are prefiltered in float32, with a margin for rounding error. Only those that pass
    are rescored in float64, so the result is exact. The prefilter keeps only each query's maximum
    score per strip of items, then revisits the few strips whose maximum reaches the threshold.
    """

    def __init__(self, rows: pa.Table, match: MatchCriteria, size: int):
        queries = _Queries(rows.filter(rows["is_query"]), match, size)
        items = _Queries(
            rows.filter(pc.invert(rows["is_query"])).sort_by("id"), match, size
        )
        self._hold(queries, _Items(items, match, queries.most_excluded), match, size)

    @classmethod
    def stack(
        cls,
        batches: Iterable[pa.RecordBatch],
        match: MatchCriteria,
        size: int,
        block_size: int,
    ) -> Iterator[tuple[int, Self]]:
        """Yield ``(query block index, tile)``, with at most ``block_size`` rows on each side.

        The input must contain the queries first, which are buffered, then the items sorted by id,
        which are streamed. The tile object is reused, so it is valid only until the next iteration.
        """
        query_blocks, tile = [], cls.__new__(cls)
        for is_query, group in groupby(
            _split_queries_from_items(batches), lambda b: b["is_query"][0].as_py()
        ):
            if is_query:
                query_blocks += [
                    _Queries(rows, match, size) for rows in _rebatch(group, block_size)
                ]
            elif query_blocks:
                max_excluded = max(block.most_excluded for block in query_blocks)
                for rows in _rebatch(group, block_size):
                    items = _Items(_Queries(rows, match, size), match, max_excluded)
                    for block_idx, queries in enumerate(query_blocks):
                        tile._hold(queries, items, match, size)
                        yield block_idx, tile
                    vars(tile).clear()
                    del items, rows

    def _hold(
        self, queries: _Queries, items: _Items, match: MatchCriteria, size: int
    ) -> None:
        self.match, self.size = match, size
        self.queries, self.items = queries.rows, items.rows
        self._queries, self._items = queries, items
        # The k-th highest strip maximum is a tight threshold only when strips far outnumber k.
        self._width = _ITEMS_PER_STRIP
        if match.limit:
            self._width = max(
                1, min(_ITEMS_PER_STRIP, len(self.items) // (4 * match.limit))
            )

    @property
    def vectors(self) -> tuple[np.ndarray, np.ndarray]:
        """The query and item vectors, normalized to unit length for cosine similarity."""
        return self._queries.exact, self._items.exact

    @property
    def counts_twice(self) -> bool:
        """Whether the search is bidirectional, so items are also matched against the queries."""
        return "twice" in self.queries.column_names and self.queries["twice"][0].as_py()

    def mirrored(self) -> Self:
        """Return the transposed tile, with queries and items swapped."""
        transposed = copy(self)
        items = _Items(self._queries, self.match, 0)
        transposed._hold(self._items.offered, items, self.match, self.size)
        transposed._width = max(
            1, min(_QUERIES_PER_STEP, len(items.ids) // (4 * self.match.limit))
        )
        return transposed

    def search(self) -> Iterator[pa.RecordBatch]:
        """Search all items for every query and yield ``(id, recs)`` batches."""
        return map(self.lists, self.matches())

    def search_both_ways(self) -> Iterator[pa.RecordBatch]:
        """Like :meth:`search` without a limit, but also yield each item's matching queries."""
        transposed = copy(self)
        transposed.queries, transposed._queries = self.items, self._items
        transposed.items, transposed._items = self.queries, self._queries
        buffer = []
        for pairs in chain(self.matches(), [None]):
            if pairs is not None:
                yield self.lists(pairs)
                buffer.append((pairs.columns, pairs.rows, pairs.scores))
            if buffer and (
                pairs is None
                or sum(len(chunk[0]) for chunk in buffer) > _MAX_BUFFERED_PAIRS
            ):
                yield transposed.lists(Pairs(*map(np.concatenate, zip(*buffer))))
                buffer = []

    def matches(
        self, among: np.ndarray | None = None, to_beat: np.ndarray | None = None
    ) -> Iterator[Pairs]:
        """Yield a superset of the matches, one batch of queries at a time.

        ``among`` selects queries by index. ``to_beat`` gives a per-query score threshold below
        which items can be pruned.
        """
        among = np.arange(len(self.queries)) if among is None else among
        for start in range(0, len(among), _QUERIES_PER_STEP):
            batch_rows = among[start : start + _QUERIES_PER_STEP]
            excluded_idx, excluded_columns = self._barred(batch_rows)
            strip_maxima = self._peaks(batch_rows, excluded_idx, excluded_columns)
            excluded_keys = (
                batch_rows[excluded_idx] * len(self.items) + excluded_columns
            )
            for pairs in self._under_peaks(strip_maxima, batch_rows, to_beat):
                yield pairs.take(
                    ~_is_in(pairs.rows * len(self.items) + pairs.columns, excluded_keys)
                )

    def mutual_matches(
        self, transposed: Self, to_beat: np.ndarray, reverse_thresholds: np.ndarray
    ) -> tuple[Iterator[Pairs], Iterator[Pairs]]:
        """Return cosine :meth:`matches` for this tile and ``transposed`` from one prefilter pass.

        The iterators must be consumed in order. Each query batch in this tile is an item strip in
        the transposed tile. Query and item ids must be disjoint.
        """
        query_mask = transposed._items.can_win
        item_mask = self._items.can_win
        rows = np.flatnonzero(query_mask)
        width = transposed._width
        query_batches = np.split(rows, range(width, len(rows), width))
        item_maxima = np.empty((len(query_batches), len(self.items)), np.float32)

        def iter_forward_matches() -> Iterator[Pairs]:
            for batch_rows, item_maxima_out in zip(query_batches, item_maxima):
                strip_maxima = self._peaks(
                    batch_rows, *self._barred(batch_rows), item_maxima_out
                )
                yield from self._under_peaks(strip_maxima, batch_rows, to_beat)
            yield from self.matches(np.flatnonzero(~query_mask), to_beat)

        def iter_reverse_matches() -> Iterator[Pairs]:
            yield from transposed._under_peaks(
                item_maxima, np.flatnonzero(item_mask), reverse_thresholds
            )
            yield from transposed.matches(
                np.flatnonzero(~item_mask), reverse_thresholds
            )

        return iter_forward_matches(), iter_reverse_matches()

    def _under_peaks(
        self, strip_maxima: np.ndarray, rows: np.ndarray, to_beat: np.ndarray | None
    ) -> Iterator[Pairs]:
        """Yield candidate pairs from the strips whose maximum reaches the query's threshold."""
        thresholds = self._floors(
            strip_maxima, rows, -np.inf if to_beat is None else to_beat[rows]
        )
        strip_mask = strip_maxima >= thresholds
        batch_ids = np.cumsum(strip_mask.sum(axis=0)) * self._width // _SCORES_PER_STEP
        for batch_id in np.unique(batch_ids):
            batch = slice(*np.searchsorted(batch_ids, [batch_id, batch_id + 1]))
            if chunks := list(
                self._passing(rows[batch], thresholds[batch], strip_mask[:, batch])
            ):
                pairs = Pairs(*map(np.concatenate, zip(*chunks)))
                yield pairs.take(pairs.scores > self.match.above)

    def best(self, pairs: Pairs) -> Pairs:
        """Sort pairs by query, descending score and item id, and apply the per-query limit."""
        id_order = np.argsort(
            pairs.rows * len(self.items) + pairs.columns, kind="stable"
        )
        return _sort_and_limit_pairs(pairs.take(id_order), self.match.limit)

    def lists(self, pairs: Pairs) -> pa.RecordBatch:
        """Build an ``(id, recs)`` batch from each query's top pairs."""
        return _to_recs_batch(
            self._queries.ids, self._named(self.best(pairs)), self.match
        )

    def _named(self, pairs: Pairs) -> Pairs:
        """Replace the tile-local indices in ``columns`` with global item ids."""
        return pairs._replace(columns=self._items.ids[pairs.columns])

    def _barred(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the excluded pairs as (indices into ``rows``, item columns), sorted by column."""
        item_ids = self._items.ids
        query_idx = np.arange(len(rows) * self.match.skip_self)
        excluded_ids = self._queries.ids[rows[query_idx]]
        if self._queries.most_excluded:
            listed_ids, counts_per_query = flatten_lists(
                self.queries["excluded"].take(rows)
            )
            query_idx = np.append(
                query_idx, np.arange(len(rows)).repeat(counts_per_query)
            )
            excluded_ids = np.append(excluded_ids, listed_ids)
        in_range = np.flatnonzero(
            (excluded_ids >= item_ids[0]) & (excluded_ids <= item_ids[-1])
        )
        in_range = in_range[np.argsort(excluded_ids[in_range])]
        columns = np.searchsorted(item_ids, excluded_ids[in_range])
        is_present = item_ids[columns] == excluded_ids[in_range]
        return query_idx[in_range][is_present], columns[is_present]

    def _peaks(
        self,
        rows: np.ndarray,
        excluded_idx: np.ndarray,
        excluded_columns: np.ndarray,
        item_maxima_out: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the maximum approximate score per strip and query, ignoring excluded pairs.

        If given, ``item_maxima_out`` is filled with each item's maximum over these queries.
        """
        queries = np.ascontiguousarray(self._queries.rough[rows].T)
        width = self._width
        starts = range(0, len(self.items), width)
        exclusion_offsets = np.searchsorted(
            excluded_columns, [*starts, len(self.items)]
        ).tolist()
        strip_maxima = np.empty((len(starts), len(rows)), np.float32)
        buffer = np.empty((width, len(rows)), np.float32)
        for strip, start in enumerate(starts):
            items = self._items.rough[start : start + width]
            approx_scores = np.matmul(items, queries, out=buffer[: len(items)])
            if exclusion_offsets[strip] < exclusion_offsets[strip + 1]:
                in_strip = slice(exclusion_offsets[strip], exclusion_offsets[strip + 1])
                approx_scores[
                    excluded_columns[in_strip] - start, excluded_idx[in_strip]
                ] = -np.inf
            np.maximum.reduce(approx_scores, axis=0, out=strip_maxima[strip])
            if item_maxima_out is not None:
                np.maximum.reduce(
                    approx_scores, axis=1, out=item_maxima_out[start : start + width]
                )
        return strip_maxima

    def _floors(
        self, strip_maxima: np.ndarray, rows: np.ndarray, to_beat: np.ndarray | float
    ) -> np.ndarray:
        """Return a lower bound on the approximate scores of each query's matches."""
        exponents = -(self._queries.exponents[rows] + self._items.exponent)
        limit = self.match.limit
        relative_error = (self.size + 2) * float(np.finfo(np.float32).eps)
        error_bounds = (
            relative_error * self._items.longest * self._queries.lengths[rows]
        )
        with np.errstate(over="ignore"):
            thresholds = (
                np.ldexp(
                    np.maximum(self.match.above, to_beat) - _TIE_TOLERANCE, exponents
                )
                - error_bounds
            )
            if limit is not None and len(strip_maxima) > limit:
                kth_maxima = np.partition(strip_maxima, -limit, axis=0)[-limit]
                thresholds = np.maximum(
                    thresholds,
                    kth_maxima - 2 * error_bounds - np.ldexp(_TIE_TOLERANCE, exponents),
                )
        return thresholds.clip(-self.size, self.size).astype(np.float32)

    def _passing(
        self, rows: np.ndarray, thresholds: np.ndarray, strip_mask: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield pairs in the selected strips that reach their threshold, with exact scores."""
        for strip in np.flatnonzero(strip_mask.any(axis=1)).tolist():
            item_slice = slice(strip * self._width, (strip + 1) * self._width)
            active_idx = strip_mask[strip].nonzero()[0]
            active_rows = rows[active_idx]
            items = self._items.exact[item_slice]
            approx_scores = (
                self._queries.rough[active_rows] @ self._items.rough[item_slice].T
            )
            query_idx, columns = np.divmod(
                np.flatnonzero(approx_scores >= thresholds[active_idx, None]),
                len(items),
            )
            if len(query_idx) > _DENSITY_THRESHOLD * approx_scores.size:
                scores = (self._queries.exact[active_rows] @ items.T)[
                    query_idx, columns
                ]
            else:
                scores = np.vecdot(
                    self._queries.exact[active_rows[query_idx]], items[columns]
                )
            yield Pairs(active_rows[query_idx], columns + item_slice.start, scores)


class _TopKAccumulator:
    """Running top-k pairs for a query block. Tiles must be added in ascending item id order."""

    def __init__(self, tile: Tile):
        self.ids = tile._queries.ids
        self.match = tile.match
        self.pairs = Pairs(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))

    def to_beat(self) -> np.ndarray:
        thresholds = np.full(len(self.ids), -np.inf)
        kth_pairs = self.pairs.take(
            positions_within_group(self.pairs.rows) == self.match.limit - 1
        )
        thresholds[kth_pairs.rows] = kth_pairs.scores
        return thresholds

    def add(self, tile: Tile, matches: Iterable[Pairs]) -> None:
        # Later tiles have higher item ids, so appending preserves the tie-break order.
        chunks = [self.pairs, *(tile._named(tile.best(pairs)) for pairs in matches)]
        self.pairs = Pairs(*map(np.concatenate, zip(*chunks)))
        chunks.clear()
        self.pairs = _sort_and_limit_pairs(self.pairs, self.match.limit)


def compute_top_k_lists(
    tiles: Iterable[tuple[int, Tile]], match: MatchCriteria
) -> Iterator[pa.RecordBatch]:
    """Merge the tiles from :meth:`Tile.stack` into one top-k ``(id, recs)`` row per query.

    Bidirectional tiles also produce one row per item.
    """
    query_accs: dict[int, _TopKAccumulator] = {}
    item_accs: list[_TopKAccumulator] = []
    for block_idx, tile in tiles:
        query_acc = query_accs.setdefault(block_idx, _TopKAccumulator(tile))
        if not tile.counts_twice:
            query_acc.add(tile, tile.matches(to_beat=query_acc.to_beat()))
            continue
        transposed = tile.mirrored()
        if block_idx == 0:
            yield from (_to_recs_batch(acc.ids, acc.pairs, match) for acc in item_accs)
            item_accs = [_TopKAccumulator(transposed)]
        matches, reverse_matches = tile.mutual_matches(
            transposed, query_acc.to_beat(), item_accs[0].to_beat()
        )
        query_acc.add(tile, matches)
        item_accs[0].add(transposed, reverse_matches)
        del transposed
    for acc in (*item_accs, *query_accs.values()):
        yield _to_recs_batch(acc.ids, acc.pairs, match)


def attach_exclusions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop rows without features, moving ``excluded`` to their query if it is the next row."""
    carryover = []
    for batch in filter(len, batches):
        (rows,) = (
            pa.Table.from_batches([*carryover, batch]).combine_chunks().to_batches()
        )
        ids = rows["id"].to_numpy()
        is_exclusion_row = rows["features"].value_lengths().to_numpy() == 0
        inherits_exclusions = np.append(
            False, is_exclusion_row[:-1] & (ids[:-1] == ids[1:])
        )
        inherits_exclusions &= rows["is_query"].to_numpy(zero_copy_only=False)
        vector_idx = np.flatnonzero(~is_exclusion_row)
        excluded = rows["excluded"].take(vector_idx - inherits_exclusions[vector_idx])
        yield rows.drop_columns("excluded").take(vector_idx).append_column(
            "excluded", excluded
        )
        carryover = [rows[-1:]] if is_exclusion_row[-1] else []


def _split_queries_from_items(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each batch at the boundary between its query rows and item rows."""
    for batch in batches:
        n_queries = batch["is_query"].true_count
        yield from filter(len, (batch[:n_queries], batch[n_queries:]))


def _rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``n_rows`` rows. The last table may be smaller."""
    buffer, remaining = [], n_rows

    def flush() -> pa.Table:
        table = pa.Table.from_batches(buffer).combine_chunks()
        buffer.clear()
        return table

    for batch in batches:
        while len(batch) >= remaining:
            buffer.append(batch[:remaining])
            batch, remaining = batch[remaining:], n_rows
            yield flush()
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < n_rows:
        yield flush()


def _to_feature_matrix(rows: pa.Table, match: MatchCriteria, size: int) -> np.ndarray:
    vectors = to_matrix(rows["features"], size).astype(np.float64, copy=False)
    return normalize_rows(vectors) if match.cosine else vectors


def _scale_to_safe_range(
    vectors: np.ndarray, match: MatchCriteria, axis: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Apply :func:`scale_by_power_of_two`, unless matching by cosine similarity.

    Unit vectors are left unscaled so that approximate cosines are valid in both directions.
    """
    if match.cosine:
        return vectors, np.zeros(1 if axis is None else len(vectors), np.int32)
    return scale_by_power_of_two(vectors, axis)


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count each vector's earlier duplicates. Duplicates always tie, so the earliest rank first."""
    _, group_ids = np.unique(
        vectors.view(f"V{8 * vectors.shape[1]}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    counts = np.empty_like(group_ids)
    counts[order] = positions_within_group(group_ids[order])
    return counts


def _is_in(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    """Compute ``np.isin`` for non-negative numbers without sorting the large ``values`` array."""
    lookup = np.append(np.sort(test_values), -1)
    return lookup[np.searchsorted(lookup[:-1], values)] == values


def _sort_and_limit_pairs(pairs: Pairs, limit: int | None) -> Pairs:
    """Stable-sort pairs by query and descending score, keeping at most ``limit`` per query."""
    # Complex numbers sort by two keys in one pass, which is fast on presorted rows.
    sort_keys = pairs.rows.astype(complex)
    sort_keys.imag = -_round_scores(pairs.scores)
    order = np.argsort(sort_keys, kind="stable")
    if limit is not None:
        order = order[positions_within_group(pairs.rows[order]) < limit]
    return pairs.take(order)


def _to_recs_batch(
    query_ids: np.ndarray, pairs_with_ids: Pairs, match: MatchCriteria
) -> pa.RecordBatch:
    rows, item_ids, scores = pairs_with_ids
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    scores = scores.clip(-1, 1) if match.cosine else scores
    entries = pa.StructArray.from_arrays([item_ids, scores], ["mid", "score"])
    recs = pa.ListArray.from_arrays(
        np.append(starts, len(rows)).astype(np.int32), entries
    )
    return pa.record_batch({"id": query_ids[rows[starts]], "recs": recs})


def positions_within_group(sorted_rows: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group of equal values."""
    counts = np.bincount(sorted_rows)
    return np.arange(len(sorted_rows)) - (np.cumsum(counts) - counts)[sorted_rows]


def _round_scores(scores: np.ndarray) -> np.ndarray:
    scale = 10.0**SCORE_DECIMALS
    rounded = np.rint(scores.clip(-scale, scale) * scale) / scale
    return np.where(np.abs(scores) < scale, rounded, scores)
