"""Suffix array and LCP array construction for one shard, by induced sorting in external memory.

Implements SA-IS (Nong, Zhang and Chan, 2009), using the priority queues and induced longest common
prefix (LCP) values of Bingmann, Fischer and Osipov (2013).

A suffix is *L-type* if it is larger than the next suffix in the text and *S-type* if it is smaller.
An *LMS* (leftmost S-type) suffix is an S-type suffix that follows an L-type one. Given the sorted
LMS suffixes, an ascending scan sorts all L-type suffixes: each dequeued suffix enqueues its
predecessor in the text. A descending scan then sorts all S-type suffixes in the same way. The LMS
suffixes are sorted recursively, on a reduced text of at most half the length that has one name per
LMS substring.

Queues spill to disk, text-sized arrays are memory-mapped, and suffixes are processed in blocks, so
memory usage does not depend on the length of the text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from matinee.llm.spill import ArrayWriter, BucketQueue, zeros

# ``key`` is the suffix's first symbol, inverted in a descending scan. ``common`` is its LCP with
# the previous suffix in the scan, or ``~n`` if only a lower bound ``n`` is known.
_SUFFIX = np.dtype([("position", "i8"), ("key", "u4"), ("common", "i4")])
_UNKNOWN = ~0

# LMS substring names are 32-bit, and at most every second suffix is an LMS suffix.
_MAX_BYTES = 2**33 - 2


def sort_suffixes(
    text: np.ndarray, max_lcp: int, memory_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all suffixes of a byte array in descending order, as ``(positions, common)`` blocks.

    ``common`` is the LCP with the previous suffix, capped at ``max_lcp``.
    Each queue and array keeps at most ``memory_bytes`` in memory.
    """
    if len(text) > _MAX_BYTES:
        raise ValueError(f"A shard may hold at most {_MAX_BYTES} bytes.")
    for block in _RecursionLevel(text, np.arange(257), memory_bytes).sort(max_lcp):
        yield block["position"], block["common"]


@dataclass(frozen=True)
class _RecursionLevel:
    """The text and bucket boundaries for one level of the SA-IS recursion."""

    text: np.ndarray
    # Bucket boundaries over the alphabet. Each bucket has either a single symbol or at most two
    # blocks of suffixes.
    bounds: np.ndarray
    memory_bytes: int

    @property
    def block_size(self) -> int:
        return max(4, self.memory_bytes // 256)

    def sort(self, max_lcp: int) -> Iterator[np.ndarray]:
        if not len(self.text):
            return
        lms_positions = self._valleys()
        ascending_scan = _Scan(self, max_lcp, falling=False)
        for block in self._reduced(lms_positions).sort(max_lcp):
            positions = lms_positions[block["position"]]
            # Equal names mean equal LMS substrings. The scan extends this lower bound on the LCP.
            min_lcp = np.minimum(
                lms_positions[block["position"] + block["common"]] - positions, max_lcp
            )
            ascending_scan.seed_backwards(positions, ~min_lcp)
        yield from self.coalesced(block for block, _ in ascending_scan.turned())

    def _valleys(self) -> np.ndarray:
        """Return all LMS positions, followed by the text length as a sentinel."""
        writer = ArrayWriter(np.int64, self.memory_bytes)
        run_starts = np.zeros(1, np.int64)
        is_descent = np.zeros(1, bool)
        for start in range(0, len(self.text), self.block_size):
            chunk = self.text[start : start + self.block_size + 1]
            changes = np.flatnonzero(chunk[:-1] != chunk[1:])
            run_starts = np.concatenate([run_starts[-1:], start + changes + 1])
            is_descent = np.concatenate(
                [is_descent[-1:], chunk[changes] > chunk[changes + 1]]
            )
            writer.append(run_starts[:-1][is_descent[:-1] & ~is_descent[1:]])
        writer.append([len(self.text)])
        return writer.finish()

    def _reduced(self, lms_positions: np.ndarray) -> Self:
        """Build the next recursion level, whose text consists of the LMS substring names.

        Inducing from the unsorted LMS suffixes sorts the LMS substrings.
        """
        text, n_lms = self.text, len(lms_positions) - 1
        lms_index = zeros(len(text) // 2 + 1, np.uint32, self.memory_bytes)
        ascending_scan = _Scan(self, 0, falling=False)
        for start in range(0, n_lms, self.block_size):
            positions = lms_positions[start : min(start + self.block_size, n_lms)]
            lms_index[positions // 2] = start + np.arange(len(positions))
            positions = positions[_stable_argsort(text[positions])[::-1]]
            ascending_scan.seed_backwards(positions, np.zeros_like(positions))

        # A name is the highest rank among equal LMS substrings, so names sampled at evenly spaced
        # ranks give the bucket boundaries.
        names = zeros(n_lms, np.uint32, self.memory_bytes)
        samples = []
        rank = n_lms
        last_name = n_lms
        last_position = 0
        last_size = 0
        for block in self.coalesced(
            block.compress(~is_seed) for block, is_seed in ascending_scan.turned()
        ):
            s_positions = block["position"]
            positions = s_positions[
                (s_positions > 0) & (text[s_positions - 1] > text[s_positions])
            ]
            if not len(positions):
                continue
            index = lms_index[positions // 2].astype(np.int64)
            sizes = lms_positions[index + 1] - positions + 1
            limits = np.where(sizes == _shift_right(sizes, last_size), sizes, 0)
            lcp = _common_prefix_lengths(
                text, positions, _shift_right(positions, last_position), limits
            )
            ranks = rank - 1 - np.arange(len(positions))
            block_names = np.minimum.accumulate(
                np.where(lcp == sizes, last_name, ranks)
            )
            names[index] = block_names
            samples += block_names[ranks % self.block_size == 0].tolist()
            rank, last_name = ranks[-1], block_names[-1]
            last_position = positions[-1]
            last_size = sizes[-1]

        splitters, counts = np.unique(np.array(samples, np.int64), return_counts=True)
        bounds = np.unique(
            np.concatenate([[0, n_lms], splitters, splitters[counts > 1] + 1])
        )
        return replace(self, text=names, bounds=bounds)

    def coalesced(self, blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        buffer = bytearray()
        for block in blocks:
            buffer += block.tobytes()
            if len(buffer) >= self.block_size * _SUFFIX.itemsize:
                yield np.frombuffer(buffer, _SUFFIX)
                buffer = bytearray()
        if buffer:
            yield np.frombuffer(buffer, _SUFFIX)


class _Scan:
    """One induction pass in ascending key order. Within a key, induced suffixes precede seeds."""

    def __init__(self, level: _RecursionLevel, max_lcp: int, falling: bool):
        self._level = level
        self._cap = max_lcp
        self._falling = falling
        self._bounds = (
            level.bounds[-1] - level.bounds[::-1] if falling else level.bounds
        )
        self._seeds = BucketQueue(_SUFFIX, level.memory_bytes)
        self._induced = BucketQueue(_SUFFIX, level.memory_bytes)
        self._previous = len(level.text)
        if not falling:
            # The empty suffix sorts first and induces the suffix at the last position.
            self._push(
                self._induced, self._suffixes(np.array([len(level.text) - 1]), _UNKNOWN)
            )

    def seed_backwards(self, positions: np.ndarray, lcp: np.ndarray) -> None:
        """Prepend the next block of seeds from a sequence in reverse scan order."""
        seeds = self._suffixes(positions[::-1], _shift_right(lcp[::-1], _UNKNOWN))
        self._push(self._seeds, seeds, in_front=True)

    def turned(self) -> "_Scan":
        """Run this ascending scan and return a descending scan seeded with its L-type suffixes."""
        descending_scan = _Scan(self._level, self._cap, falling=True)
        for l_suffixes in self._level.coalesced(
            block.compress(~is_seed) for block, is_seed in self
        ):
            descending_scan.seed_backwards(l_suffixes["position"], l_suffixes["common"])
        return descending_scan

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of suffixes in scan order, each with a mask marking its seeds."""
        bounds = self._bounds.tolist()
        for bucket, (low, high) in enumerate(zip(bounds, bounds[1:])):
            if high - low == 1:
                for queue in (self._induced, self._seeds):
                    while len(block := queue.pop(bucket, self._level.block_size)):
                        yield self._advance(
                            block, np.full(len(block), queue is self._seeds), low
                        )
            else:
                induced = self._induced.pop(bucket)
                seeds = self._seeds.pop(bucket)
                if len(induced) or len(seeds):
                    yield self._advance(*self._whole_bucket(induced, seeds, high), high)
        self._induced.close()
        self._seeds.close()

    def _advance(
        self, block: np.ndarray, is_seed: np.ndarray, min_key: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fill in a block's LCPs and enqueue the suffixes it induces with keys >= ``min_key``."""
        positions = block["position"].copy()
        lcp = block["common"]
        if self._cap:
            # A seed's LCP is relative to the previous seed, so reset it after an induced suffix.
            lcp[is_seed & ~_shift_right(is_seed, False)] = _UNKNOWN
            rows = np.flatnonzero(lcp < 0)
            min_lcp = ~lcp[rows]
            previous = np.where(rows, positions[rows - 1], self._previous)
            lcp[rows] = min_lcp + _common_prefix_lengths(
                self._level.text,
                positions[rows] + min_lcp,
                previous + min_lcp,
                self._cap - min_lcp,
            )
            self._previous = positions[-1]

        keys = self._keys(positions - 1)
        sources = np.flatnonzero(
            (positions > 0) & (keys >= np.maximum(block["key"] + is_seed, min_key))
        )
        if len(sources):
            sources = sources[_stable_argsort(keys[sources])]
            induced = np.empty(len(sources), _SUFFIX)
            keys = keys[sources]
            induced["position"], induced["key"] = positions[sources] - 1, keys
            induced["common"] = _UNKNOWN
            if self._cap and len(ties := np.flatnonzero(keys[:-1] == keys[1:])):
                # The LCP of adjacent suffixes with the same key is 1 + the LCP of their sources.
                source_lcp = _range_minima(
                    lcp, sources[ties] + 1, sources[ties + 1] + 1
                )
                induced["common"][ties + 1] = np.minimum(source_lcp + 1, self._cap)
            self._push(self._induced, induced)
        return block, is_seed

    def _whole_bucket(
        self, induced: np.ndarray, seeds: np.ndarray, end_key: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort a multi-key bucket, including all suffixes induced within the bucket."""
        in_bucket = self._suffixes(self._chains(induced, seeds, end_key), _UNKNOWN)
        block = np.frombuffer(
            induced.tobytes() + in_bucket.tobytes() + seeds.tobytes(), _SUFFIX
        )
        order = _stable_argsort(block["key"])
        return block.take(order), order >= len(block) - len(seeds)

    def _chains(
        self, induced: np.ndarray, seeds: np.ndarray, end_key: int
    ) -> np.ndarray:
        """Return all transitively induced positions with keys below ``end_key``, in scan order.

        All induction chains are followed at once. Each suffix is ordered by its key, then by the
        order of its source. Prefix doubling resolves this in a logarithmic number of steps.
        """
        positions = np.concatenate([induced["position"], seeds["position"]])
        keys = np.concatenate([induced["key"], seeds["key"]]).astype(np.int64)
        is_seed = np.arange(len(keys)) >= len(induced)
        # Order within a key: queued suffixes in arrival order, newly induced suffixes, then seeds.
        stride = len(keys) + 1
        priority = keys * stride + np.arange(len(keys)) + is_seed

        def find_active_chains(
            positions: np.ndarray, min_keys: np.ndarray
        ) -> np.ndarray:
            prev_keys = self._keys(positions - 1)
            return np.flatnonzero(
                (positions > 0) & (prev_keys >= min_keys) & (prev_keys < end_key)
            )

        roots = find_active_chains(positions, keys + is_seed)
        frontier = positions[roots]
        sources = np.arange(len(roots))
        count = len(roots)
        layers = [(frontier, priority[roots], sources)]
        while len(frontier):
            frontier = frontier - 1
            keys = self._keys(frontier).astype(np.int64)
            layers.append((frontier, keys * stride + len(induced), sources))
            active = find_active_chains(frontier, keys)
            frontier, sources, count = (
                frontier[active],
                count + active,
                count + len(frontier),
            )

        positions, priority, ancestor = map(np.concatenate, zip(*layers, strict=True))
        while True:
            distinct, rank = np.unique(priority, return_inverse=True)
            if len(distinct) == count:
                return positions[len(roots) :][np.argsort(rank[len(roots) :])]
            priority = rank * count + rank[ancestor]
            ancestor = ancestor[ancestor]

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        symbols = self._level.text[positions]
        return int(self._bounds[-1]) - 1 - symbols if self._falling else symbols

    def _suffixes(self, positions: np.ndarray, lcp: np.ndarray | int) -> np.ndarray:
        suffixes = np.empty(len(positions), _SUFFIX)
        suffixes["position"], suffixes["key"] = positions, self._keys(positions)
        suffixes["common"] = lcp
        return suffixes

    def _push(
        self, queue: BucketQueue, sorted_block: np.ndarray, in_front: bool = False
    ) -> None:
        edges = np.searchsorted(sorted_block["key"], self._bounds)
        for bucket in np.flatnonzero(edges[:-1] < edges[1:]).tolist():
            queue.push(
                bucket,
                sorted_block[edges[bucket] : edges[bucket + 1]],
                in_front=in_front,
            )


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Return ``values`` shifted right by one, with ``fill_value`` as the first element."""
    result = np.empty_like(values)
    result[:1], result[1:] = fill_value, values[:-1]
    return result


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    if keys.itemsize == 1:
        return np.argsort(keys, kind="stable")
    # For wider keys, sorting packed (key, index) pairs is several times faster.
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & 0xFFFFFFFF).view(np.int64)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:end]``, using a sparse table."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty((levels.max() + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    offsets = levels * len(values)
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + ends - (1 << levels))
    )


def _common_prefix_lengths(
    text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the LCP of the suffixes at each pair of positions, capped at ``limit``."""
    limit = np.minimum(limit, len(text) - np.maximum(a, b))
    lcp = np.zeros(len(a), np.int64)
    active, depth = np.flatnonzero(limit > 0), 0
    while len(active):
        # Compare more symbols per iteration as fewer pairs remain.
        width = min(max(4096 // len(active), 1), 16 + depth * 4)
        offsets = np.arange(depth, depth + width)[:, None]
        equal = text.take(a[active] + offsets, mode="clip") == text.take(
            b[active] + offsets, mode="clip"
        )
        n_matched = (
            equal[0] if width == 1 else np.logical_and.accumulate(equal).sum(axis=0)
        )
        lcp[active] = depth + n_matched
        depth += width
        active = active[(n_matched == width) & (limit[active] > depth)]
    return np.minimum(lcp, limit)
