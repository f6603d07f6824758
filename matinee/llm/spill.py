"""Task-local arrays and queues that spill to disk when they exceed a memory budget.

Spill files are anonymous temporary files in Spark's local directory. They are private to the task
and deleted when it ends, so losing an executor only requires retrying the task.
"""

import os
import tempfile
from collections import defaultdict, deque
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike


def _open_spill_file() -> BinaryIO:
    # Spark passes its spill directories to every Python worker in SPARK_LOCAL_DIRS.
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    return tempfile.TemporaryFile(dir=spill_dir or None)


def zeros(size: int, dtype: DTypeLike, memory_bytes: int) -> np.ndarray:
    """Allocate a zero-filled array, memory-mapped if it exceeds ``memory_bytes``."""
    if size * np.dtype(dtype).itemsize <= memory_bytes:
        return np.zeros(size, dtype)
    with _open_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=size))


class ArrayWriter:
    """Builds an array of unknown size from appended blocks, spilling to disk as needed."""

    def __init__(self, dtype: DTypeLike, memory_bytes: int):
        self._dtype = dtype
        self._memory_bytes = memory_bytes
        self._held = bytearray()
        self._file: BinaryIO | None = None

    def append(self, values: np.ndarray) -> None:
        self._held += np.asarray(values, self._dtype).tobytes()
        if len(self._held) > self._memory_bytes:
            self._file = self._file or _open_spill_file()
            self._file.write(self._held)
            self._held = bytearray()

    def finish(self) -> np.ndarray:
        if self._file is None:
            return np.frombuffer(self._held, self._dtype)
        with self._file as file:
            file.write(self._held)
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


class BucketQueue:
    """A bucketed priority queue of records, with FIFO order within each bucket."""

    def __init__(self, dtype: np.dtype, memory_bytes: int):
        self._dtype = dtype
        self._free_bytes = memory_bytes
        # Each block is either in-memory bytes or a byte range in the spill file.
        self._buckets: dict[int, deque[bytes | range]] = defaultdict(deque)
        self._file: BinaryIO | None = None

    def push(self, bucket: int, records: np.ndarray, *, in_front: bool = False) -> None:
        block = records.tobytes()
        if len(block) <= self._free_bytes:
            self._free_bytes -= len(block)
        else:
            self._file = self._file or _open_spill_file()
            start = self._file.seek(0, os.SEEK_END)
            block = range(start, start + self._file.write(block))
        blocks = self._buckets[bucket]
        (blocks.appendleft if in_front else blocks.append)(block)

    def pop(self, bucket: int, min_records: float = np.inf) -> np.ndarray:
        """Pop whole blocks until at least ``min_records`` are read or the bucket is empty."""
        blocks = self._buckets[bucket]
        buffer = bytearray()
        while blocks and len(buffer) < min_records * self._dtype.itemsize:
            block = blocks.popleft()
            if isinstance(block, range):
                self._file.seek(block.start)
                buffer += self._file.read(len(block))
            else:
                self._free_bytes += len(block)
                buffer += block
        return np.frombuffer(buffer, self._dtype)

    def close(self) -> None:
        if self._file:
            self._file.close()
