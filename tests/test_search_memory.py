"""Tests for the memory usage of a search task as it iterates over items."""

import numpy as np
import pyarrow as pa

from matinee.operators.search import neighbour_criteria
from matinee.operators.tile import Tile
from matinee.operators.vectors import to_lists


def test_buffered_queries_release_raw_vectors_after_normalization():
    ids = np.arange(8100)
    matrix = np.random.default_rng(0).normal(size=(8100, 50))
    rows = pa.table({"id": ids, "features": to_lists(matrix), "is_query": ids < 8000})
    baseline_bytes = pa.total_allocated_bytes()
    tiles = Tile.stack(rows.to_batches(500), neighbour_criteria(), 50, 2000)
    retained_bytes = [pa.total_allocated_bytes() - baseline_bytes for _ in tiles]
    assert len(retained_bytes) == 4 and max(retained_bytes) < matrix.nbytes / 10
