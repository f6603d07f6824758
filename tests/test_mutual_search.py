"""Tests for updating both movies' top-k neighbour lists from a single comparison of the pair."""

import numpy as np
import pyarrow as pa
import pytest

from matinee.operators.search import neighbour_criteria, find_similar_movies
from matinee.operators.tile import Tile, compute_top_k_lists
from matinee.operators.vectors import to_lists, normalize_rows
from tests.helpers import vectors


def brute_force_neighbours(cosines: np.ndarray, limit: int) -> dict[int, list[int]]:
    top_k_ids = np.argsort(-cosines.round(9), axis=1, kind="stable")[:, :limit]
    neighbour_lists = {
        mid: ids[cosines[mid, ids] > 0.6].tolist() for mid, ids in enumerate(top_k_ids)
    }
    return {mid: ids for mid, ids in neighbour_lists.items() if ids}


@pytest.mark.parametrize("in_common", [0, 2])
def test_each_pair_is_compared_once_for_both_neighbour_lists(monkeypatch, in_common):
    matrix = np.random.default_rng(0).normal(size=(900, 12)) + in_common
    ids = np.arange(900)
    pair_counts = []
    original_peaks = Tile._peaks

    def peaks_spy(tile, rows, *args):
        pair_counts.append(len(rows) * len(tile.items))
        return original_peaks(tile, rows, *args)

    monkeypatch.setattr(Tile, "_peaks", peaks_spy)
    is_query = ids % 2 == 0
    criteria = neighbour_criteria(5)
    input_table = pa.table(
        {
            "id": ids,
            "features": to_lists(matrix),
            "is_query": is_query,
            "twice": ids >= 0,
        }
    )
    batches = input_table.sort_by([("is_query", "descending")]).to_batches(70)
    neighbour_lists = pa.Table.from_batches(
        compute_top_k_lists(Tile.stack(batches, criteria, 12, 200), criteria)
    )
    actual = {
        row["id"]: [entry["mid"] for entry in row["recs"]]
        for row in neighbour_lists.to_pylist()
    }
    assert actual == brute_force_neighbours(
        normalize_rows(matrix)
        @ normalize_rows(matrix).T
        * (is_query[:, None] != is_query),
        5,
    )
    assert sum(pair_counts) == 450 * 450


def test_duplicate_vectors_outside_top_k_still_get_neighbour_lists(spark, tiny_limits):
    matrix = np.random.default_rng(1).normal(size=(300, 6))
    matrix[::3] = matrix[0]
    cosines = normalize_rows(matrix) @ normalize_rows(matrix).T - np.eye(300)
    neighbour_lists = find_similar_movies(
        vectors(spark, dict(enumerate(matrix))), 3
    ).collect()
    assert {
        mid: [entry.mid for entry in recs] for mid, recs in neighbour_lists
    } == brute_force_neighbours(cosines, 3)
