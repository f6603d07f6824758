"""Near-duplicate vector detection by collision counting in random projections (Huang et al., 2015).

Similar vectors have close values in most one-dimensional projections. Two vectors *collide* in a
projection if one lies in a window centred on the other. A pair becomes a candidate for verification
if it reaches a collision count that a pair at the cosine threshold reaches with high probability.

A window covers a fixed fraction of the table, so counting over the whole table would be quadratic.
Collisions are instead counted within *cells*, the buckets of a random-hyperplane LSH. The number of
cells grows with the input to keep them small, and the target recall determines the number of
independent hash tables (*layouts*).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from matinee.llm.components import connected_components, find_local_roots
from matinee.llm.corpus import deduplicate_by_id
from matinee.llm.groups import join_skewed_groups, tiled
from matinee.session import Limit
from matinee.sources.scratch import write_and_observe, stored, work_folder

# Number of vectors on each side of a tile. The target cell size is at most half of this.
VECTORS_PER_CELL = Limit("spark.matinee.llm.cellVectors", 4096)

# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
_HALF_WINDOW = 1.6

# Number of query rows of a tile verified per batch.
_BATCH_SIZE = 256


@dataclass(frozen=True)
class Calibration:
    """LSH parameters that find a pair at the cosine threshold with a given probability."""

    projections: int
    half_window: float
    collisions: int
    cell_bits: int
    layouts: int

    @classmethod
    def for_recall(
        cls, recall: float, cosine: float, projections: int, n_cells: float
    ) -> Self:
        """Derive the parameters for a target recall, without sampling any data.

        The false-negative budget is split evenly between collision counting and cell assignment.
        """
        miss_budget = (1 - recall) / 2
        p_hit = math.erf(_HALF_WINDOW / math.sqrt(2))
        collision_cdf = accumulate(
            math.comb(projections, n) * p_hit**n * (1 - p_hit) ** (projections - n)
            for n in range(projections)
        )
        cell_bits = math.ceil(math.log2(max(n_cells, 1)))
        p_cell_miss = 1 - (1 - math.acos(cosine) / math.pi) ** cell_bits
        return cls(
            projections,
            half_window=_HALF_WINDOW * max(math.sqrt(2 - 2 * cosine), 1e-6),
            collisions=max(1, sum(p <= miss_budget for p in collision_cdf)),
            cell_bits=cell_bits,
            layouts=math.ceil(
                math.log(miss_budget) / math.log(max(p_cell_miss, miss_budget))
            ),
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.9,
    *,
    recall: float = 0.999,
    projections: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Link rows of ``vectors(vec_id, embedding)`` whose cosine similarity is at least ``cosine``.

    A pair exactly at the threshold is found with probability ``recall`` regardless of table size,
    and more similar pairs with higher probability. Links are verified in double precision, and
    identical vectors are always linked. Vectors that are null, empty or zero, or have a null or
    non-finite element, are never linked. Vectors of different dimensions never link to each other.

    Returns one row per id, deduplicated by the same rule as documents: ``vec_id``, ``n_links``,
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether ``vec_id``
    equals ``component_id``).
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError("The cosine must lie in (0, 1], and the recall in (0, 1).")
    usable_sql = (
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
        " AND exists(embedding, x -> x != 0)"
    )
    df = deduplicate_by_id(vectors.select("vec_id", "embedding"), "vec_id")
    df = df.withColumn("usable", F.expr(f"coalesce({usable_sql}, false)"))
    valid_df = df.filter("usable")
    tile_size = VECTORS_PER_CELL.of(vectors.sparkSession)
    with work_folder(vectors.sparkSession) as folder:
        distinct_df, metrics = write_and_observe(
            valid_df.groupBy("embedding").agg(
                F.expr("min(vec_id) AS id"), F.expr("count(*) copies")
            ),
            folder,
            n=F.count("*"),
        )
        params = Calibration.for_recall(
            recall, cosine, projections, 2 * metrics["n"] / tile_size
        )
        tiles = _build_tiles(
            stored(_assign_cells(distinct_df, params, seed), folder), tile_size, folder
        )

        def search_tile(tile: pa.Table) -> pa.Table:
            return _search_tile(tile, params, cosine, seed)

        links = stored(
            tiles.groupBy("layout", "cell", "width", "low", "high").applyInArrow(
                search_tile, "id BIGINT, root BIGINT, links BIGINT"
            ),
            folder,
        )
        components = connected_components(
            links.selectExpr("id AS a", "root AS b"), folder
        )
        distinct_df = stored(
            distinct_df.join(
                links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
            )
            .join(components.withColumnRenamed("node", "id"), "id", "left")
            .selectExpr(
                "embedding",
                "copies",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "coalesce(component, id) AS component_id",
            ),
            folder,
        )
        return stored(
            join_skewed_groups(
                valid_df,
                distinct_df,
                ["embedding"],
                size="copies",
                spread_by=["vec_id"],
            )
            .select("vec_id", "n_links", "component_id")
            .union(df.filter("NOT usable").selectExpr("vec_id", "0L", "vec_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id"))
        )


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _assign_cells(distinct_df: DataFrame, params: Calibration, seed: int) -> DataFrame:
    """Add a ``cells`` column with each vector's LSH bucket in every layout."""

    def compute_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                subset = batch.filter(dims == dim)
                vectors = _to_scaled_matrix(subset["embedding"])
                rng = np.random.default_rng([seed, 0])
                cells = np.empty((len(subset), params.layouts), np.int32)
                for layout in range(params.layouts):
                    sign_bits = (
                        vectors @ rng.standard_normal((dim, params.cell_bits)) > 0
                    )
                    cells[:, layout] = sign_bits @ (1 << np.arange(params.cell_bits))
                offsets = np.arange(0, cells.size + 1, params.layouts)
                yield subset.append_column(
                    "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
                )

    schema = StructType(
        [*distinct_df.schema, StructField("cells", ArrayType(IntegerType()))]
    )
    return distinct_df.mapInArrow(compute_cells, schema)


def _build_tiles(hashed_df: DataFrame, tile_size: int, folder: str) -> DataFrame:
    """Replicate each vector to its cells, splitting large cells into one tile per block pair."""
    cell_key = ["layout", "cell", "width"]
    entries = hashed_df.select(
        "id",
        F.size("embedding").alias("width"),
        F.posexplode("cells").alias("layout", "cell"),
    )
    sizes = stored(entries.groupBy(cell_key).count().filter("count > 1"), folder)
    n_blocks = F.ceil(F.col("count") / tile_size)
    blocks = join_skewed_groups(
        entries, sizes, cell_key, size="count", spread_by=["id"]
    ).withColumn("block", F.pmod(F.xxhash64("id"), n_blocks))
    return (
        tiled(blocks, n_blocks)
        .drop("count")
        .join(hashed_df, "id")
        .withColumn("cells", F.slice("cells", 1, F.col("layout")))
    )


def _search_tile(
    tile: pa.Table, params: Calibration, cosine: float, seed: int
) -> pa.Table:
    """Return the local component root and link count of each linked vector in a tile.

    ``cells`` holds the cells of earlier layouts, so that a pair is counted only in the first layout
    where it shares a cell.
    """
    ids, copies, block, low, high = (
        tile[name].to_numpy() for name in ("id", "copies", "block", "low", "high")
    )
    order = np.argsort(ids)
    ids = ids[order]
    copies = copies[order]
    block = block[order]
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())[order]
    prior_cells = (
        tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]
    )
    norms = np.linalg.norm(vectors, axis=1)
    axes = np.random.default_rng([seed, 1]).standard_normal(
        (params.projections, vectors.shape[1])
    )
    projected = axes @ vectors.T / norms

    queries = np.flatnonzero(block == low)
    items = np.flatnonzero(block == high)
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    candidates = find_frequent_collisions(
        projected[:, queries], projected[:, items], params
    )
    for start in range(0, len(queries), _BATCH_SIZE):
        left = queries[start : start + _BATCH_SIZE]
        mask = candidates[start : start + _BATCH_SIZE]
        if low[0] == high[0]:
            mask = mask & (left[:, None] < items)
        row_mask = mask.any(axis=1)
        col_mask = mask.any(axis=0)
        left = left[row_mask]
        right = items[col_mask]
        mask = mask[row_mask][:, col_mask]
        for cells in prior_cells.T:
            mask &= cells[left, None] != cells[right]
        mask &= (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= cosine
        )
        link_counts[left] += mask @ copies[right]
        link_counts[right] += copies[left] @ mask
        i, j = np.nonzero(mask & (roots[left, None] != roots[right]))
        roots = find_local_roots(len(ids), roots[left[i]], roots[right[j]])[roots]
    return pa.table({"id": ids, "root": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def find_frequent_collisions(
    queries: np.ndarray, items: np.ndarray, params: Calibration
) -> np.ndarray:
    """Return a query-by-item mask of the pairs that collide at least ``params.collisions`` times.

    Both inputs have one row per projection. A window is a range of the sorted items, computed as
    the XOR of two prefix bitsets. Counts are held in bit-sliced counters, initialised to overflow
    when they reach the required number of collisions.
    """
    n_items = items.shape[1]
    shape = (queries.shape[1], -(-n_items // 64))
    n_bits = params.collisions.bit_length()
    initial_count = (1 << n_bits) - params.collisions
    bit_planes = [
        np.full(shape, -(initial_count >> bit & 1), np.int64) for bit in range(n_bits)
    ]
    candidate_bits = np.zeros(shape, np.int64)
    for centres, values in zip(queries, items, strict=True):
        order = np.argsort(values)
        prefixes = np.zeros((n_items + 1, shape[1]), np.int64)
        prefixes[np.arange(1, n_items + 1), order // 64] = 1 << (order % 64)
        np.bitwise_or.accumulate(prefixes, out=prefixes)
        carry = prefixes[
            np.searchsorted(values[order], centres + params.half_window, "right")
        ]
        carry ^= prefixes[
            np.searchsorted(values[order], centres - params.half_window, "left")
        ]
        for plane in bit_planes:
            overflow = plane & carry
            plane ^= carry
            carry = overflow
        candidate_bits |= carry
    as_bytes = candidate_bits.astype("<i8").view(np.uint8)
    return np.unpackbits(as_bytes, axis=1, count=n_items, bitorder="little").view(bool)
