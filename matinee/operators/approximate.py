"""Approximate nearest neighbour search for tables too large to score every pair.

Uses random-hyperplane locality-sensitive hashing (LSH). Each *band* of hyperplanes partitions the
space into buckets (cells), and a query is scored only against the items in its bucket (Charikar,
2002). The collision probability of two vectors depends only on their angle, as does the number of
bands needed to reach a target recall. No fitting or sampling is involved, so the recall holds for
any data distribution. Returned scores are exact.

The number of buckets is chosen to minimize search cost and grows with the table. Tables of up to a
few million vectors use a single bucket, in which all pairs are screened. Large buckets are split
into the same bounded tiles as in an exact search.

A user's top movies lie at a wide angle from the user vector, where LSH prunes few candidates. For
large numbers of users, a fitted :mod:`~matinee.operators.shortlist` of movies is used instead if it
is cheaper.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.vectors import norm
from matinee.operators.joins import ROW_BYTES, broadcast_or_salted_join
from matinee.operators.ranking import score_sort_order, collect_recs, top_k
from matinee.operators.search import (
    LIST_LENGTH,
    NEIGHBOUR_SIMILARITY,
    SearchStrategy,
    block_sizes,
    replicate_items_to_tiles,
    neighbour_criteria,
    prediction_criteria,
    replicate_queries_to_tiles,
    search,
    search_tiles,
)
from matinee.operators.shortlist import SAMPLE_USERS, search_shortlist, shortlist
from matinee.operators.tile import MatchCriteria, Tile
from matinee.operators.vectors import Vectors, to_matrix, normalize_rows
from matinee.session import TILE_VECTORS, get_parallelism
from matinee.sources.scratch import checkpoint_and_observe, checkpoint_eagerly

# Hashing a vector, shuffling it to a bucket and deserializing it costs about as much as screening
# this many pairs.
_COPY_COST = 32_000
_MAX_BITS = 32
# Below this many users, exact search for the shortlist's samples is a large part of the whole job.
_SHORTLIST_MIN_USERS = 20 * SAMPLE_USERS


@dataclass(frozen=True)
class _LshBands:
    """An unbounded, seeded sequence of LSH bands with ``bits`` hyperplanes each."""

    bits: int
    size: int
    recall: float
    seed: int

    @classmethod
    def cheapest(cls, items: Vectors, cosine: float, recall: float, seed: int) -> Self:
        candidates = (
            cls(bits, items.size, recall, seed) for bits in range(_MAX_BITS + 1)
        )
        return min(
            candidates, key=lambda bands: bands.needed(cosine) * bands.cost(items)
        )

    def cost(self, items: Vectors) -> float:
        """Estimate the per-query cost of one band, measured in scored pairs."""
        return items.count / 2**self.bits + _COPY_COST

    def needed(self, cosine: float) -> int:
        """Return the number of bands needed to reach the target recall at this cosine."""
        collision_prob = (1 - math.acos(cosine) / math.pi) ** self.bits
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-min(collision_prob, self.recall))
        )

    def needed_for(self, cosine: Column) -> Column:
        """Compute :meth:`needed` as a column expression."""
        collision_prob = F.pow(
            1 - F.acos(F.least(cosine, F.lit(1.0))) / math.pi, self.bits
        )
        return F.ceil(
            math.log1p(-self.recall)
            / F.log1p(-F.least(collision_prob, F.lit(self.recall)))
        )

    def cells(self, unit_vectors: np.ndarray, band: int) -> np.ndarray:
        planes = np.random.default_rng([self.seed, band]).standard_normal(
            (self.size, self.bits)
        )
        return (band << self.bits) + (unit_vectors @ planes > 0) @ (
            1 << np.arange(self.bits)
        )

    def route(self, vectors: DataFrame, start_band: int, end_band: Column) -> DataFrame:
        """Hash each vector into one bucket per band in ``[start_band, end_band)``.

        Returns ``(id, features, shard)``, where ``shard`` is the bucket id.
        """

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                unit_vectors = normalize_rows(to_matrix(batch["features"], self.size))
                end_bands = batch["end"].to_numpy()
                for band in range(start_band, end_bands.max(initial=0)):
                    bucket_ids = pa.array(
                        self.cells(unit_vectors[end_bands > band], band)
                    )
                    yield batch.filter(end_bands > band).set_column(
                        2, "shard", bucket_ids
                    )

        input_df = vectors.select("id", "features", end_band.alias("end"))
        return input_df.mapInArrow(
            assign_buckets, "id BIGINT, features ARRAY<DOUBLE>, shard BIGINT"
        )


def approximate_similar_pairs(
    movies: Vectors,
    above: float = NEIGHBOUR_SIMILARITY,
    recall: float = 0.999,
    seed: int = 42,
    bits: int | None = None,
) -> DataFrame:
    """Return ``(mid, other_mid, score)`` for pairs whose cosine similarity exceeds ``above``.

    Each pair is returned in both directions. A pair at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. ``bits`` overrides the number of
    hyperplanes per band, which affects only the cost.
    """
    movies, bands = movies.nonzero(), _build_lsh_bands(
        movies, above, recall, seed, bits
    )

    def find_unique_pairs(tile: Tile) -> Iterator[pa.RecordBatch]:
        """Yield each pair once, from its lower id and in the first band where it collides."""
        band = tile.queries["shard"][0].as_py() >> bands.bits
        prior_buckets = [
            [bands.cells(side, prior_band) for side in tile.vectors]
            for prior_band in range(band)
        ]
        query_ids = tile.queries["id"].to_numpy()
        item_ids = tile.items["id"].to_numpy()
        for pairs in tile.matches(among=np.flatnonzero(query_ids < item_ids[-1])):
            pairs = pairs.take(query_ids[pairs.rows] < item_ids[pairs.columns])
            for query_buckets, item_buckets in prior_buckets:
                pairs = pairs.take(
                    query_buckets[pairs.rows] != item_buckets[pairs.columns]
                )
            yield tile.lists(pairs)

    hashed_movies = bands.route(movies.table, 0, F.lit(bands.needed(above)))
    neighbours = _search_cells(
        hashed_movies,
        hashed_movies,
        neighbour_criteria(above=above),
        movies.size,
        find_unique_pairs,
    )
    return neighbours.selectExpr("id", "inline(recs) AS (other, score)").selectExpr(
        "explode(map(id, other, other, id)) AS (mid, other_mid)", "score"
    )


def approximate_recommend(
    users: Vectors,
    movies: Vectors,
    limit: int = LIST_LENGTH,
    recall: float = 0.97,
    seed: int = 42,
    bits: int | None = None,
) -> DataFrame:
    """Return ``(uid, recs)`` with an expected recall of at least ``recall`` against exact search.

    Large sets of users are scored against a shortlist of movies if that at least halves the work.
    The recall then holds in aggregate and may be lower for users with unusual preferences.
    Otherwise, and whenever ``bits`` is given, LSH finds each entry with probability at least
    ``recall``.

    With LSH, every user is first scored against the highest-norm movie vectors and the user's
    bucket in one band. To beat the lowest score in that top-k list, another movie must lie within
    a known angle of the user, which determines how many bands that user needs (Aumüller et al.,
    2019). If those bands cost more than a full scan, the user falls back to a full scan.
    """
    spark = users.table.sparkSession
    match = prediction_criteria(limit)
    users, movies = users.nonzero(), movies.nonzero()
    bands = _build_lsh_bands(movies, NEIGHBOUR_SIMILARITY, recall, seed, bits)
    if bits is None and users.count > _SHORTLIST_MIN_USERS:
        candidates = shortlist(users, movies, limit, recall, seed)
        lsh_cost = bands.needed(NEIGHBOUR_SIMILARITY) * bands.cost(movies)
        if 2 * candidates.count < min(movies.count, lsh_cost):
            return search_shortlist(users, candidates, movies, limit).withColumnRenamed(
                "id", "uid"
            )
    if bands.bits == 0:
        return search(users, movies, match).withColumnRenamed("id", "uid")

    n_high_norm = min(movies.count >> bands.bits, TILE_VECTORS.of(spark)) + 1
    norms = movies.table.select(norm("features").alias("length"))
    norm_cutoff = (
        norms.orderBy(F.desc("length"))
        .limit(n_high_norm)
        .agg(F.min("length"))
        .first()[0]
        or 0.0
    )
    high_norm_movies = Vectors(
        movies.table.filter(norm("features") > norm_cutoff), movies.size, n_high_norm
    )
    low_norm_movies = replace(
        movies, table=movies.table.filter(norm("features") <= norm_cutoff)
    )

    def search_bands(
        queries: DataFrame, start_band: int, end_band: Column, n_bands: int
    ) -> DataFrame:
        items = bands.route(low_norm_movies.table, start_band, F.lit(n_bands))
        return _search_cells(
            bands.route(queries, start_band, end_band), items, match, movies.size
        )

    initial_recs = _merge_top_k(
        limit,
        search(users, high_norm_movies, match),
        search_bands(users.table, 0, F.lit(1), 1),
    )
    initial_recs = checkpoint_eagerly(initial_recs)
    kth_score = F.get("recs", limit - 1)["score"]
    min_cosine = F.coalesce(
        F.try_divide(kth_score, norm("features") * norm_cutoff), F.lit(0.0)
    )
    use_lsh = F.col("needed") <= max(
        movies.count / bands.cost(movies), bands.needed(NEIGHBOUR_SIMILARITY)
    )
    user_plans, metrics = checkpoint_and_observe(
        users.table.join(initial_recs, "id", "left").select(
            "id", "features", bands.needed_for(min_cosine).alias("needed")
        ),
        n_bands=F.coalesce(F.max(F.when(use_lsh, F.col("needed"))), F.lit(0)),
        n_scanning=F.count_if(~use_lsh),
    )
    full_scan_users = Vectors(
        user_plans.filter(~use_lsh), users.size, metrics["n_scanning"]
    )
    lsh_recs = search_bands(
        user_plans.filter(use_lsh), 1, F.col("needed"), metrics["n_bands"]
    )
    recs = _merge_top_k(
        limit, initial_recs, lsh_recs, search(full_scan_users, low_norm_movies, match)
    )
    return recs.withColumnRenamed("id", "uid")


def _build_lsh_bands(
    items: Vectors, cosine: float, recall: float, seed: int, bits: int | None
) -> _LshBands:
    if not (0 < recall < 1 and 0 <= cosine <= 1):
        raise ValueError("The recall must lie in (0, 1), and the cosine in [0, 1].")
    if bits is None:
        return _LshBands.cheapest(items, cosine, recall, seed)
    return _LshBands(bits, items.size, recall, seed)


def _search_cells(
    queries: DataFrame,
    items: DataFrame,
    match: MatchCriteria,
    size: int,
    strategy: SearchStrategy | None = None,
) -> DataFrame:
    """Return ``(id, recs)`` from every tile of every ``shard`` that has both queries and items."""
    spark = queries.sparkSession
    max_queries, max_items = block_sizes(spark)
    query_blocks = f"ceil(n_queries / {max_queries})"
    item_blocks = f"ceil(n_items / {max_items})"
    bucket_counts, metrics = checkpoint_and_observe(
        queries.selectExpr("shard", "1 AS n_queries", "0 AS n_items")
        .union(items.selectExpr("shard", "0", "1"))
        .groupBy("shard")
        .agg(F.sum("n_queries").alias("n_queries"), F.sum("n_items").alias("n_items"))
        .filter("n_queries > 0 AND n_items > 0"),
        cells=F.count("*"),
        tiles=F.expr(f"coalesce(sum({query_blocks} * {item_blocks}), 1)"),
    )
    # Split tiles further when there are too few to keep all cores busy.
    split_factor = math.ceil(get_parallelism(spark) / metrics["tiles"])
    tile_grids = bucket_counts.selectExpr(
        "shard",
        f"{split_factor} * {query_blocks} AS query_blocks",
        f"{item_blocks} AS item_blocks",
    )
    queries_with_grid, items_with_grid = (
        broadcast_or_salted_join(
            df, tile_grids, ["shard"], lookup_bytes=metrics["cells"] * ROW_BYTES
        )
        for df in (queries, items)
    )
    n_tiles = split_factor * metrics["tiles"]
    return search_tiles(
        replicate_queries_to_tiles(queries_with_grid),
        replicate_items_to_tiles(items_with_grid),
        match,
        size,
        n_tiles,
        strategy,
    )


def _merge_top_k(limit: int, *lists: DataFrame) -> DataFrame:
    """Merge and deduplicate recommendation lists, keeping the top ``limit`` entries per query."""
    entries = reduce(DataFrame.union, lists).selectExpr("id", "inline(recs)")
    deduplicated = entries.groupBy("id", "mid").agg(F.max("score").alias("score"))
    return collect_recs(top_k(deduplicated, ["id"], score_sort_order(), limit), ["id"])
