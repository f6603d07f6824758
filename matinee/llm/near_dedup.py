"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity.

Documents whose signatures match in a band share a bucket, and any two documents in a bucket are
candidates. The full list of candidate pairs is never materialized. A bucket's *pivot* is its
document with the smallest id. Each document is first compared with its two most frequent pivots,
which connects most duplicate groups. Buckets that still span multiple components are then compared
exhaustively, in tiles of bounded size, so no edge between candidates is missed.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from matinee.llm.components import connected_components, find_local_roots
from matinee.llm.corpus import (
    prepare_documents,
    materialize_for_join,
    text_bytes,
    iter_word_blocks,
)
from matinee.llm.groups import join_skewed_groups, tiled
from matinee.llm.rows import map_texts
from matinee.session import Limit
from matinee.sources.scratch import write_and_observe, stored, work_folder

# Number of shingles per side of a tile. Each document counts as at least ``_MIN_WEIGHT`` shingles.
SHINGLES_PER_TILE = Limit("spark.matinee.llm.tileShingles", 500_000)
_MIN_WEIGHT = 500

_INITIAL_PIVOTS = 2

# Number of matrix rows or columns to build at a time.
_BATCH_SIZE = 1024


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of word n-grams. A shorter text is one shingle."""
    blocks = [
        np.fromiter(map(xxh3_64_intdigest, block), np.uint64, len(block))
        for block in iter_word_blocks(text.lower())
    ]
    hashes = np.concatenate([np.zeros(0, np.uint64), *blocks])
    if not len(hashes):
        return hashes
    shingle_words = min(shingle_words, len(hashes))
    shingles = hashes[: len(hashes) - shingle_words + 1].copy()
    for shift in range(1, shingle_words):
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles ^= shingles >> 29
        shingles += hashes[shift : shift + len(shingles)]
    shingles.sort()
    return shingles[np.append(True, shingles[:-1] != shingles[1:])]


@dataclass
class CirculantMinHash:
    """MinHash using two permutations of the same universe (Li and Li, 2021).

    The first permutes the set. Coordinate ``k`` is its minimum under the second, shifted by ``k``.
    """

    size: int
    seed: int = 0
    universe_bits: int = 20

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        universe_size = 1 << self.universe_bits
        initial_perm, circulant_perm = (
            rng.permutation(universe_size).astype(np.int32) for _ in range(2)
        )
        # Each element's values for all shifts are contiguous in memory.
        return initial_perm, sliding_window_view(
            np.resize(circulant_perm, universe_size + self.size - 1), self.size
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        initial_perm, shifted = self._permutations
        elements = initial_perm[shingles >> (64 - self.universe_bits)]
        signature = shifted[elements[:_BATCH_SIZE]].min(axis=0)
        for start in range(_BATCH_SIZE, len(elements), _BATCH_SIZE):
            signature = np.minimum(
                signature, shifted[elements[start : start + _BATCH_SIZE]].min(axis=0)
            )
        return signature


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    *,
    band_size: int = 6,
    miss_rate: float = 1e-5,
    seed: int = 0,
) -> DataFrame:
    """Group documents whose shingle sets have at least the given Jaccard similarity.

    Text is split on whitespace, with A-Z lowercased. The number of bands is derived from
    ``miss_rate``, the probability that a pair exactly at the threshold shares no band. Pairs below
    the threshold are never linked directly.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component) and ``kept`` (whether the two ids are equal). A text shorter than
    ``shingle_words`` is one shingle. Null texts and texts without words have none and never match.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "Shingles need a word, and the similarity must be above 0 and at most 1."
        )
    threshold = Fraction(similarity).limit_denominator(10_000)
    n_bands = math.ceil(
        math.log(miss_rate) / math.log(max(1 - similarity**band_size, miss_rate))
    )
    texts = prepare_documents(docs).select("doc_id", text_bytes())

    def extract_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            shingles = hash_shingles(text, shingle_words)
            yield doc_id, len(shingles), shingles.view(np.int64)

    with work_folder(docs.sparkSession) as folder:
        signatures = stored(
            _compute_signatures(texts, shingle_words, n_bands, band_size, seed), folder
        )
        digest_groups = stored(
            signatures.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
            folder,
        )
        members = _find_candidate_buckets(
            signatures.join(digest_groups, "doc_id", "semi"), folder
        )
        candidates = materialize_for_join(members.select("doc_id").distinct(), folder)
        shingle_sets = stored(
            map_texts(
                texts.join(candidates, "doc_id", "semi"),
                extract_shingles,
                "doc_id BIGINT, n_shingles BIGINT, shingles ARRAY<BIGINT>",
            ),
            folder,
        )
        components = connected_components(
            _find_pivot_edges(members, shingle_sets, threshold, folder), folder
        )
        cross_edges, metrics = write_and_observe(
            _find_cross_component_edges(
                members, shingle_sets, components, threshold, folder
            ),
            folder,
            n=F.count("*"),
        )
        if metrics["n"]:
            components = connected_components(
                components.toDF("a", "b").union(cross_edges), folder
            )

        digest_groups = stored(
            _with_component(digest_groups, components).drop("doc_id"), folder
        )
        doc_digests = signatures.drop("buckets")
        return stored(
            join_skewed_groups(
                doc_digests,
                digest_groups,
                ["digest"],
                "left",
                size="copies",
                spread_by=["doc_id"],
            )
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
            )
            .withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def _compute_signatures(
    texts: DataFrame, shingle_words: int, n_bands: int, band_size: int, seed: int
) -> DataFrame:
    """Return each document's shingle count, shingle set SHA-256, and one LSH bucket per band."""

    def hash_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        minhash = CirculantMinHash(n_bands * band_size, seed)
        multipliers = (
            np.random.default_rng(seed).integers(-(2**63), 2**63, (n_bands, band_size))
            | 1
        )
        for doc_id, text in rows:
            shingles = hash_shingles(text, shingle_words)
            if len(shingles):
                buckets = (
                    minhash.signature(shingles).reshape(multipliers.shape) * multipliers
                ).sum(axis=1)
                yield doc_id, len(shingles), hashlib.sha256(shingles).digest(), buckets
            else:
                # Give each empty text a unique digest to avoid skew on the join key.
                yield doc_id, 0, str(doc_id).encode(), None

    schema = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
    return map_texts(texts, hash_documents, schema)


def _find_candidate_buckets(signatures: DataFrame, folder: str) -> DataFrame:
    """Return ``(bucket, doc_id, size, pivot)`` for shared buckets; the pivot is the minimum id."""
    entries = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("pivot")
    )
    shared_buckets = stored(buckets.filter("size > 1"), folder)
    members = join_skewed_groups(
        entries, shared_buckets, ["bucket"], size="size", spread_by=["doc_id"]
    )
    return stored(members, folder)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _meets_jaccard_threshold[T: (Column, np.ndarray)](
    overlap: T, size_sum: T, threshold: Fraction
) -> T:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _find_pivot_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction, folder: str
) -> DataFrame:
    """Return edges ``(a, b)`` from documents to their top-ranked pivots that meet the threshold."""
    pivot_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("times"), "pivot")
    )
    pairs = stored(
        members.filter("doc_id != pivot")
        .groupBy("doc_id", "pivot")
        .agg(F.count("*").alias("times"), F.expr("any(size = 2) AS whole_bucket"))
        .withColumn("place", pivot_rank)
        .filter(f"place <= {_INITIAL_PIVOTS} OR whole_bucket")
        .select("doc_id", "pivot"),
        folder,
    )
    pivots = (
        pairs.groupBy("pivot")
        .count()
        .join(shingle_sets.toDF("pivot", "n_others", "others"), "pivot")
    )
    overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
    pairs = pairs.join(shingle_sets, "doc_id")
    return (
        join_skewed_groups(pairs, pivots, ["pivot"], size="count", spread_by=["doc_id"])
        .filter(
            _meets_jaccard_threshold(
                overlap, F.col("n_shingles") + F.col("n_others"), threshold
            )
        )
        .selectExpr("doc_id AS a", "pivot AS b")
    )


def _find_cross_component_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    threshold: Fraction,
    folder: str,
) -> DataFrame:
    """Return edges ``(a, b)`` between components that still share a bucket.

    Buckets are grouped by their dominant (highest-weight) component, ``home``, so a shingle set is
    shuffled once per group rather than once per band. Pairs within that component are skipped.
    """
    weights = shingle_sets.select(
        "doc_id", F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight")
    )
    # Two-document buckets were already compared in the pivot pass.
    members = (
        members.filter("size > 2").select("bucket", "doc_id").join(weights, "doc_id")
    )
    members = stored(_with_component(members, components), folder)
    mixed_buckets = stored(
        members.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("size"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "component"))["component"].alias("home"),
            F.sum("size").alias("size"),
            F.count("*").alias("n_components"),
        )
        .filter("n_components > 1"),
        folder,
    )
    candidates = stored(
        join_skewed_groups(
            members, mixed_buckets, ["bucket"], size="size", spread_by=["doc_id"]
        )
        .select("home", "doc_id", "component", "weight")
        .distinct(),
        folder,
    )

    groups, metrics = write_and_observe(
        _plan_comparison_groups(candidates), folder, most=F.max("foreign_blocks")
    )
    if (metrics["most"] or 0) > 1:
        large_groups = groups.filter("foreign_blocks > 1")
        large_group_docs = join_skewed_groups(
            candidates, large_groups, ["home"], size="size", spread_by=["doc_id"]
        )
        unmatchable = _find_unmatchable_candidates(
            large_group_docs.join(shingle_sets, "doc_id"), threshold
        )
        candidates = stored(
            candidates.join(unmatchable, ["home", "doc_id"], "anti"), folder
        )
        groups = stored(_plan_comparison_groups(candidates), folder)

    in_dominant = F.col("component") == F.col("home")
    doc_hash = F.xxhash64("doc_id")
    other_blocks = F.col("foreign_blocks")
    dominant_blocks = F.col("own_blocks")
    blocks = join_skewed_groups(
        candidates, groups, ["home"], size="size", spread_by=["doc_id"]
    ).withColumn(
        "block",
        F.when(in_dominant, other_blocks + F.pmod(doc_hash, dominant_blocks)).otherwise(
            F.pmod(doc_hash, other_blocks)
        ),
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        component, block, low, high = (
            tile[name].to_numpy() for name in ("component", "block", "low", "high")
        )
        tile_sets = tile["shingles"].combine_chunks()
        left, right = _find_similar_pairs(
            tile_sets, block == low, block == high, threshold
        )
        ids, index = np.unique(component, return_inverse=True)
        roots = ids[find_local_roots(len(ids), index[left], index[right])]
        return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})

    return (
        tiled(
            blocks,
            F.when(in_dominant, other_blocks).otherwise(other_blocks + dominant_blocks),
        )
        .join(shingle_sets, "doc_id")
        .select("home", "low", "high", "block", "component", "shingles")
        .groupBy("home", "low", "high")
        .applyInArrow(compare_tile, "a BIGINT, b BIGINT")
    )


def _plan_comparison_groups(candidates: DataFrame) -> DataFrame:
    """Return each group's size and the block counts for its dominant and other components."""

    def count_blocks(condition: str) -> Column:
        weight = F.sum(F.when(F.expr(condition), F.col("weight")))
        blocks_by_weight = F.ceil(
            weight / SHINGLES_PER_TILE.of(candidates.sparkSession)
        )
        return F.least(blocks_by_weight, F.count_if(F.expr(condition)))

    groups = candidates.groupBy("home").agg(
        count_blocks("component != home").alias("foreign_blocks"),
        count_blocks("component = home").alias("own_blocks"),
        F.count("*").alias("size"),
    )
    return groups.filter("foreign_blocks > 0")


def _find_unmatchable_candidates(
    candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidates with too many shingles unique within their group to meet the threshold.

    Pruning them eliminates, in linear time, large groups that only share boilerplate text.
    """
    size = F.col("n_shingles")
    max_overlap = size - F.col("count")
    return (
        candidates.select(
            "home", "doc_id", size, F.explode("shingles").alias("shingle")
        )
        .groupBy("home", "shingle")
        .agg(
            F.expr("count(*) n"),
            F.min("doc_id").alias("doc_id"),
            F.min(size).alias("n_shingles"),
        )
        .filter("n = 1")
        .groupBy("home", "doc_id", size)
        .count()
        .filter(~_meets_jaccard_threshold(max_overlap, size + max_overlap, threshold))
    )


def _find_similar_pairs(
    shingle_sets: pa.ListArray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all left/right set pairs that meet the Jaccard threshold."""
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    columns = np.unique(shingle_sets.flatten().to_numpy(), return_inverse=True)[1]
    # Prune shingles unique to one set, which add no overlap, and sets with too many to match.
    for _ in range(3):
        is_shared = np.bincount(columns)[columns] > 1
        max_overlap = np.bincount(rows[is_shared], minlength=len(sizes))
        can_match = _meets_jaccard_threshold(
            max_overlap, sizes + max_overlap, threshold
        )
        keep_mask = is_shared & can_match[rows]
        rows = rows[keep_mask]
        columns = columns[keep_mask]

    left = np.flatnonzero(left_mask & can_match)
    right = np.flatnonzero(right_mask & can_match)
    overlap = np.zeros((len(left), len(right)), np.int64)
    if overlap.size:
        order = np.argsort(columns)
        rows = rows[order]
        columns = np.unique(columns[order], return_inverse=True)[1]
        batch_bounds = np.searchsorted(
            columns, np.arange(0, columns[-1] + _BATCH_SIZE + 1, _BATCH_SIZE)
        )
        for start, end in zip(batch_bounds, batch_bounds[1:]):
            incidence = np.zeros((len(sizes), _BATCH_SIZE), np.float32)
            incidence[rows[start:end], columns[start:end] % _BATCH_SIZE] = 1
            overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    i, j = np.nonzero(
        _meets_jaccard_threshold(overlap, sizes[left, None] + sizes[right], threshold)
    )
    return left[i], right[j]
