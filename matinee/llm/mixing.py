"""Mix sources to target weights, filling each source's word budget with whole documents.

Each source is first repeated in full as many times as its budget allows. To fill the remainder,
documents are counted by exact length, a bounded knapsack sets a quota per length, and a seeded
random order selects the documents. Only the counts, never the documents, go to a single task.
"""

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.corpus import WHITESPACE_CHARS, prepare_documents
from matinee.llm.groups import join_skewed_groups, add_random_row_number
from matinee.operators.ranking import add_global_rank
from matinee.sources.scratch import stored

# Maximum size of the knapsack DP table. Larger remainders are reduced greedily first.
_MAX_DP_SUMS = 1 << 22


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count in a mix of ``share`` times the corpus word count.

    ``weights(source, weight)`` splits the word budget across sources. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed by weight. Null is treated
    as a regular source. Sources without a positive weight get no budget.

    Returns one row per document: ``doc_id``, ``source``, ``size`` (word count), ``source_size``,
    ``target`` (per source), ``copies`` and ``taken`` (``copies * size``). Within a source, copy
    counts differ by at most one. Null texts and texts without words are never selected.
    """
    word_count = (
        F.regexp_count("text", F.lit(f"[^{WHITESPACE_CHARS}]+"))
        .cast("long")
        .alias("size")
    )
    doc_sizes = stored(
        prepare_documents(docs, "source").select(
            "doc_id", "source", _source_key(), word_count
        )
    )
    length_counts = stored(
        doc_sizes.groupBy("key", "size").agg(F.count("*").alias("n_docs"))
    )
    positive_weights = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        _source_key()
    )
    sources = stored(
        length_counts.groupBy("key")
        .agg(F.sum(F.expr("size * n_docs")).alias("source_size"))
        .join(
            positive_weights.agg(F.max("weight").cast("double").alias("weight")),
            "key",
            "left",
        )
        .fillna(0.0, "weight")
    )
    targets = sources.select(
        "key", "source_size", _target_word_count(sources, share, max_copies)
    )

    def compute_source_quotas(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        key, source_size, target = (
            table[c][0].as_py() for c in ("key", "source_size", "target")
        )
        passes, remainder = divmod(round(target), max(source_size, 1))
        rng = np.random.default_rng([seed % 2**64, zlib.crc32(key.encode())])
        quotas = allocate_budget(
            table["size"].to_numpy(), table["n_docs"].to_numpy(), remainder, rng
        )
        table = table.append_column("passes", pa.array(np.full(len(table), passes)))
        return table.append_column("quota", pa.array(quotas))

    quotas = (
        length_counts.join(targets, "key")
        .groupBy("key")
        .applyInArrow(
            compute_source_quotas,
            "key STRING, size BIGINT, n_docs BIGINT, source_size BIGINT, target DOUBLE,"
            " passes BIGINT, quota BIGINT",
        )
    )
    ranked_docs = add_random_row_number(doc_sizes, ["key", "size"], ["doc_id"], seed)
    return (
        join_skewed_groups(
            ranked_docs,
            stored(quotas),
            ["key", "size"],
            size="n_docs",
            spread_by=["doc_id"],
        )
        .withColumn(
            "copies", F.expr("int(if(size > 0, passes + int(place < quota), 0))")
        )
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "taken")
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin by code point, nulls last."""
    sources = docs.filter("doc_id IS NOT NULL").select("source").distinct()
    weight = F.lit(list(map(float, cycle)))[
        ((F.col("rank") - 1) % len(cycle)).cast("int")
    ]
    return add_global_rank(sources, [F.asc_nulls_last("source")]).select(
        "source", weight.alias("weight")
    )


def _source_key() -> Column:
    """Return a non-null join key for the source."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _target_word_count(sources: DataFrame, share: float, max_copies: int) -> Column:
    """Return each source's word target, redistributing excess until no new source hits its cap."""
    cap = (max_copies * F.col("source_size")).cast("double")
    is_capped, prev_n_capped = F.lit(False), -1
    while True:
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            # Sum as decimals so the result does not depend on row order.
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        if not uncapped_weight:
            return F.when(is_capped, cap).otherwise(0.0).alias("target")
        weighted_target = (
            (share * total_size - max_copies * capped_size)
            * F.col("weight")
            / float(uncapped_weight)
        )
        if n_capped <= prev_n_capped:
            return F.least(cap, weighted_target).alias("target")
        is_capped = weighted_target > cap
        prev_n_capped = n_capped


def allocate_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a document quota for each of the ascending ``lengths``, targeting ``budget`` words.

    Quotas start out proportional to preserve the source's length distribution. A few documents are
    then deselected, and the knapsack solver fills the remaining budget. This repeats with more
    deselected documents until the sum is exact, none remain fixed, or the DP table limit is
    reached. Returns the allocation closest to the budget.
    """
    if not budget:
        return np.zeros_like(counts)
    counts = np.where(lengths > 0, counts, 0)
    gcd = np.gcd.reduce(lengths)
    lengths, budget = np.maximum(lengths // gcd, 1), (budget + gcd // 2) // gcd

    cumulative = np.floor(
        np.cumsum(counts) * (budget / (lengths @ counts)) + rng.random()
    )
    best = base_quotas = np.minimum(
        np.diff(cumulative, prepend=0).astype(np.int64), counts
    )
    n_deselect = 16
    while best @ lengths != budget:
        fixed = np.zeros_like(base_quotas)
        if n_deselect < base_quotas.sum():
            fixed = np.maximum(
                base_quotas
                - rng.multinomial(n_deselect, base_quotas / base_quotas.sum()),
                0,
            )
        remaining = budget - fixed @ lengths
        quotas = fixed + _solve_knapsack(
            lengths, counts - fixed, max(remaining, 0), rng
        )
        best = min(
            best, quotas, key=lambda candidate: abs(candidate @ lengths - budget)
        )
        if not fixed.any() or remaining > _MAX_DP_SUMS:
            break
        n_deselect *= 4
    return best


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, target: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``counts`` documents per length so the total is closest to ``target``."""
    selected = np.zeros_like(counts)
    for index in reversed(range(len(lengths))):
        if 2 * target <= _MAX_DP_SUMS:
            break
        selected[index] = min(
            counts[index], (target - _MAX_DP_SUMS // 4) // lengths[index]
        )
        target -= selected[index] * lengths[index]

    # Sums above twice the target have a larger error than selecting nothing.
    reachable = np.zeros(min(2 * target, _MAX_DP_SUMS) + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    bundles = []
    for index in rng.permutation(len(lengths)):
        # Binary splitting: bundles of 1, 2, 4, ... documents can represent any count.
        remaining = counts[index] - selected[index]
        bundle_size = 1
        while remaining and (
            step := min(bundle_size, remaining) * lengths[index]
        ) < len(reachable):
            new_sums = step + np.flatnonzero(reachable[:-step] & ~reachable[step:])
            reachable[new_sums], backpointers[new_sums] = True, len(bundles)
            bundles.append((index, min(bundle_size, remaining)))
            remaining = remaining - min(bundle_size, remaining)
            bundle_size = 2 * bundle_size
        if target < len(reachable) and reachable[target]:
            break

    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - target))]
    while total:
        index, bundle_size = bundles[backpointers[total]]
        selected[index] += bundle_size
        total -= bundle_size * lengths[index]
    return selected
