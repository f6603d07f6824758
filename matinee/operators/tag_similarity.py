"""Exact nearest neighbours of each movie by cosine similarity of TF-IDF tag vectors.

A self-join on term would be quadratic for frequent terms. Instead, a candidate pair is generated
only from its rarest shared term, and only if its upper bound can reach the top k (prefix
filtering; Bayardo, Ma and Srikant, 2007). Candidate pairs are then scored exactly.

Terms are bucketed into bands by document frequency. For a movie's term with normalized weight
``w``, the suffix (``tail``) is the part of the movie's vector in that band and all more frequent
ones, and ``rest`` is the suffix norm excluding the term. Two movies that share the term and nothing
in a rarer band have a cosine similarity of at most ``w * w' + rest * rest'``.

The postings of a frequent term are processed in rounds (``wave``) of increasing size until none
remain. Each round raises the score threshold, so later rounds prune a larger fraction of pairs.

The upper bound is the dot product of ``(w, rest)`` and ``(w', rest')``, so it can exceed the
threshold only if the angle between them is small. The join key therefore includes an angular
sector, which narrows as the threshold rises, so most non-qualifying pairs are never generated.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.numbers import SCORE_DECIMALS, uniform_sql
from matinee.functions.text import trim_whitespace
from matinee.operators.joins import ROW_BYTES, salted_join, broadcast_or_salted_join
from matinee.operators.lookup import KeySet
from matinee.operators.pairing import End, Scores, score_pairs
from matinee.operators.ranking import score_sort_order, top_k
from matinee.operators.search import LIST_LENGTH, NEIGHBOUR_SIMILARITY
from matinee.operators.tile import positions_within_group
from matinee.sources.scratch import checkpoint_and_observe, checkpoint_eagerly

# Bounds are loosened by this much, so that floating-point error never prunes a true neighbour.
_TOLERANCE = 1e-6
_BANDS_PER_DOUBLING = 8
_POSTINGS_PER_TASK = 1_000
_LOOKUPS_PER_STEP = 1 << 20
_FIRST_ROUND_SIZE = 160
_ROUND_GROWTH_FACTOR = 6
# A sector at level ``n`` spans ``2 ** -n`` radians. Given the tolerance, finer levels do not help.
_LEVELS = (-1, 9)


def find_tag_neighbours(
    movies: DataFrame,
    tags: DataFrame,
    limit: int = LIST_LENGTH,
    above: float = NEIGHBOUR_SIMILARITY,
) -> DataFrame:
    """Return ``(mid, pos, other_mid, score)`` for the top neighbours with similarity > ``above``.

    A term is a whole tag, trimmed and lower-cased. Movies missing from the catalogue are ignored.
    """
    if not above > 0:
        raise ValueError("The similarity threshold must be positive.")
    n_movies = movies.count()
    catalogue_ids = KeySet(movies.select("mid"), n_movies)
    term_counts, metrics = checkpoint_and_observe(
        catalogue_ids.joined_to(_count_terms(tags)),
        size=F.expr(f"coalesce(sum(octet_length(term) + {ROW_BYTES}), 0)"),
    )
    size = metrics["size"]
    postings = checkpoint_eagerly(_build_postings(term_counts, n_movies, size))
    query_postings = postings.filter(f"hypot(w, rest) > {above - _TOLERANCE}")
    candidate_postings, n_rounds = _select_candidate_postings(
        query_postings, limit, above, size
    )

    neighbours = None
    round_queries = query_postings.withColumn("to_beat", F.lit(above))
    for round_idx in range(n_rounds):
        pairs = checkpoint_eagerly(
            _generate_candidate_pairs(
                round_queries, candidate_postings.filter(f"wave = {round_idx}")
            )
        )
        similarities = _cosines(pairs, postings, n_movies, size).filter(
            F.col("score") > above
        )
        if neighbours is not None:
            similarities = similarities.unionByName(
                neighbours.drop("pos")
            ).dropDuplicates(["mid", "other_mid"])
        neighbours = top_k(similarities, ["mid"], score_sort_order("other_mid"), limit)
        if round_idx + 1 < n_rounds:
            neighbours = checkpoint_eagerly(neighbours)
            thresholds = neighbours.filter(f"pos = {limit}").selectExpr(
                "mid", "score AS to_beat"
            )
            round_queries = broadcast_or_salted_join(
                query_postings,
                thresholds,
                ["mid"],
                "left",
                lookup_bytes=n_movies * ROW_BYTES,
            )
            round_queries = round_queries.fillna({"to_beat": above})
    return neighbours.select("mid", "pos", "other_mid", "score")


def _count_terms(tags: DataFrame) -> DataFrame:
    terms = tags.select("mid", F.lower(trim_whitespace("tag")).alias("term")).filter(
        "term != ''"
    )
    return terms.groupBy("mid", "term").agg(F.count("*").alias("tf"))


def _build_postings(term_counts: DataFrame, n_movies: int, size: int) -> DataFrame:
    """Return ``(mid, term, w, rest, tail)`` postings for shared terms with a positive weight.

    ``tail`` is a hash of the suffix. Running sums are computed over bands rather than terms,
    because a movie has far fewer bands.
    """
    doc_frequencies = term_counts.groupBy("term").agg(F.count("*").alias("df"))
    weighted_terms = broadcast_or_salted_join(
        term_counts, doc_frequencies, ["term"], lookup_bytes=size
    ).selectExpr(
        "*",
        f"tf * ln({n_movies + 1} / (df + 1)) AS weight",
        f"floor({_BANDS_PER_DOUBLING} * log2(df)) AS band",
    )
    suffix_window = "OVER (PARTITION BY mid ORDER BY band DESC)"
    movie_window = "OVER (PARTITION BY mid)"
    band_stats = (
        weighted_terms.groupBy("mid", "band")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(weight * weight) AS square"),
            F.expr("bit_xor(xxhash64(term, tf)) AS content"),
        )
        .selectExpr(
            "mid",
            "band",
            f"sum(n) {suffix_window} AS tail_terms",
            f"sum(square) {suffix_window} AS tail_square",
            f"bit_xor(content) {suffix_window} AS tail_content",
            f"sqrt(sum(square) {movie_window}) AS norm",
        )
    )
    shared_terms = weighted_terms.filter("df > 1 AND weight > 0")
    return broadcast_or_salted_join(
        shared_terms, band_stats, ["mid", "band"], lookup_bytes=2 * size
    ).selectExpr(
        "mid",
        "term",
        "weight / norm AS w",
        "if(tail_terms = 1, 0, sqrt(greatest(tail_square - weight * weight, 0)) / norm"
        f" + {_TOLERANCE}) AS rest",
        "xxhash64(tail_content, norm) AS tail",
    )


def _select_candidate_postings(
    postings: DataFrame, limit: int, above: float, size: int
) -> tuple[DataFrame, int]:
    """Return the candidate postings, each with its round (``wave``), and the number of rounds.

    If either suffix contains only the shared term (``alone``), the similarity is ``w * w'``, so the
    term's highest-weighted movies rank first. Only multi-term suffixes need pairwise comparison.
    """
    # Movies with identical suffixes tie, so only the lowest ids can reach the top k via this term.
    pruned_postings = checkpoint_eagerly(
        top_k(postings, ["term", "tail"], ["mid"], limit + 1)
    )
    top_postings = _top_postings_by_weight(
        pruned_postings, limit + 1, above
    ).selectExpr("*", "true AS alone", "0 AS wave")

    multi_term_postings = pruned_postings.filter("rest > 0")
    posting_counts = multi_term_postings.groupBy("term").agg(
        F.count("*").alias("crowd")
    )
    scaled_position = (
        f"greatest(1, {uniform_sql(0, 'mid')} * crowd / {_FIRST_ROUND_SIZE})"
    )
    with_rounds = broadcast_or_salted_join(
        multi_term_postings, posting_counts, ["term"], lookup_bytes=size
    ).selectExpr(
        *pruned_postings.columns,
        "false AS alone",
        f"int(ceil(log({_ROUND_GROWTH_FACTOR}, {scaled_position}))) AS wave",
    )
    candidates, metrics = checkpoint_and_observe(
        top_postings.union(with_rounds), last=F.max("wave")
    )
    return candidates, (metrics["last"] or 0) + 1


def _generate_candidate_pairs(asking: DataFrame, offered: DataFrame) -> DataFrame:
    """Return the distinct ``(mid, other_mid)`` pairs whose upper bound reaches ``to_beat``."""
    return (
        _meetings(asking, offered)
        .filter(
            f"mid != other_mid AND w * other_w + rest * other_rest > to_beat - {_TOLERANCE}"
        )
        .select("mid", "other_mid")
        .distinct()
    )


def _meetings(asking: DataFrame, offered: DataFrame) -> DataFrame:
    """Join query postings (``asking``) to candidates (``offered``) on term and in-range sector."""
    threshold = f"(to_beat - {_TOLERANCE})"
    suffix_norm = "hypot(w, rest)"
    angle = "atan2(rest, w)"
    (min_level, max_level), max_norm = _LEVELS, 1 + 2 * _TOLERANCE

    def sector_sql(angle_sql: str) -> str:
        return f"floor(({angle_sql}) * pow(2, level))"

    query_level = f"least(floor(-log2(reach)), {max_level})"
    sector_range = (
        f"sequence({sector_sql(f'{angle} - reach')}, {sector_sql(f'{angle} + reach')})"
    )
    queries = (
        asking.selectExpr("*", "explode(array(true, false)) AS alone")
        .filter(f"if(alone, w > {threshold}, rest > 0 AND {suffix_norm} > {threshold})")
        .withColumn(
            "reach",
            F.expr(f"acos(greatest({threshold}, 0) / {suffix_norm} / {max_norm})"),
        )
        .withColumn("level", F.expr(f"if(alone, {min_level}, {query_level})"))
        .selectExpr("*", f"explode(if(alone, array(0L), {sector_range})) AS sector")
    )
    # Queries that use narrow sectors can only match candidates with a suffix norm close to 1.
    max_candidate_level = f"least(floor(-log2(acos(least({suffix_norm}, 1) / {max_norm}))) + 1, {max_level})"
    candidates = offered.selectExpr(
        "*",
        f"explode(sequence({min_level}L, if(alone, {min_level}, {max_candidate_level}))) AS level",
    ).selectExpr(
        "term",
        "alone",
        "level",
        f"{sector_sql(angle)} AS sector",
        *(f"{name} AS other_{name}" for name in ("mid", "w", "rest")),
    )
    join_keys = ["term", "alone", "level", "sector"]
    return salted_join(queries, candidates, join_keys, rows_per_task=_POSTINGS_PER_TASK)


def _top_postings_by_weight(postings: DataFrame, k: int, above: float) -> DataFrame:
    """Return each term's top ``k`` postings by weight, plus any close enough to tie on score.

    Weights are ranked on two coarse grids offset by half a bucket, so that close weights share
    a bucket on at least one grid.
    """
    bucket_width = 4 * 10.0**-SCORE_DECIMALS / above
    rank_sql = f"rank() OVER (PARTITION BY term, shift ORDER BY floor(w / {bucket_width} + shift) DESC)"
    with_shifts = postings.selectExpr("*", "explode(array(0D, 0.5D)) AS shift")
    return (
        with_shifts.withColumn("rank", F.expr(rank_sql))
        .filter(f"rank <= {k}")
        .select(*postings.columns)
    )


def _cosines(
    pairs: DataFrame, postings: DataFrame, n_movies: int, size: int
) -> DataFrame:
    """Add the cosine ``score``. Terms are matched within a task rather than shuffled per pair."""
    vectors = postings.selectExpr("mid AS id", "term", "w")
    sides = End("mid", vectors, n_movies, size), End(
        "other_mid", vectors, n_movies, size
    )
    return score_pairs(pairs, sides, _sparse_dot_products, ["score"])


def _sparse_dot_products(first: pa.Table, second: pa.Table) -> Scores:
    """Return a pair scorer that looks up the terms of the shorter vector in the longer one."""
    postings = pa.concat_tables([first, second])
    terms = postings["term"].combine_chunks().dictionary_encode()
    n_terms = len(terms.dictionary)
    _, movie_idx = np.unique(postings["id"].to_numpy(), return_inverse=True)
    keys, row_idx = np.unique(
        movie_idx * n_terms + terms.indices.to_numpy(), return_index=True
    )
    weights = postings["w"].to_numpy()[row_idx]
    lengths = np.bincount(keys // n_terms)
    offsets = np.cumsum(lengths) - lengths

    def compute_dot_products(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        pair_idx = np.arange(len(shorter)).repeat(lengths[shorter])
        shorter_idx = offsets[shorter][pair_idx] + positions_within_group(pair_idx)
        lookup_keys = keys[shorter_idx] + ((longer - shorter) * n_terms)[pair_idx]
        longer_idx = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
        products = (
            weights[shorter_idx]
            * weights[longer_idx]
            * (keys[longer_idx] == lookup_keys)
        )
        return np.bincount(pair_idx, products, len(shorter))

    def compute_scores(
        first_rows: np.ndarray, second_rows: np.ndarray
    ) -> list[np.ndarray]:
        a = movie_idx[first_rows]
        b = movie_idx[len(first) + second_rows]
        shorter, longer = np.where(lengths[a] <= lengths[b], [a, b], [b, a])
        splits = (
            np.flatnonzero(np.diff(np.cumsum(lengths[shorter]) // _LOOKUPS_PER_STEP))
            + 1
        )
        return [
            np.concatenate(
                [
                    *map(
                        compute_dot_products,
                        np.split(shorter, splits),
                        np.split(longer, splits),
                    )
                ]
            )
        ]

    return compute_scores
