"""Stored neighbour lists and the snapshot that the recommender uses for lookups.

Similarity lookups are directional: only the source movie's list is read, never the reverse pair.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.lists import (
    sort_by_score,
    filter_entries_above,
    deduplicate_entries,
)
from matinee.operators.joins import (
    ROW_BYTES,
    ensure_min_partitions,
    fits_broadcast,
    salted_join,
    broadcast_or_salted_join,
)
from matinee.operators.lookup import KeySet
from matinee.operators.pair_filter import PairColumns, PairBloomFilter
from matinee.sources.layout import lookup_options
from matinee.sources.scratch import checkpoint_and_count, write_and_observe

# Size in bytes of one ``(mid, score)`` array element.
ENTRY_BYTES = 32

# Maximum list length for a linear scan. Longer lists are exploded and joined instead.
_SCANNED_ENTRIES = 512
# Lists are split into chunks of this length to bound the Bloom filter's input batch size.
_ENTRIES_PER_CHUNK = 64
_LIST_PAIR_COLUMNS = PairColumns("list_id", "recs", "mid")


def neighbour_edges(stored_df: DataFrame) -> DataFrame:
    """Explode lists into ``(mid, other_mid, sim)``, keeping the last valid entry per neighbour."""
    return stored_df.select(
        "mid", F.inline(deduplicate_entries("recs")).alias("other_mid", "sim")
    )


def prune_lists(stored_df: DataFrame, threshold: float) -> DataFrame:
    """Keep valid entries scoring above ``threshold`` and drop lists that end up empty."""
    return stored_df.withColumn("recs", filter_entries_above("recs", threshold)).filter(
        "array_size(recs) > 0"
    )


def explode_recs(df: DataFrame) -> DataFrame:
    """Explode ``recs`` into rows with a 0-based ``rank``, ``other_mid`` and ``sim``."""
    other_cols = df.drop("recs").columns
    entries_df = df.selectExpr(*other_cols, "posexplode(recs) AS (rank, entry)")
    return entries_df.selectExpr(
        *other_cols, "rank", "entry.mid AS other_mid", "entry.score AS sim"
    )


@dataclass(frozen=True)
class Neighbours:
    """A snapshot of cleaned neighbour lists, keyed by ``list_id`` (the source movie's id).

    ``lists`` stores each list as ``recs``, sorted by descending score. It is a materialized copy,
    so the source table can be overwritten while the snapshot is in use.

    A lookup broadcasts the smaller of the snapshot and the request if its measured size allows,
    and otherwise uses a shuffle join with hot keys salted. If the snapshot is too large to
    broadcast, a bounded request reads only the lists it references. Before a shuffle, long lists
    are truncated to the requested depth, and a Bloom filter drops nearly all non-matching pairs.
    """

    lists: DataFrame
    bytes: int
    longest: int
    n_lists: int
    n_entries: int
    request_bytes: float = field(default=math.inf, kw_only=True)
    _filters: dict[float, PairBloomFilter] = field(
        default_factory=dict, kw_only=True, compare=False
    )

    @classmethod
    def from_stored(cls, stored_df: DataFrame) -> Self:
        """Load ``(mid, recs)`` lists that may be unsorted or have invalid or duplicate entries."""
        cleaned_recs = sort_by_score(deduplicate_entries("recs")).alias("recs")
        return cls.from_ranked(
            ensure_min_partitions(stored_df).select("mid", cleaned_recs)
        )

    @classmethod
    def from_ranked(cls, ranked_df: DataFrame) -> Self:
        """Load ``(mid, recs)`` lists produced by the similarity operators, preserving order."""
        return cls(*_create_snapshot(ranked_df, "mid"))

    def for_requests_within(self, request_bytes: int) -> Self:
        """Return this snapshot configured for requests of at most ``request_bytes``."""
        return replace(self, request_bytes=request_bytes)

    def attach(
        self,
        df: DataFrame,
        depth: str | None = None,
        counted_on: DataFrame | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Add each ``mid``'s neighbours as ``recs``, truncated to the SQL expression ``depth``.

        Hot keys are salted. ``counted_on`` can supply a cheaper DataFrame with the same movies
        for detecting them.
        """
        requests_df, lists_df = self._narrowed(self._addressed(df), settle=False)
        depth_expr = f"int(least({depth or self.longest}, {self.longest}))"
        if (
            depth
            and self.is_shuffled
            and self.n_entries > _SCANNED_ENTRIES * self.n_lists
        ):
            lists_df = _truncate_requested_lists(lists_df, requests_df, depth_expr)
        joined_df = self._join(requests_df, lists_df, ["list_id"], how, counted_on)
        return joined_df.selectExpr(
            *df.columns, f"{self._own_list(depth_expr)} AS recs"
        )

    def of(
        self,
        df: DataFrame,
        depth: str | None = None,
        counted_on: DataFrame | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Like :meth:`attach`, but return one row per neighbour (``rank, other_mid, sim``)."""
        return explode_recs(self.attach(df, depth, counted_on, how))

    def labelled(self, movies_df: DataFrame) -> DataFrame:
        """Add lookup keys for each ``mid``, if any, that make :meth:`against` cheaper."""
        return movies_df

    def against(
        self, df: DataFrame, array_col: str, threshold: float | None = None
    ) -> DataFrame:
        """Explode ``array_col``, an array of structs with an ``other_mid``, and add ``sim``.

        ``sim`` is the score of ``other_mid`` in the neighbour list of ``mid``, or 0 if absent.
        If ``threshold`` is set, only matched pairs scoring strictly above it are kept. A row with
        a ``mids`` array is treated as one row per ``mid``.

        If all lists are short, the join runs before the explode. Otherwise both sides are exploded
        and joined by pair, so lookup cost does not grow with list length.
        """
        pairs_df = self._similarities(df, array_col, "other_mid", threshold)
        is_eligible = F.expr(self._may_be_listed("other_mid"))
        if threshold is not None:
            return pairs_df.drop("list_id").filter(
                is_eligible & (F.col("sim") > threshold)
            )
        sim = F.coalesce(F.when(is_eligible, F.col("sim")), F.lit(0.0))
        return pairs_df.drop("list_id").withColumn("sim", sim)

    @property
    def is_shuffled(self) -> bool:
        """Whether lookups need a shuffle because neither side is small enough to broadcast."""
        return not fits_broadcast(self.lists, min(self.bytes, self.request_bytes))

    def _similarities(
        self, df: DataFrame, array_col: str, id_field: str, threshold: float | None
    ) -> DataFrame:
        """Explode ``array_col`` and add ``sim``, the score of ``id_field`` in the row's list."""
        how = "left" if threshold is None else "inner"
        pair_cols = PairColumns("list_id", array_col, id_field)
        can_prefilter = threshold is not None and PairBloomFilter.can_hold(
            df, self.n_entries
        )
        if self.is_shuffled and can_prefilter:
            df = self._thinned(df, pair_cols, self._filter(threshold))
        else:
            df = self._one_by_one(df)
        requests_df, lists_df = self._narrowed(df, settle=True)
        inline_exprs = f"* EXCEPT ({array_col})", f"inline({array_col})"
        if self.longest <= _SCANNED_ENTRIES:
            sim_maps_df = lists_df.selectExpr(
                "list_id", "map_from_entries(recs) AS sims"
            )
            joined_df = self._join(
                requests_df, sim_maps_df, ["list_id"], how
            ).selectExpr(*inline_exprs)
            return joined_df.selectExpr("* EXCEPT (sims)", f"sims[{id_field}] AS sim")

        if self.is_shuffled and not can_prefilter:
            n_pairs = requests_df.agg(F.sum(F.array_size(array_col))).first()[0] or 0
            if 2 * n_pairs < self.n_entries and PairBloomFilter.can_hold(df, n_pairs):
                lists_df = PairBloomFilter.of(requests_df, pair_cols, n_pairs).thinned(
                    _chunk_lists(lists_df), _LIST_PAIR_COLUMNS
                )
        entries_df = lists_df.selectExpr(
            "list_id", f"inline(recs) AS ({id_field}, sim)"
        )
        pairs_df = requests_df.selectExpr(*inline_exprs)
        return self._join(pairs_df, entries_df, ["list_id", id_field], how).select(
            *pairs_df.columns, "sim"
        )

    def _one_by_one(self, df: DataFrame) -> DataFrame:
        """Explode ``mids`` if present, and add ``list_id`` if missing."""
        if "mids" in df.columns:
            df = df.selectExpr("* EXCEPT (mids)", "explode(mids) AS mid")
        return df if "list_id" in df.columns else self._addressed(df)

    def _thinned(
        self, df: DataFrame, pair_cols: PairColumns, bloom_filter: PairBloomFilter
    ) -> DataFrame:
        """Like :meth:`_one_by_one`, but keep only the pairs that pass ``bloom_filter``."""
        if "mids" not in df.columns:
            return bloom_filter.thinned(self._one_by_one(df), pair_cols)
        movies_df = df.withColumnRenamed("mids", "mid")
        return self._addressed(
            bloom_filter.thinned_each(movies_df, pair_cols._replace(key="mid"))
        )

    def _filter(self, threshold: float) -> PairBloomFilter:
        """Return the Bloom filter of pairs scoring above ``threshold``, cached across requests."""
        if threshold not in self._filters:
            similar_df = _chunk_lists(self.lists).withColumn(
                "recs", filter_entries_above("recs", threshold)
            )
            self._filters[threshold] = PairBloomFilter.of(
                similar_df, _LIST_PAIR_COLUMNS, self.n_entries
            )
        return self._filters[threshold]

    def _narrowed(self, df: DataFrame, settle: bool) -> tuple[DataFrame, DataFrame]:
        """Return the request rows, which must have ``list_id``, and the lists to join them to.

        Set ``settle`` if the rows are expensive, so counting their keys does not recompute them.
        """
        is_bounded = fits_broadcast(df, self.request_bytes)
        if fits_broadcast(self.lists, self.bytes) or not (is_bounded or settle):
            return df, self.lists
        df, n_rows = checkpoint_and_count(df)
        requested_keys = KeySet(df.select("list_id"), n_rows)
        return df, requested_keys.rows_of(self.lists) if is_bounded else self.lists

    def _join(
        self,
        df: DataFrame,
        snapshot_df: DataFrame,
        on: Sequence[str],
        how: str,
        counted_on: DataFrame | None = None,
    ) -> DataFrame:
        if how == "inner" and self.request_bytes < self.bytes:
            if fits_broadcast(df, self.request_bytes):
                return F.broadcast(df).join(snapshot_df, list(on))
        elif fits_broadcast(snapshot_df, self.bytes):
            return df.join(F.broadcast(snapshot_df), list(on), how)
        counted_on = None if counted_on is None else self._addressed(counted_on)
        return salted_join(df, snapshot_df, on, how, counted_on=counted_on)

    def _addressed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "mid AS list_id")

    def _own_list(self, depth: str) -> str:
        return f"slice(recs, 1, {depth})"

    def _may_be_listed(self, mid_expr: str) -> str:
        return "true"


@dataclass(frozen=True)
class SharedNeighbours(Neighbours):
    """Neighbour lists stored once per profile (group of identical movies) to keep size linear.

    A movie uses its profile's list, excluding itself. Movie similarity equals profile similarity,
    so pairs from :meth:`labelled` are looked up in the much smaller profile-to-profile ``links``.
    """

    members: DataFrame
    n_members: int
    links: Neighbours | None = None

    @classmethod
    def from_profiles(
        cls,
        lists_df: DataFrame,
        members_df: DataFrame,
        links_df: DataFrame | None = None,
    ) -> Self:
        """Load ranked ``(profile, recs)`` lists and the ``(mid, profile)`` mapping of all movies.

        ``links_df`` holds the same lists with one entry per profile instead of one per movie.
        """
        members_df = members_df.selectExpr("mid", "profile AS list_id")
        profile_links = (
            None
            if links_df is None
            else Neighbours(*_create_snapshot(links_df, "profile"))
        )
        return cls(
            *_create_snapshot(lists_df, "profile"),
            *checkpoint_and_count(members_df),
            profile_links,
        )

    def labelled(self, movies_df: DataFrame) -> DataFrame:
        return movies_df if self.links is None else self._one_by_one(movies_df)

    def _similarities(
        self, df: DataFrame, array_col: str, id_field: str, threshold: float | None
    ) -> DataFrame:
        if self.links is None or "list_id" not in df.columns:
            return super()._similarities(
                self._one_by_one(df), array_col, id_field, threshold
            )
        profile_links = self.links.for_requests_within(self.request_bytes)
        return profile_links._similarities(df, array_col, "other_list_id", threshold)

    def _addressed(self, df: DataFrame) -> DataFrame:
        size_bytes = self.n_members * ROW_BYTES
        return broadcast_or_salted_join(
            df, self.members, ["mid"], "left", lookup_bytes=size_bytes
        )

    def _own_list(self, depth: str) -> str:
        recs_without_self = (
            f"filter(slice(recs, 1, {depth} + 1), e -> {self._may_be_listed('e.mid')})"
        )
        return f"slice({recs_without_self}, 1, {depth})"

    def _may_be_listed(self, mid_expr: str) -> str:
        return f"{mid_expr} != mid"


def _truncate_requested_lists(
    lists_df: DataFrame, requests_df: DataFrame, depth: str
) -> DataFrame:
    """Keep only the requested lists, each truncated to its maximum requested depth.

    The lists are returned unchanged if the per-list depths are too large to broadcast.
    """
    # Keep one extra entry, because a shared list may contain the requesting movie itself.
    depths_df, n_lists = checkpoint_and_count(
        requests_df.groupBy("list_id").agg(F.expr(f"max({depth}) + 1 AS depth"))
    )
    if not fits_broadcast(depths_df, n_lists * ROW_BYTES):
        return lists_df
    requested_lists_df = lists_df.join(F.broadcast(depths_df), "list_id")
    return requested_lists_df.selectExpr("list_id", "slice(recs, 1, depth) AS recs")


def _chunk_lists(lists_df: DataFrame) -> DataFrame:
    starts_expr = f"sequence(1, array_size(recs), {_ENTRIES_PER_CHUNK})"
    chunks_expr = (
        f"transform({starts_expr}, start -> slice(recs, start, {_ENTRIES_PER_CHUNK}))"
    )
    return lists_df.selectExpr("list_id", f"explode({chunks_expr}) AS recs")


def _create_snapshot(
    ranked_df: DataFrame, key_col: str
) -> tuple[DataFrame, int, int, int, int]:
    lists_df, metrics = write_and_observe(
        ranked_df.selectExpr(f"{key_col} AS list_id", "recs"),
        options=lookup_options("list_id"),
        lists=F.count("*"),
        entries=F.expr("coalesce(sum(array_size(recs)), 0)"),
        longest=F.expr("coalesce(max(array_size(recs)), 0)"),
    )
    entry_bytes = ENTRY_BYTES if metrics["longest"] <= _SCANNED_ENTRIES else ROW_BYTES
    size_bytes = metrics["lists"] * ROW_BYTES + metrics["entries"] * entry_bytes
    lists_df = lists_df.filter("array_size(recs) > 0")
    return (
        lists_df,
        size_bytes,
        metrics["longest"],
        metrics["lists"],
        metrics["entries"],
    )
