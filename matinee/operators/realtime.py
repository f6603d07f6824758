"""Recommendations based on a user's latest rating, shared by the batch and streaming jobs.

A *trigger* is a rating that causes a new list to be computed. Its *candidates* are the nearest
neighbours of the rated movie that the user has not seen. A candidate's *evidence* is the user's
recent ratings of movies highly similar to it, and its score is::

    mean(similarity * rating) + log10(max(1, likes)) - log10(max(1, dislikes))

Seen movies are excluded with array operations within a single row. Histories too long for one row
use a distributed join against the exploded neighbours instead.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.lists import empty_if_null
from matinee.functions.numbers import log_boost
from matinee.operators.history import (
    Histories,
    history_lengths,
    in_parts,
    packed,
    recent_ratings,
    with_recents,
)
from matinee.operators.joins import ROW_BYTES, salted_join, repartition_for_compute
from matinee.operators.neighbours import Neighbours, explode_recs
from matinee.operators.ranking import score_sort_order, collect_recs, top_k
from matinee.session import BATCH_ROWS_PER_TASK
from matinee.sources.delimited import MAX_RECENT_RATINGS
from matinee.sources.scratch import checkpoint_eagerly

_IS_SEEN = "uid = seen_uid AND other_mid = seen_mid"


@dataclass(frozen=True)
class Recommender:
    """Scores candidates from a neighbour snapshot. Ratings <= ``like_above`` count as dislikes."""

    neighbours: Neighbours
    n_candidates: int = 20
    n_recents: int = MAX_RECENT_RATINGS
    evidence_above: float = 0.7
    like_above: float = 3.0
    max_triggers: float = math.inf

    def for_batch_of(self, n_triggers: int) -> Self:
        """Return a copy configured for batches of at most ``n_triggers`` triggers."""
        bytes_per_trigger = self.n_candidates * self.n_recents * ROW_BYTES
        bounded_neighbours = self.neighbours.for_requests_within(
            n_triggers * bytes_per_trigger
        )
        return replace(self, neighbours=bounded_neighbours, max_triggers=n_triggers)

    def lists(
        self, triggers_df: DataFrame, recents_df: DataFrame, seen_df: DataFrame
    ) -> DataFrame:
        """Replace each trigger's ``mid`` with its ``recs``, which may be empty.

        Expects one trigger per ``uid``. ``recents_df`` has ``(uid, mid, score)`` and ``seen_df``
        has ``(uid, mid)``.
        """
        if self.max_triggers > BATCH_ROWS_PER_TASK.of(triggers_df.sparkSession):
            triggers_df = repartition_for_compute(triggers_df, ["uid"])
        candidates_df = self._candidates(triggers_df, seen_df, ["uid"])
        keyed_candidates_df = self.neighbours.labelled(
            candidates_df.select("uid", "mids")
        )
        enriched_df = keyed_candidates_df.join(
            packed(self.neighbours.labelled(recents_df)).hint("merge"), "uid"
        )
        return self._ranked(triggers_df, enriched_df, ["uid"])

    def backfill(self, ratings_df: DataFrame) -> DataFrame:
        """Return ``(uid, recs)`` for every user, triggered by their latest stored rating."""
        recents_df = checkpoint_eagerly(
            recent_ratings(ratings_df, self.n_recents).drop("ts")
        )
        return self.lists(
            recents_df.filter("pos = 1").select("uid", "mid"), recents_df, ratings_df
        )

    def candidates(self, events_df: DataFrame, seen_df: DataFrame) -> DataFrame:
        """Return each event's candidates as ``(seq, pos, uid, mid, sim)``."""
        key_cols = ["uid", "rated"]
        triggers_df, distinct_df = _deduplicate_triggers(events_df)
        candidates_df = salted_join(
            triggers_df, self._candidates(distinct_df, seen_df, key_cols), key_cols
        )
        exploded_df = candidates_df.selectExpr(
            "seq", "uid", "sims", "posexplode(mids) AS (place, mid)"
        )
        return exploded_df.selectExpr(
            "seq", "place + 1 AS pos", "uid", "mid", "sims[place] AS sim"
        )

    def explain(
        self, events_df: DataFrame, recents_df: DataFrame, seen_df: DataFrame
    ) -> DataFrame:
        """Return ``(seq, mid, n_up, n_down, base, boost, score)`` per event and scored candidate."""
        key_cols = ["uid", "rated"]
        triggers_df, distinct_df = _deduplicate_triggers(events_df)
        candidates_df = self._candidates(distinct_df, seen_df, key_cols).drop("sims")
        enriched_df = salted_join(
            candidates_df, packed(recents_df), ["uid"], counted_on=triggers_df
        )
        grouped_evidence = self._evidence(
            enriched_df.select(*key_cols, "recents", "mids"), key_cols
        ).groupBy(*key_cols)
        evidence_df = grouped_evidence.agg(
            F.expr("collect_list(struct(mid, n_up, n_down, base)) AS found")
        )
        return _with_score(
            salted_join(triggers_df, evidence_df, key_cols).select(
                "seq", F.inline("found")
            )
        )

    def replay(self, events_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
        """Return ``(seq, uid, recs)`` as of each event, using stored ratings and events so far."""
        events_df = in_parts(events_df.select("seq", "uid", "mid", "score"))
        seen_df = ratings_df.selectExpr("uid", "mid", "bigint(NULL) AS seq").union(
            events_df.select("uid", "mid", "seq")
        )
        histories = Histories.of(seen_df)
        seen_by_user_df = (
            histories.short(seen_df)
            .groupBy("uid")
            .agg(
                F.expr("collect_set(if(seq IS NULL, mid, NULL)) AS stored"),
                F.expr("collect_list(if(seq IS NULL, NULL, struct(seq, mid))) AS sent"),
            )
        )
        seen_expr = "concat(stored, filter(sent, event -> event.seq <= seq).mid)"
        triggers_df = histories.short(events_df.select("seq", "uid", "mid"))
        candidates_df = (
            self._listed(triggers_df, histories.lengths, few_per_user=True)
            .selectExpr("seq", "uid", "recs.mid AS listed")
            .join(seen_by_user_df.hint("merge"), "uid")
            .selectExpr("seq", self._first(f"array_except(listed, {seen_expr})"))
        )
        if histories.n_long:
            span_cols = ["uid", "mid", "part"]
            heavy_user_events_df = histories.long(events_df)
            candidate_pool_df = self._contenders(
                heavy_user_events_df,
                histories.long(seen_df),
                histories.lengths,
                span_cols,
            )
            unseen_expr = (
                "filter(contenders, c -> c.since IS NULL OR c.since > seq).other_mid"
            )
            joined_df = heavy_user_events_df.join(
                candidate_pool_df.hint("merge"), span_cols
            )
            candidates_df = candidates_df.union(
                joined_df.selectExpr("seq", self._first(unseen_expr))
            )
        recents_df = with_recents(events_df, ratings_df, self.n_recents).select(
            "seq", "recents"
        )
        enriched_df = repartition_for_compute(recents_df, ["seq"]).join(
            repartition_for_compute(candidates_df, ["seq"]).hint("merge"), "seq"
        )
        return self._ranked(events_df.select("seq", "uid", "mid"), enriched_df, ["seq"])

    def _first(self, unseen_expr: str) -> str:
        return f"slice({unseen_expr}, 1, {self.n_candidates}) AS mids"

    def _listed(
        self, triggers_df: DataFrame, lengths_df: DataFrame, few_per_user: bool
    ) -> DataFrame:
        """Add ``recs``, the neighbours that are potential candidates for each trigger."""
        if self.neighbours.longest <= 10 * self.n_candidates:
            return self.neighbours.attach(triggers_df)
        # Only seen movies are skipped, so the first n_candidates + n_seen entries are enough.
        join_fn = DataFrame.join if few_per_user else salted_join
        depth_expr = f"{self.n_candidates} + coalesce(n_seen, 0)"
        with_counts_df = join_fn(triggers_df, lengths_df, ["uid"], "left")
        return self.neighbours.attach(
            with_counts_df, depth_expr, counted_on=triggers_df
        ).drop("n_seen")

    def _neighbours(
        self, triggers_df: DataFrame, lengths_df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Return one row per trigger and potential candidate."""
        return explode_recs(
            self._listed(triggers_df, lengths_df, list(key_cols) == ["uid"])
        )

    def _candidates(
        self, triggers_df: DataFrame, seen_df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Return each trigger's key with its candidate ``mids`` and ``sims``, in rank order."""
        seen_df = seen_df.select("uid", "mid")
        one_per_user = list(key_cols) == ["uid"]
        if self.max_triggers <= BATCH_ROWS_PER_TASK.of(triggers_df.sparkSession):
            return self._candidates_one_by_one(
                triggers_df, seen_df, history_lengths(seen_df), key_cols
            )

        histories = Histories.of(seen_df)
        seen_by_user_df = (
            histories.short(seen_df)
            .groupBy("uid")
            .agg(F.collect_set("mid").alias("seen"))
        )
        light_user_triggers_df = histories.short(triggers_df)
        neighbours_df = self._listed(
            light_user_triggers_df, histories.lengths, one_per_user
        )
        neighbours_df = neighbours_df.selectExpr(
            *key_cols, "recs.mid AS listed", "recs.score AS scores"
        )
        if one_per_user:
            joined_df = neighbours_df.join(seen_by_user_df.hint("merge"), "uid", "left")
        else:
            joined_df = salted_join(
                neighbours_df,
                seen_by_user_df,
                ["uid"],
                "left",
                counted_on=light_user_triggers_df,
            )
        mids_expr = self._first("array_except(listed, coalesce(seen, array()))")
        sims_expr = (
            "transform(mids, mid -> scores[array_position(listed, mid) - 1]) AS sims"
        )
        candidates_df = joined_df.selectExpr("*", mids_expr).selectExpr(
            *key_cols, "mids", sims_expr
        )
        if not histories.n_long:
            return candidates_df
        triggers_df = histories.long(triggers_df)
        seen_df = histories.long(seen_df)
        return candidates_df.union(
            self._candidates_one_by_one(
                triggers_df, seen_df, histories.lengths, key_cols
            )
        )

    def _candidates_one_by_one(
        self,
        triggers_df: DataFrame,
        seen_df: DataFrame,
        lengths_df: DataFrame,
        key_cols: Sequence[str],
    ) -> DataFrame:
        """Compute :meth:`_candidates` with an anti join, which supports histories of any length.

        Shuffles one row per neighbour.
        """
        seen_pairs_df = seen_df.selectExpr(
            "uid AS seen_uid", "mid AS seen_mid"
        ).distinct()
        unseen_df = self._neighbours(triggers_df, lengths_df, key_cols).join(
            seen_pairs_df, F.expr(_IS_SEEN), "left_anti"
        )
        return (
            top_k(unseen_df, key_cols, ["rank"], self.n_candidates)
            .groupBy(*key_cols)
            .agg(
                F.expr("sort_array(collect_list(struct(pos, other_mid, sim))) AS best")
            )
            .selectExpr(*key_cols, "best.other_mid AS mids", "best.sim AS sims")
        )

    def _contenders(
        self,
        events_df: DataFrame,
        seen_df: DataFrame,
        lengths_df: DataFrame,
        span_cols: Sequence[str],
    ) -> DataFrame:
        """Build the candidate pool for each span, a group of events sharing ``span_cols``.

        The pool holds neighbours unseen at the span's first event, and is truncated once
        ``n_candidates`` of them remain unseen after its last. Each list is therefore scanned once
        per span, no matter how often the user rates that movie.
        """
        seq_bounds = F.min("seq").alias("first"), F.max("seq").alias("last")
        spans_df = (
            repartition_for_compute(events_df, span_cols)
            .groupBy(*span_cols)
            .agg(*seq_bounds)
        )
        preceding_window = (
            Window.partitionBy(*span_cols)
            .orderBy("rank")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            self._neighbours(spans_df, lengths_df, span_cols)
            .join(_get_first_seen_seq(seen_df), F.expr(_IS_SEEN), "left")
            .filter("seen_uid IS NULL OR since > first")
            .withColumn(
                "lasting",
                F.expr("count_if(since IS NULL OR since > last)").over(
                    preceding_window
                ),
            )
            .filter(f"lasting < {self.n_candidates}")
            .groupBy(*span_cols)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(rank, other_mid, since))) AS contenders"
                )
            )
        )

    def _evidence(self, candidates_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Aggregate each candidate's evidence from ``recents``, dropping candidates with none."""
        pairs_df = self.neighbours.against(
            candidates_df, "recents", self.evidence_above
        )
        if self.neighbours.is_shuffled:
            # Each trigger has few pairs, so partition by trigger and reuse that shuffle for both
            # the per-candidate and the per-trigger aggregation.
            pairs_df = pairs_df.repartition(*key_cols)
        return pairs_df.groupBy(*key_cols, "mid").agg(
            F.expr(f"int(count_if(rating > {self.like_above!r}D)) AS n_up"),
            F.expr(f"int(count_if(rating <= {self.like_above!r}D)) AS n_down"),
            F.expr("avg(sim * rating) AS base"),
        )

    def _ranked(
        self, triggers_df: DataFrame, candidates_df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        recs_df = collect_recs(
            _with_score(self._evidence(candidates_df, key_cols)),
            key_cols,
            score_sort_order(),
        )
        joined_df = triggers_df.drop("mid").join(
            recs_df.hint("merge"), list(key_cols), "left"
        )
        return joined_df.withColumn("recs", empty_if_null("recs"))


def compute_recent_similarities(
    events_df: DataFrame, recents_df: DataFrame, neighbours: Neighbours
) -> DataFrame:
    """Look up the similarity of each event's movie to the user's recently rated movies.

    Returns ``(seq, pos, mid, other_mid, sim)``.
    """
    recents_by_user_df = recents_df.groupBy("uid").agg(
        F.expr("collect_list(struct(pos, mid AS other_mid)) AS r")
    )
    events_df = checkpoint_eagerly(events_df.select("seq", "uid", "mid"))
    similarities_df = neighbours.against(
        salted_join(events_df, recents_by_user_df, ["uid"]), "r"
    )
    return similarities_df.select("seq", "pos", "mid", "other_mid", "sim")


def _with_score(evidence_df: DataFrame) -> DataFrame:
    boosted_df = evidence_df.withColumn("boost", log_boost("n_up", "n_down"))
    return boosted_df.withColumn("score", F.expr("base + boost"))


def _deduplicate_triggers(events_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(seq, uid, rated)`` events and their distinct pairs, to compute each pair once."""
    triggers_df = checkpoint_eagerly(events_df.selectExpr("seq", "uid", "mid AS rated"))
    # With the same key order, Spark would eliminate the second shuffle and coalesce its partitions.
    pairs_df = repartition_for_compute(
        triggers_df.select("rated", "uid").distinct(), ["uid", "rated"]
    )
    return triggers_df, pairs_df.selectExpr("*", "rated AS mid")


def _get_first_seen_seq(seen_df: DataFrame) -> DataFrame:
    """Return the first ``seq`` of each user-movie pair, or null if it was seen before any event."""
    grouped_pairs = seen_df.groupBy(
        F.expr("uid AS seen_uid"), F.expr("mid AS seen_mid")
    )
    return grouped_pairs.agg(F.expr("if(any(seq IS NULL), NULL, min(seq)) AS since"))
