"""Matrix factorisation by alternating least squares (Zhou et al., 2008), on the DataFrame API.

Ratings are partitioned once by user and once by movie, into bounded-size blocks that are not
shuffled again. Each half-step sends one copy of a vector to every block that needs it, and solves
each block in its own task. Fewer blocks mean less replication, so each side uses only as many as
it needs to fit a block's vectors in task memory. When the shuffle would be large and every block
needs a large fraction of the vectors anyway, the vectors are materialised once instead, and each
block reads the ones it needs directly from that table.

The ``pyspark.ml`` estimator is unsuitable: it supports only 32-bit ids, cannot warm-start from
existing vectors, and processes all ratings of a hot user or movie in a single task.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import count
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from matinee.functions.numbers import uniform_sql
from matinee.operators.joins import ROW_BYTES, broadcast_or_salted_join
from matinee.operators.least_squares import Hyperparameters, Solver
from matinee.operators.statistics import filter_finite_scores
from matinee.operators.vectors import Vectors
from matinee.session import (
    BLOCK_RATINGS,
    TRAINING_COPY_BYTES,
    TRAINING_SHUFFLE_BYTES,
    get_parallelism,
    bind_to_session,
    clone_session,
)
from matinee.sources.scratch import (
    SHUFFLE_CLEANUP_SETTINGS,
    cached,
    checkpoint_and_count,
    checkpoint_eagerly,
    write_and_observe,
    stored,
    work_folder,
)

ITERATIONS = 5
SEED = 42

_MAX_LINEAGE_STEPS = 10
# Upper bound on the expected size of the vectors sent to one block.
_BLOCK_VECTOR_BYTES = 256 << 20
_MAX_SHARD_PAIRS = 62_500
# Maximum ratio of the vectors a block reads to the vectors it needs.
_MAX_READ_AMPLIFICATION = 6

# Applied to a cloned session, so that concurrent queries keep their own settings.
_ITERATION_CONF = {
    # Blocks are partitioned explicitly, so AQE is not needed and half-steps run as one job.
    "spark.sql.adaptive.enabled": "false",
    # Shuffle files written before a checkpoint are never read again and would accumulate on disk.
    **SHUFFLE_CLEANUP_SETTINGS,
}


@dataclass(frozen=True)
class Factors:
    """An ALS model. The predicted rating is the dot product of a user and a movie vector."""

    users: Vectors
    movies: Vectors


def fit(
    ratings: DataFrame,
    model: Hyperparameters = Hyperparameters(),
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> Factors:
    """Fit all finite scores from seeded random vectors. Both outputs include ``n_ratings``."""
    return _fit_from_random(ratings, Solver([model]), iterations, seed)


def fit_multiple(
    ratings: DataFrame,
    models: Sequence[Hyperparameters],
    iterations: int,
    seed: int = SEED,
) -> Factors:
    """Fit several models in shared passes, concatenating their factors into one vector per id.

    Vectors use single precision, which halves the shuffle size of each half-step. Models of equal
    rank run in parallel lanes that share the cores. Each lane therefore has fewer, larger blocks
    and replicates its factors less.
    """
    n_lanes = math.gcd(*Counter(model.n_factors for model in models).values())
    if n_lanes == 1:
        return _fit_from_random(
            ratings, Solver(models, single_precision=True), iterations, seed
        )
    solver = Solver(sorted(models), single_precision=True, n_lanes=n_lanes)
    lane_factors = _fit_from_random(ratings, solver, iterations, seed)
    return Factors(
        *(
            _concat_lane_vectors(side, solver, models)
            for side in (lane_factors.users, lane_factors.movies)
        )
    )


def refit(
    ratings: DataFrame,
    movies: Vectors,
    reg: float = Hyperparameters.reg,
    iterations: int = ITERATIONS,
) -> Factors:
    """Fit the ratings of the given movies, warm-starting from their vectors."""
    solver = Solver([Hyperparameters(movies.size, reg)])
    with work_folder(ratings.sparkSession) as scratch_dir:
        pairs = _RatingPairs.of(
            _filter_ratings_by_movies(ratings, movies), solver, scratch_dir
        )
        return _run_als_iterations(
            pairs, pairs.movie_readers().join(movies.table, "id"), solver, iterations
        )


def fold_in(
    ratings: DataFrame, movies: Vectors, reg: float = Hyperparameters.reg
) -> DataFrame:
    """Solve the user vectors with movie vectors fixed. Return ``(uid, n_ratings, features)``."""
    solver = Solver([Hyperparameters(movies.size, reg)])
    pairs = _RatingPairs.of(_filter_ratings_by_movies(ratings, movies), solver)
    users = pairs.side("uid", "mid").solve(
        pairs.movie_readers().join(movies.table, "id"), solver
    )
    return users.selectExpr("id AS uid", "n_ratings", "features")


@dataclass(frozen=True)
class _RatingBlocks:
    """Ratings partitioned into blocks by user or movie, with one row per id or hot-id shard.

    The ``readers`` column lists the blocks on the other side that need the row's vector.
    """

    rows: DataFrame
    n_tasks: int
    has_shards: bool
    delivered_bytes: float

    def solve(self, fixed_factors: DataFrame, solver: Solver) -> DataFrame:
        """Run one half-step. Input and output are both ``(id, n_ratings, readers, features)``."""
        solved = self._solve_blocks(fixed_factors, solver, F.lit(True))
        # The plan stays linear, so it needs no checkpoint. This shuffles each vector once more,
        # which is cheap compared with replicating it to every block that reads it.
        return self._solve_shards(solved, solver) if self.has_shards else solved

    def waves(self) -> list[Column]:
        """Return a predicate per batch of blocks, sized to bound the shuffle and use all cores."""
        spark = self.rows.sparkSession
        batch_fraction = TRAINING_SHUFFLE_BYTES.of(spark) / max(1, self.delivered_bytes)
        batch_size = get_parallelism(spark) * max(
            1, int(batch_fraction * self.n_tasks / get_parallelism(spark))
        )
        starts = range(0, self.n_tasks, batch_size)
        return [
            F.col("block").between(start, start + batch_size - 1) for start in starts
        ]

    def needs_stored_partners(self) -> bool:
        """Return whether a half-step scans the other side's vectors more than once."""
        return len(self.waves()) > 1

    def solve_in_waves(
        self, fixed_factors: DataFrame, solver: Solver, scratch_dir: str
    ) -> DataFrame:
        """Run :meth:`solve` to disk in batches, freeing shuffle files between batches."""
        batches = (
            self._solve_blocks(fixed_factors, solver, block_filter)
            for block_filter in self.waves()
        )
        solved = reduce(
            DataFrame.union, (stored(batch, scratch_dir) for batch in batches)
        )
        unsharded_factors = solved.filter("equations IS NULL").drop(
            "block", "equations"
        )
        if not self.has_shards:
            return unsharded_factors
        hot_factors = self._solve_shards(solved.filter("equations IS NOT NULL"), solver)
        return unsharded_factors.union(stored(hot_factors, scratch_dir))

    def _solve_blocks(
        self, fixed_factors: DataFrame, solver: Solver, block_filter: Column
    ) -> DataFrame:
        replicated = fixed_factors.selectExpr(
            "explode(readers) AS block", "id", "features"
        ).filter(block_filter)
        return (
            self.rows.filter(block_filter)
            .groupBy("block")
            .cogroup(replicated.repartitionById(self.n_tasks, "block").groupBy("block"))
            .applyInArrow(
                lambda block, vectors: solver.solve_block(block, vectors),
                _block_schema(solver),
            )
        )

    def _solve_shards(self, solved: DataFrame, solver: Solver) -> DataFrame:
        lane = F.col("block") % solver.n_lanes
        by_id = solved.repartition(self.n_tasks, "id").sortWithinPartitions(
            "id", lane, "block"
        )
        return by_id.mapInArrow(solver.solve_shards, _solved_schema(solver))


class _DirectReadRatingBlocks(_RatingBlocks):
    """Rating blocks that read vectors from the materialised table instead of shuffling copies.

    There is one row per block, with the block's ratings serialised in ``content``.
    """

    @classmethod
    def of(cls, side: _RatingBlocks, scratch_dir: str) -> Self:
        blocks = side.rows.groupBy("block").applyInArrow(
            _serialize_block, "block INT, content BINARY"
        )
        df = stored(blocks, scratch_dir).repartitionById(side.n_tasks, "block")
        return cls(df, side.n_tasks, side.has_shards, delivered_bytes=0)

    def waves(self) -> list[Column]:
        return [F.lit(True)]

    def needs_stored_partners(self) -> bool:
        return True

    def _solve_blocks(
        self, fixed_factors: DataFrame, solver: Solver, block_filter: Column
    ) -> DataFrame:
        def solve_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if input_batches := list(batches):
                table = pa.Table.from_batches(input_batches)
                content_idx = table["content"].is_valid().index(True).as_py()
                block = pa.ipc.open_stream(
                    table["content"][content_idx].as_buffer()
                ).read_all()
                vectors = pa.concat_tables(
                    [table[:content_idx], table[content_idx + 1 :]]
                )
                yield from solver.solve_block(block, vectors).to_batches()

        # Join the content to a single placeholder row, to avoid duplicating it on every vector row.
        placeholder = fixed_factors.sparkSession.range(1, numPartitions=1).selectExpr(
            "bigint(NULL) AS id"
        )
        vector_rows = placeholder.unionByName(
            fixed_factors, allowMissingColumns=True
        ).coalesce(1)
        block_rows = self.rows.filter(block_filter).selectExpr(
            "block", "stack(2, true, content, false, NULL) AS (has_content, content)"
        )
        join_condition = F.expr(
            "if(has_content, readers IS NULL, array_contains(readers, block))"
        )
        joined = vector_rows.join(
            block_rows.hint("shuffle_replicate_nl"), join_condition
        )
        return joined.select("id", "features", "content").mapInArrow(
            solve_partition, _block_schema(solver)
        )


def _serialize_block(block: pa.Table) -> pa.Table:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_table(block.combine_chunks())
    return pa.table(
        {"block": block["block"][:1], "content": [sink.getvalue().to_pybytes()]}
    )


def _solved_schema(solver: Solver) -> str:
    return f"id BIGINT, n_ratings BIGINT, readers ARRAY<INT>, features {solver.vector_type}"


def _block_schema(solver: Solver) -> str:
    return f"{_solved_schema(solver)}, block INT, equations ARRAY<DOUBLE>"


@dataclass(frozen=True)
class _BlockLayout:
    """One side's block count, hot id count and total vector bytes received per half-step.

    ``partner_bytes`` is the size of those vectors before replication.
    """

    n_blocks: int
    n_hot: int
    delivered_bytes: float
    partner_bytes: int

    def suits_reading(self, spark: SparkSession) -> bool:
        return (
            self.delivered_bytes > TRAINING_COPY_BYTES.of(spark)
            and self.partner_bytes <= TRAINING_SHUFFLE_BYTES.of(spark)
            and self.n_blocks * self.partner_bytes
            <= _MAX_READ_AMPLIFICATION * self.delivered_bytes
        )


@dataclass(frozen=True)
class _RatingPairs:
    """Distinct user-movie pairs with their score ``count`` and ``total``, and both block ids.

    Each pair is replicated once per solver ``lane``.
    """

    rows: DataFrame
    layouts: dict[str, _BlockLayout]
    typical_score: float

    @classmethod
    def of(
        cls, ratings: DataFrame, solver: Solver, scratch_dir: str | None = None
    ) -> Self:
        spark = ratings.sparkSession
        agg_session = clone_session(spark, SHUFFLE_CLEANUP_SETTINGS)
        by_pair = bind_to_session(agg_session, filter_finite_scores(ratings)).groupBy(
            "uid", "mid"
        )
        df, metrics = write_and_observe(
            by_pair.agg(F.count("*").alias("count"), F.sum("score").alias("total")),
            scratch_dir,
            pairs=F.count("*"),
            typical_score=F.expr(
                "coalesce(nullif(round(avg(abs(total) / count), 1), 0), 1)"
            ),
        )
        block_size = BLOCK_RATINGS.of(spark)
        n_cores = get_parallelism(spark)
        max_vectors = _BLOCK_VECTOR_BYTES // solver.vector_bytes
        shard_size = min(math.ceil(min(block_size, max_vectors) / 4), _MAX_SHARD_PAIRS)
        hot_ids, histograms = _compute_degree_stats(df, shard_size)
        df = bind_to_session(spark, df)
        hot_ids = bind_to_session(spark, hot_ids)

        layouts, n_lanes = {}, solver.n_lanes
        df = df.withColumn("lane", F.explode(F.lit(list(range(n_lanes)))))
        for key, partner_key in (("uid", "mid"), ("mid", "uid")):
            for n_blocks in _candidate_block_counts(n_cores, n_lanes):
                n_copies = _estimate_shuffled_vectors(histograms[partner_key], n_blocks)
                if n_blocks >= max(
                    metrics["pairs"] / block_size, n_copies / max_vectors
                ):
                    break
            n_hot = sum(degree_bin.n_hot for degree_bin in histograms[key])
            n_partners = sum(degree_bin.n_ids for degree_bin in histograms[partner_key])
            bytes_per_id = n_lanes * solver.vector_bytes
            layouts[key] = _BlockLayout(
                n_lanes * n_blocks,
                n_hot,
                n_copies * bytes_per_id,
                n_partners * bytes_per_id,
            )

            shards_col = f"{key}_shards"
            if n_hot:
                shard_counts = (
                    hot_ids.filter(f"side = '{key}'")
                    .select("id", "shards")
                    .toDF(key, shards_col)
                )
                df = broadcast_or_salted_join(
                    df, shard_counts, [key], "left", lookup_bytes=n_hot * ROW_BYTES
                )
                df = df.fillna({shards_col: 1})
            else:
                df = df.withColumn(shards_col, F.lit(1))
            block_sql = f"int(pmod(hash({key}) + pmod(xxhash64({partner_key}), {shards_col}), {n_blocks}))"
            df = df.withColumn(
                f"{key}_block", F.expr(f"{block_sql} * {n_lanes} + lane")
            )
        return cls(df, layouts, metrics["typical_score"])

    def side(self, key: str, partner_key: str) -> _RatingBlocks:
        layout = self.layouts[key]
        df = (
            self.rows.selectExpr(
                f"{key}_block AS block",
                f"{key} AS id",
                f"{key}_shards > 1 AS is_shard",
                f"{partner_key}_block AS reader",
                f"struct({partner_key} AS partner, count, total) AS pair",
            )
            .repartitionById(layout.n_blocks, "block")
            .groupBy("block", "id", "is_shard")
            .agg(
                F.expr("sum(pair.count) AS n_ratings"),
                F.expr("collect_set(reader) AS readers"),
                F.expr("sort_array(collect_list(pair)) AS pairs"),
            )
            .selectExpr(
                "* EXCEPT (pairs)",
                "pairs.partner AS partners",
                "pairs.count AS counts",
                "pairs.total AS totals",
            )
            .sortWithinPartitions("block", "id")
        )
        return _RatingBlocks(
            df, layout.n_blocks, layout.n_hot > 0, layout.delivered_bytes
        )

    def movie_readers(self) -> DataFrame:
        """Return ``(id, readers)``, listing the user blocks that need each movie's vector."""
        by_movie = self.rows.groupBy(F.expr("mid AS id"), "lane")
        return by_movie.agg(F.collect_set("uid_block").alias("readers")).drop("lane")


def _compute_degree_stats(
    pairs: DataFrame, shard_size: int
) -> tuple[DataFrame, dict[str, list[Row]]]:
    """Return ``(side, id, shards)`` for the hot ids that need sharding, and a histogram per side.

    Each histogram counts ids by degree (number of partners), with four bins per power of two.
    """
    endpoints = pairs.selectExpr("explode(map('uid', uid, 'mid', mid)) AS (side, id)")
    degrees = checkpoint_eagerly(endpoints.groupBy("side", "id").count())
    bins = (
        degrees.groupBy("side", F.expr("floor(4 * log2(count))"))
        .agg(
            F.expr("count(*) AS n_ids"),
            F.expr("avg(count) AS n_partners"),
            F.expr(f"count_if(count > {shard_size}) AS n_hot"),
        )
        .collect()
    )
    shard_counts = degrees.selectExpr(
        "side", "id", f"ceil(count / {shard_size}) AS shards"
    )
    histograms = {
        side: sorted(row for row in bins if row.side == side) for side in ("uid", "mid")
    }
    return shard_counts.filter("shards > 1"), histograms


def _candidate_block_counts(n_cores: int, n_lanes: int) -> Iterator[int]:
    """Yield, in ascending order, the per-lane block counts that keep nearly all cores busy."""
    return (
        slots // n_lanes
        for slots in count(n_cores, n_cores)
        if slots % n_lanes <= slots / 10
    )


def _estimate_shuffled_vectors(histogram: Sequence[Row], n_blocks: int) -> float:
    """Estimate how many vector copies a side sends when the other side has ``n_blocks`` blocks."""
    miss_prob = 1 - 1 / n_blocks
    return sum(
        row.n_ids * n_blocks * (1 - miss_prob**row.n_partners) for row in histogram
    )


def _filter_ratings_by_movies(ratings: DataFrame, movies: Vectors) -> DataFrame:
    return movies.ids("mid").joined_to(ratings.select("uid", "mid", "score"))


def _fit_from_random(
    ratings: DataFrame, solver: Solver, iterations: int, seed: int
) -> Factors:
    with work_folder(ratings.sparkSession) as scratch_dir:
        pairs = _RatingPairs.of(ratings, solver, scratch_dir)
        features = _random_vector(solver, pairs.typical_score, seed)
        initial_factors = pairs.movie_readers().withColumn("features", features)
        return _run_als_iterations(pairs, initial_factors, solver, iterations)


def _concat_lane_vectors(
    vectors: Vectors, solver: Solver, models: Sequence[Hyperparameters]
) -> Vectors:
    """Concatenate each id's per-lane vectors, with the factors in the order of ``models``."""
    slices = {
        model: f"slice(lanes[{lane}].features, {span.start + 1}, {model.n_factors})"
        for lane in range(solver.n_lanes)
        for model, span in solver.spans(lane)
    }
    df = (
        vectors.table.groupBy("id", "n_ratings")
        .agg(F.expr("sort_array(collect_list(struct(lane, features))) AS lanes"))
        .selectExpr(
            "id",
            "n_ratings",
            f"concat({', '.join(map(slices.get, models))}) AS features",
        )
    )
    return Vectors(df, vectors.size * solver.n_lanes, vectors.count // solver.n_lanes)


def _random_vector(solver: Solver, typical_score: float, seed: int) -> Column:
    """Build a positive random vector from ``seed`` and ``id``, scaled to predict a typical score.

    Scores are not mean-centred. Splitting their magnitude evenly between the two sides lets the
    few iterations fit preferences, and predicts held-out ratings better than unit initialisation.
    """
    jitter = f"(0.5 + {uniform_sql(seed, 'id', 'factor')})"
    factor_exprs = [
        f"transform(sequence(1, {n_factors}), factor -> {jitter} * sqrt({typical_score}D / {n_factors}))"
        for n_factors in (model.n_factors for model, _ in solver.spans())
    ]
    return F.expr(f"CAST(concat({', '.join(factor_exprs)}) AS {solver.vector_type})")


@contextmanager
def _cache_rating_blocks(pairs: _RatingPairs) -> Iterator[list[_RatingBlocks]]:
    spark, sides = pairs.rows.sparkSession, []
    with ExitStack() as stack:
        for key, partner_key in (("uid", "mid"), ("mid", "uid")):
            side = pairs.side(key, partner_key)
            if pairs.layouts[key].suits_reading(spark):
                side = _DirectReadRatingBlocks.of(
                    side, stack.enter_context(work_folder(spark))
                )
            sides.append(replace(side, rows=stack.enter_context(cached(side.rows))))
        yield sides


def _run_als_iterations(
    pairs: _RatingPairs, movies: DataFrame, solver: Solver, iterations: int
) -> Factors:
    """Solve the user factors and then the movie factors, ``iterations`` times."""
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    spark = pairs.rows.sparkSession
    train_session = clone_session(spark, _ITERATION_CONF)
    pairs, movies = replace(
        pairs, rows=bind_to_session(train_session, pairs.rows)
    ), bind_to_session(train_session, movies)
    packed_solver = replace(solver, packed=True)
    max_shuffle_bytes = TRAINING_SHUFFLE_BYTES.of(spark)
    with _cache_rating_blocks(pairs) as (
        by_user,
        by_movie,
    ), ExitStack() as checkpoint_stack:
        checkpoint_each_step = any(
            side.needs_stored_partners() for side in (by_user, by_movie)
        )

        def rotate_checkpoint(write_fn: Callable[[str], DataFrame]) -> DataFrame:
            # Release the previous checkpoint as soon as the new one is fully written.
            with checkpoint_stack.pop_all():
                return write_fn(
                    checkpoint_stack.enter_context(work_folder(train_session))
                )

        def run_half_step(
            side: _RatingBlocks, fixed_factors: DataFrame, solver: Solver
        ) -> DataFrame:
            if checkpoint_each_step:
                return rotate_checkpoint(
                    partial(side.solve_in_waves, fixed_factors, solver)
                )
            return side.solve(fixed_factors, solver)

        vectors, step_bytes = (
            rotate_checkpoint(partial(stored, movies))
            if checkpoint_each_step
            else movies
        ), []
        for side in (by_user, by_movie) * (iterations - 1):
            vectors = run_half_step(side, vectors, packed_solver).select(
                "id", "readers", "features"
            )
            if not checkpoint_each_step:
                step_bytes.append(side.delivered_bytes)
            if (
                len(step_bytes) == _MAX_LINEAGE_STEPS
                or sum(step_bytes) > max_shuffle_bytes
            ):
                vectors, step_bytes = rotate_checkpoint(partial(stored, vectors)), []
        vectors = run_half_step(by_user, vectors, solver)
        users, n_users = checkpoint_and_count(vectors)
        vectors = run_half_step(
            by_movie, vectors if checkpoint_each_step else users, solver
        )
        movies, n_movies = checkpoint_and_count(vectors)
    columns = ["id", "n_ratings", "features"]
    if solver.n_lanes > 1:
        columns.append(f"readers[0] % {solver.n_lanes} AS lane")
    users, movies = (
        bind_to_session(spark, side.selectExpr(*columns)) for side in (users, movies)
    )
    return Factors(
        Vectors(users, solver.size, n_users), Vectors(movies, solver.size, n_movies)
    )
