"""Exact similarity search by dot product or cosine, without materializing a row per pair.

Queries and items are hash-partitioned into blocks of bounded size. For each pair of blocks, a task
holds the queries in memory and streams the items, computing the matrix product one tile at a time.
It emits only the best matches. Nothing is broadcast, and there are no hot keys because blocks are
assigned by id.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.numbers import round_score
from matinee.operators.ranking import score_sort_order, collect_recs, top_k
from matinee.operators.tile import (
    MatchCriteria,
    Tile,
    compute_top_k_lists,
    attach_exclusions,
)
from matinee.operators.vectors import Vectors, fill_null_lists
from matinee.schemas import RECS
from matinee.session import TILE_VECTORS, get_parallelism

LIST_LENGTH = 20
NEIGHBOUR_SIMILARITY = 0.6

_MAX_TASKS_PER_CORE = 64
# Block sizes in tiles. Only queries are held in memory, so item blocks can be much larger.
_QUERY_TILES = 4
_ITEM_TILES = 16
_QUERY_BLOCK = "pmod(xxhash64(id), query_blocks) AS query_block"

SearchStrategy = Callable[[Tile], Iterator[pa.RecordBatch]]


def block_sizes(spark: SparkSession) -> tuple[int, int]:
    """Return the maximum number of vectors per query block and per item block."""
    tile_size = TILE_VECTORS.of(spark)
    return _QUERY_TILES * tile_size, _ITEM_TILES * tile_size


def prediction_criteria(limit: int = LIST_LENGTH) -> MatchCriteria:
    """Return criteria that select a user's top movies by positive predicted rating."""
    return MatchCriteria(0.0, limit)


def neighbour_criteria(
    limit: int | None = None, above: float = NEIGHBOUR_SIMILARITY
) -> MatchCriteria:
    """Return criteria that select a movie's nearest neighbours, excluding itself."""
    return MatchCriteria(above, limit, cosine=True, skip_self=True)


def recommend(
    users: Vectors,
    movies: Vectors,
    limit: int = LIST_LENGTH,
    rated: DataFrame | None = None,
) -> DataFrame:
    """Return top predictions as ``(uid, recs)``, excluding ``(uid, mid)`` pairs in ``rated``."""
    excluded_df = None if rated is None else rated.selectExpr("uid AS id", "mid")
    return search(
        users, movies, prediction_criteria(limit), excluded_df
    ).withColumnRenamed("id", "uid")


def find_similar_movies(
    movies: Vectors, limit: int | None = None, above: float = NEIGHBOUR_SIMILARITY
) -> DataFrame:
    """Return neighbours by cosine similarity as ``(mid, recs)``, up to ``limit`` each if set."""
    criteria = neighbour_criteria(limit, above)
    if movies.count > TILE_VECTORS.of(movies.table.sparkSession):
        lists_df = _search_symmetric(movies.nonzero(), criteria)
    else:
        lists_df = search(movies, movies, criteria)
    return lists_df.withColumnRenamed("id", "mid")


def search(
    queries: Vectors,
    items: Vectors,
    criteria: MatchCriteria,
    excluded_df: DataFrame | None = None,
) -> DataFrame:
    """Return ``(id, recs)`` per matched query, skipping ``(id, mid)`` pairs in ``excluded_df``."""
    spark = queries.table.sparkSession
    if criteria.cosine or criteria.above >= 0:
        queries = queries.nonzero()
        items = items.nonzero()
    query_block_size, item_block_size = block_sizes(spark)
    if criteria.limit is not None and queries.count * criteria.limit < items.count:
        # Replicating a few queries and their results per core is cheaper than replicating items.
        items_per_core = math.ceil(items.count / get_parallelism(spark))
        item_block_size = min(
            item_block_size, max(items_per_core, TILE_VECTORS.of(spark))
        )
    n_item_blocks = max(1, math.ceil(items.count / item_block_size))
    n_query_blocks = math.ceil(
        max(queries.count / query_block_size, get_parallelism(spark) / n_item_blocks)
    )
    grid_exprs = [
        "0 AS shard",
        f"{n_query_blocks} AS query_blocks",
        f"{n_item_blocks} AS item_blocks",
    ]

    queries_df = replicate_queries_to_tiles(
        queries.table.selectExpr("id", "features", *grid_exprs)
    )
    if excluded_df is not None:
        # Attach exclusions inside the task, as a join would shuffle the replicated queries again.
        cast_exclusions_df = excluded_df.withColumn(
            "id", F.col("id").try_cast(queries_df.schema["id"].dataType)
        )
        block_exclusions_df = _group_exclusions_by_block(
            cast_exclusions_df.dropna(subset="id"), items, n_item_blocks
        )
        block_exclusions_df = block_exclusions_df.selectExpr(
            "*", *grid_exprs
        ).selectExpr("*", "true AS is_query", _QUERY_BLOCK)
        block_exclusions_df = block_exclusions_df.withColumn("features", F.array())
        queries_df = queries_df.unionByName(
            block_exclusions_df, allowMissingColumns=True
        )
    items_df = replicate_items_to_tiles(
        items.table.selectExpr("id", "features", *grid_exprs)
    )
    lists_df = search_tiles(
        queries_df, items_df, criteria, items.size, n_query_blocks * n_item_blocks
    )
    items_per_list = (
        TILE_VECTORS.of(spark) if criteria.limit is None else item_block_size
    )
    return (
        lists_df
        if items.count <= items_per_list
        else merge_lists(lists_df, criteria.limit)
    )


def replicate_queries_to_tiles(queries_df: DataFrame) -> DataFrame:
    """Replicate each query across its row of the shard's ``query_blocks x item_blocks`` grid."""
    return queries_df.selectExpr(
        "*",
        "true AS is_query",
        _QUERY_BLOCK,
        "explode(sequence(0L, item_blocks - 1)) AS item_block",
    )


def replicate_items_to_tiles(items_df: DataFrame) -> DataFrame:
    """Replicate each item across its column of the shard's grid."""
    return items_df.selectExpr(
        "*",
        "false AS is_query",
        "explode(sequence(0L, query_blocks - 1)) AS query_block",
        "pmod(xxhash64(id), item_blocks) AS item_block",
    )


def search_tiles(
    queries_df: DataFrame,
    items_df: DataFrame,
    criteria: MatchCriteria,
    vector_size: int,
    n_tasks: int,
    strategy: SearchStrategy | None = None,
) -> DataFrame:
    """Return each query's partial ``(id, recs)``: one per item block if limited, else per tile.

    ``strategy`` overrides the default per-tile search.
    """
    n_tasks = min(
        n_tasks, _MAX_TASKS_PER_CORE * get_parallelism(queries_df.sparkSession)
    )
    tile_size = TILE_VECTORS.of(queries_df.sparkSession)
    has_exclusions = "excluded" in queries_df.columns

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_batches = attach_exclusions(batches) if has_exclusions else batches
        tiles = Tile.stack(input_batches, criteria, vector_size, tile_size)
        if strategy is None and criteria.limit is not None:
            yield from compute_top_k_lists(tiles, criteria)
        else:
            for _, tile in tiles:
                yield from (strategy or Tile.search)(tile)
        pa.default_memory_pool().release_unused()

    return (
        fill_null_lists(
            queries_df.unionByName(items_df, allowMissingColumns=True), "excluded"
        )
        .selectExpr(
            "* EXCEPT (query_block, query_blocks, item_block, item_blocks)",
            "query_block * item_blocks + item_block AS tile",
            f"int((shard * query_blocks + tile) % {n_tasks}) AS task",
        )
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions(
            "task", "shard", "tile", F.desc("is_query"), "id", F.size("features")
        )
        .groupBy("task", "shard", "tile")
        .applyInArrow(search_blocks, f"id BIGINT, recs {RECS}")
    )


def merge_lists(lists_df: DataFrame, limit: int | None) -> DataFrame:
    """Merge each query's partial results from different tiles into one ranked list."""
    if limit is not None:
        entries_df = lists_df.selectExpr("id", "inline(recs)")
        return collect_recs(
            top_k(entries_df, ["id"], score_sort_order(), limit), ["id"]
        )

    def add_sort_key(entry: Column) -> Column:
        return F.struct((-round_score(entry.score)).alias("key"), entry.alias("entry"))

    # Shuffle whole lists, so the sort only has to merge presorted runs.
    entries_df = F.transform(F.flatten(F.collect_list("recs")), add_sort_key)
    return lists_df.groupBy("id").agg(F.sort_array(entries_df).entry.alias("recs"))


def _search_symmetric(vectors: Vectors, criteria: MatchCriteria) -> DataFrame:
    """Search a table against itself, computing each block pair once for both directions."""
    spark = vectors.table.sparkSession
    min_blocks = max(
        math.ceil(vectors.count / block_sizes(spark)[0]),
        math.isqrt(2 * get_parallelism(spark)),
    )

    def estimate_runtime(n_blocks: int) -> float:
        return (
            math.ceil(math.comb(n_blocks + 1, 2) / get_parallelism(spark)) / n_blocks**2
        )

    n_blocks = min(min_blocks, min_blocks + 1, key=estimate_runtime)
    grid_exprs = [
        "0 AS shard",
        f"{n_blocks} AS query_blocks",
        f"{n_blocks} AS item_blocks",
    ]
    vectors_df = vectors.table.selectExpr("id", "features", *grid_exprs)
    off_diagonal_expr = "query_block < item_block AS twice"
    queries_df, items_df = (
        tiles_df.filter("query_block <= item_block").selectExpr("*", off_diagonal_expr)
        for tiles_df in (
            replicate_queries_to_tiles(vectors_df),
            replicate_items_to_tiles(vectors_df),
        )
    )

    def find_all_matches(tile: Tile) -> Iterator[pa.RecordBatch]:
        return tile.search_both_ways() if tile.counts_twice else tile.search()

    strategy = find_all_matches if criteria.limit is None else None
    lists_df = search_tiles(
        queries_df, items_df, criteria, vectors.size, n_blocks**2, strategy
    )
    return merge_lists(lists_df, criteria.limit)


def _group_exclusions_by_block(
    excluded_df: DataFrame, items: Vectors, n_item_blocks: int
) -> DataFrame:
    """Group each query's exclusions by item block, so no array exceeds the block size."""
    matched_df = items.ids("mid").joined_to(excluded_df)
    item_block = F.expr(f"pmod(xxhash64(mid), {n_item_blocks}) AS item_block")
    return matched_df.groupBy("id", item_block).agg(
        F.collect_set("mid").alias("excluded")
    )
