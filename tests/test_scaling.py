"""Tests for the query plans and safeguards that large-scale jobs depend on."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from matinee.operators import statistics
from matinee.operators.joins import salted_join, broadcast_or_salted_join
from matinee.operators.lookup import KeySet
from matinee.operators.neighbours import Neighbours
from matinee.session import BROADCAST_BYTES, override_settings
from matinee.sources.layout import lookup_options
from matinee.sources.scratch import checkpoint_eagerly, scratch_folder, shared_folder
from matinee.sources.tables import Warehouse
from tests.helpers import get_query_plan, rows_of, table


@pytest.fixture(scope="module")
def ratings(spark, data_dir):
    return Warehouse(spark, str(data_dir / "sf0.001")).read("ratings")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    rows = [(key, n % 7) for key in (1, 2, None) for n in range(40)] + [(3, 0), (4, 0)]
    facts = table(spark, "key INT, n INT", rows)
    lookup = table(
        spark, "key INT, label STRING", [(1, "a"), (1, "b"), (3, "c"), (None, "d")]
    )
    salted = salted_join(facts, lookup, ["key"], how, rows_per_task=5)
    assert rows_of(salted) == rows_of(facts.join(lookup, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    facts = spark.range(200_000).selectExpr("if(id % 4 = 0, id % 1000, 1) AS key", "id")
    with override_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined = salted_join(facts, spark.range(1000).toDF("key"), ["key"])
        partition_sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 200_000 / 6


@pytest.mark.parametrize("length", [1, 2000])
@pytest.mark.parametrize("above", [None, 0.7])
def test_hot_movie_lookups_are_spread_across_partitions(
    spark, tiny_limits, length, above
):
    neighbour_lists = spark.range(100).selectExpr(
        "id AS mid",
        f"transform(sequence(1L, {length}), n -> struct(n mid, 1D score)) AS recs",
    )
    requests = spark.range(60_000).selectExpr(
        "id",
        "if(id % 4 = 0, id % 100, 7) AS mid",
        "array(struct(id % 2 AS other_mid)) AS others",
    )
    no_aqe_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with override_settings(spark, no_aqe_settings):
        result = Neighbours.from_ranked(neighbour_lists).against(
            requests, "others", above
        )
        partition_sizes = [
            size for _, size in result.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == (30_000 if above else 60_000)
    assert max(partition_sizes) < 8_000


def test_lookup_joins_one_entry_regardless_of_list_length(spark, monkeypatch):
    neighbour_lists = spark.range(1).selectExpr(
        "id AS mid",
        "transform(sequence(1L, 25600), n -> struct(n mid, 1D score)) AS recs",
    )
    join_results, original_join = [], Neighbours._join
    monkeypatch.setattr(
        Neighbours,
        "_join",
        lambda *args: join_results.append(original_join(*args)) or join_results[0],
    )
    requests = spark.range(1).selectExpr(
        "id AS mid", "array(struct(9000L AS other_mid)) AS others"
    )
    assert rows_of(
        Neighbours.from_ranked(neighbour_lists).against(requests, "others")
    ) == [(0, 9000, 1.0)]
    assert join_results[0].count() == 1


def test_broadcasts_only_tables_within_size_limit(spark):
    def get_join_plan(size):
        return get_query_plan(
            broadcast_or_salted_join(
                spark.range(9), spark.range(9), ["id"], lookup_bytes=size
            )
        )

    assert "SortMergeJoin" not in get_join_plan(BROADCAST_BYTES.default)
    assert "SortMergeJoin" in get_join_plan(BROADCAST_BYTES.default + 1)


def test_key_set_filters_consistently_at_any_size(spark, ratings):
    ids = table(spark, "uid BIGINT", [(1,), (-(2**63),)])
    for declared_size in (2, 10_000, 10**12):
        filtered_df = KeySet(ids, declared_size).rows_of(ratings)
        assert filtered_df.count() == ratings.filter("uid = 1").count()


def test_lookup_of_a_thousand_noncontiguous_ids_prunes_row_groups(spark, tmp_path):
    options = lookup_options("uid") | {"parquet.block.size": "65536"}
    df = spark.range(0, 400_000, 1, 1).toDF("uid")
    df.write.options(**options).parquet(location := str(tmp_path / "ratings"))
    ids = df.filter("uid < 500 OR uid >= 399500")
    result = KeySet(ids, 1000).rows_of(spark.read.parquet(location))
    assert len(result.collect()) == 1000
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 40_000


def test_aggregates_use_column_pruning_and_partial_aggregation(ratings):
    plan = get_query_plan(statistics.average_scores(ratings))
    assert "ReadSchema: struct<mid:bigint,score:double>" in plan
    assert "partial_avg" in plan


def test_scratch_folders_use_configured_checkpoint_dir(spark, tmp_path):
    assert checkpoint_eagerly(spark.range(3)).count() == 3
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)},
        sparkContext=spark.sparkContext,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )
    first = scratch_folder(session)
    second = scratch_folder(session)
    assert {first, second} == {str(folder) for folder in tmp_path.iterdir()}
    assert first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
