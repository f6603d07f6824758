import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.llm.components import connected_components, find_local_roots
from matinee.llm.corpus import prepare_documents, repeat_documents, iter_word_blocks
from matinee.llm.groups import join_skewed_groups, add_random_row_number
from matinee.session import BROADCAST_BYTES, override_settings
from matinee.sources.scratch import work_folder
from tests.helpers import rows_of, table
from tests.llm.corpora import find_connected_components, generate_text

MANY_TASKS_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_skewed_df(spark):
    return spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_documents_are_deduplicated_by_id(spark):
    rows = [(1, "a"), (1, "b"), (2, None), (2, None), (None, "c")]
    docs_df = table(spark, "doc_id BIGINT, text STRING", rows)
    assert rows_of(prepare_documents(docs_df)) == [(1, "b"), (2, "")]
    copies_df = table(spark, "doc_id BIGINT, copies INT", [(1, 0), (2, 3)])
    assert rows_of(repeat_documents(docs_df, copies_df)) == [(2, None)] * 3


@pytest.mark.parametrize(
    ("limit", "join"), [("1000000", "BroadcastHashJoin"), ("100", "ShuffledHashJoin")]
)
def test_copy_counts_are_broadcast_only_within_size_limit(spark, capsys, limit, join):
    docs_df = table(spark, "doc_id BIGINT, text STRING", enumerate("abcdef"))
    copy_counts = [(0, 0), (1, 1), (2, 2), (3, None), (4, -1), (9, 2)]
    with override_settings(spark, {BROADCAST_BYTES.setting: limit}):
        repeated_df = repeat_documents(
            docs_df, table(spark, "doc_id BIGINT, copies INT", copy_counts)
        )
        repeated_df.explain()
        assert join in capsys.readouterr().out
        assert rows_of(repeated_df) == [
            (1, "b"),
            (2, "c"),
            (2, "c"),
            (3, "d"),
            (5, "f"),
        ]


def test_word_blocks_split_only_at_word_boundaries():
    text = generate_text(0, 300_000).encode()
    blocks = list(iter_word_blocks(text))
    assert len(blocks) > 1
    assert [word for block in blocks for word in block] == text.split()


def test_skewed_join_spreads_hot_key_across_partitions(spark):
    df = make_skewed_df(spark)
    with override_settings(spark, MANY_TASKS_SETTINGS):
        groups_df = df.groupBy("key").count()
        joined_df = join_skewed_groups(
            df, groups_df, ["key"], size="count", spread_by=["id"]
        )
        assert joined_df.filter("count = if(key = 0, 10000, 1)").count() == 30_000
        assert max_partition_rows(joined_df) < 3_500


def test_row_numbering_spreads_hot_key_and_is_independent_of_partitioning(spark):
    df = make_skewed_df(spark)
    numbered_rows = rows_of(add_random_row_number(df, ["key"], ["id"]))
    assert sorted(
        row_number for _, key, row_number in numbered_rows if key == 0
    ) == list(range(10_000))
    assert {row_number for _, key, row_number in numbered_rows if key} == {0}
    with override_settings(spark, MANY_TASKS_SETTINGS):
        assert (
            rows_of(add_random_row_number(df.repartition(5), ["key"], ["id"]))
            == numbered_rows
        )
        assert (
            max_partition_rows(
                add_random_row_number(df, ["key"], ["id"]).filter("place >= 0")
            )
            < 4_500
        )


def test_connected_components_on_path_star_and_random_graphs(spark, tiny_limits):
    rng = random.Random(0)
    shuffled = rng.sample(range(300, 500), 200)
    edges = [(i, i + 1) for i in range(199)] + list(zip(shuffled, shuffled[1:]))
    edges += [(999, leaf) for leaf in range(600, 700)]
    edges += [(rng.randrange(-200, -100), rng.randrange(-100, 0)) for _ in range(150)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with work_folder(spark) as scratch_dir:
        edges_df = table(
            spark, "a BIGINT, b BIGINT", [*edges, *edges[:9], (5000, 5000)]
        )
        assert dict(connected_components(edges_df, scratch_dir).collect()) == expected

    left, right = np.array(edges).T + 200
    roots = find_local_roots(1200, left, right) - 200
    assert {node: roots[node + 200] for node in expected} == expected
