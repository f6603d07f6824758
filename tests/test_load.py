"""Tests for loading and merging. All input lines, including malformed ones, are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matinee.operators.lookup import KeySet, cluster_by_key
from matinee.operators.neighbours import prune_lists
from matinee.queries import loading
from matinee.schemas import LINE, TABLES
from matinee.session import override_settings
from matinee.sources.text import read_lines
from tests.helpers import get_query_plan, rows_of, table


def movie_line(mid: int, title: str) -> str:
    return f"{mid}^{title}^^^^^^Drama^^"


def test_line_numbers_are_consecutive_across_splits_and_files(spark, tmp_path):
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 301)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:200]) + "\n")
    (tmp_path / "b.txt").write_text("\r\n".join(lines[200:]))
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.files.openCostInBytes": "0",
    }
    with override_settings(spark, small_split_settings):
        assert rows_of(read_lines(spark, str(tmp_path))) == list(enumerate(lines, 1))
        assert rows_of(
            read_lines(spark, str(tmp_path)).filter("raw_line = 'line 250'")
        ) == [(250, "line 250")]


def test_document_over_twenty_million_characters_is_not_truncated(spark, warehouse):
    tags = spark.range(2100).selectExpr(
        "id uid", "7L mid", "rpad(id, 10000, 'x') tag", "id ts"
    )
    tables = {
        "tags": tags,
        "tag_lines": tags.selectExpr(
            "ts AS line_no", "concat_ws(',', uid, mid, tag, ts) raw_line"
        ),
        "movies": table(spark, TABLES["movies"], [(7, *"abcdefghi")]),
        "movie_lines": table(spark, LINE, [(1, movie_line(7, "a"))]),
        "rating_lines": table(spark, LINE, []),
    }
    for name, df in tables.items():
        warehouse.replace(name, df)
    for query in (loading.search_documents_export, loading.load_job):
        result = query(spark, warehouse.root).selectExpr("mid", "length(tags)")
        assert rows_of(result) == [(7, 2100 * 10_001 - 1)]


def test_overwriting_nested_lists_leaves_no_stale_rows(spark, warehouse):
    neighbours_table = warehouse.table("movie_neighbours")
    rows = [(1, [(2, 0.7), (3, 0.8), (1, 0.9)]), (2, [(1, 0.7)]), (3, None)]
    unpruned_df = table(spark, TABLES["movie_neighbours"], rows)
    neighbours_table.replace(unpruned_df)
    for _ in range(2):
        neighbours_table.replace(prune_lists(unpruned_df, 0.7))
        assert rows_of(neighbours_table.read()) == [(1, [(3, 0.8), (1, 0.9)])]


def test_clustered_table_has_balanced_files_with_disjoint_ranges(spark, warehouse):
    ratings = spark.range(12_000).selectExpr(
        "if(id % 2 = 0, 500, id % 1000) AS uid", "id AS mid", "1D AS score", "id AS ts"
    )
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        warehouse.replace("ratings", cluster_by_key(ratings, "uid"))
    part_files = sorted(Path(warehouse.table("ratings").location).glob("part-*"))
    uids_by_file = [
        pq.read_table(part_file)["uid"].to_pylist() for part_file in part_files
    ]
    assert sum(uids_by_file, []) == sorted(row.uid for row in ratings.collect())
    assert max(map(len, uids_by_file)) < 4_500

    filtered_df = KeySet(table(spark, "uid BIGINT", [(1,), (3,)]), 2).rows_of(
        warehouse.read("ratings")
    )
    assert "PushedFilters: [In(uid, [1,3])]" in get_query_plan(filtered_df)
    assert filtered_df.count() == 24
