from pathlib import Path

import pytest

from matinee.sources.versioned import VersionedTable
from tests.helpers import rows_of, table

SCHEMA = "id BIGINT, value BIGINT"


@pytest.fixture
def commit(spark):
    return lambda target, version, *rows: target.commit(
        table(spark, SCHEMA, rows), version
    )


def test_upserts_replace_by_key_and_replays_are_idempotent(spark, tmp_path, commit):
    target = VersionedTable(spark, str(tmp_path), SCHEMA, ["id"])
    assert rows_of(target.read()) == []
    commit(target, 0, (1, 10), (2, 20))
    commit(target, 1, (2, None), (3, 30))
    commit(target, 1, (1, -1))
    commit(target, 0, (4, -1))
    assert rows_of(target.read()) == [(1, 10), (2, None), (3, 30)]
    assert rows_of(target.starting_rows()) == [(1, 10), (2, 20)]


def test_precedence_columns_override_batch_order(spark, tmp_path, commit):
    target = VersionedTable(spark, str(tmp_path), SCHEMA, ["id"], ["value"])
    commit(target, 1, (1, 9), (2, None))
    commit(target, 2, (1, 5), (2, -5))
    assert rows_of(target.read()) == [(1, 9), (2, -5)]


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, tmp_path, commit):
    target = VersionedTable(spark, str(tmp_path), SCHEMA, ["id"])
    commit(target, 1, (1, 10))
    writer = table(spark, SCHEMA, [(1, -1), (9, -1)]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        str(tmp_path / "version=2")
    )
    assert rows_of(target.read()) == [(1, 10)]
    commit(target, 2, (1, 11))
    assert rows_of(target.read()) == [(1, 11)]


def test_commit_rejects_version_gap(spark, tmp_path, commit):
    with pytest.raises(ValueError, match="gap"):
        commit(VersionedTable(spark, str(tmp_path), SCHEMA, ["id"]), 2, (1, 1))


@pytest.mark.parametrize("key", [["id"], []])
def test_compaction_reduces_versions_read_and_preserves_rows(
    spark, tmp_path, commit, key
):
    target = VersionedTable(spark, str(tmp_path), SCHEMA, key, fold=3)
    rows = [
        (version if version < 3 else 3 + version % 4, version) for version in range(15)
    ]
    for version, row in enumerate(rows):
        commit(target, version, row)
        if version == 7:
            target.compact()
    assert rows_of(spark.read.parquet(f"{tmp_path}/version=9")) == [rows[9]]
    for live_versions in ([0, 3, 6, *range(7, 15)], [0, 9, 12, 13, 14]):
        folders = [f"version={version}" for version in live_versions]
        assert [Path(folder).name for folder in target.live_folders()] == folders
        assert rows_of(target.read()) == sorted(dict(rows).items() if key else rows)
        assert {Path(file).parent.name for file in target.read().inputFiles()} == set(
            folders
        )
        target.compact()
