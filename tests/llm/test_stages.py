import pytest
from pyspark.errors import PySparkException

from matinee.llm.stages import run_stages


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    stage_calls = []

    def run_pipeline(last_condition: str) -> dict[str, str]:
        def even_stage(spark, docs, folder):
            stage_calls.append("even")
            return docs.filter("id % 2 = 0")

        def last_stage(spark, docs, folder):
            stage_calls.append("last")
            return docs.filter(last_condition)

        return run_stages(
            spark.range(10),
            [("even", even_stage), ("last", last_stage)],
            "",
            str(tmp_path),
        )

    with pytest.raises(PySparkException, match="stopped"):
        run_pipeline("assert_true(id < 8, 'stopped') IS NULL")
    # Simulate a partially written file left behind by a killed application.
    partial_file = tmp_path / "last" / "attempt-1" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True, exist_ok=True)
    partial_file.write_bytes(b"PAR1")

    locations = run_pipeline("id > 4")
    assert sorted(
        row.id for row in spark.read.parquet(locations["last"]).collect()
    ) == [6, 8]
    assert run_pipeline("id > 4") == locations
    assert stage_calls == ["even", "last", "last"]
    assert partial_file.exists()


def test_stage_output_can_be_empty(spark, tmp_path):
    stages = [
        (name, lambda spark, docs, folder: docs.filter("id < 0")) for name in "ab"
    ]
    result = spark.read.parquet(
        run_stages(spark.range(3), stages, "", str(tmp_path))["b"]
    )
    assert (result.columns, result.count()) == (["id"], 0)


def test_rejects_duplicate_stage_names(spark, tmp_path):
    with pytest.raises(ValueError, match="name of its own"):
        run_stages(spark.range(3), [("a", None), ("a", None)], "", str(tmp_path))
