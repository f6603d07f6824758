"""End-to-end CLI tests in which each job reads the output of upstream jobs."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matinee.cli import main
from matinee.plans.merge import read_merged_totals
from matinee.sources.tables import Warehouse
from matinee.streaming.statistics import genre_lists_table, monthly_counts_table
from tests.helpers import rows_of


def run_job(job: str, source: Warehouse, target: Warehouse, options: str = "") -> None:
    main([job, "--input", source.root, "--output", target.root, *options.split()])


@pytest.fixture(scope="module")
def loaded(spark, data_dir, tmp_path_factory) -> Warehouse:
    """Return a warehouse loaded from real text files that also contains the real-time inputs."""
    sample_dir = data_dir / "sf0.001"
    folder = tmp_path_factory.mktemp("cli")
    options = []
    for kind in ("movie", "rating", "tag"):
        lines = pq.read_table(sample_dir / f"{kind}_lines.parquet").sort_by("line_no")[
            "raw_line"
        ]
        (folder / f"{kind}s.csv").write_text(
            "\n".join(lines.to_pylist()) + "\n", encoding="utf-8"
        )
        options.append(f"--{kind}s {folder / f'{kind}s.csv'}")
    for name in ("rating_messages", "recent_lists"):
        shutil.copy(sample_dir / f"{name}.parquet", folder)
    warehouse = Warehouse(spark, str(folder))
    run_job("load", warehouse, warehouse, " ".join(options))
    return warehouse


def test_load_accounts_for_every_line(loaded, data_dir):
    report = {source: counts for source, *counts in rows_of(loaded.read("load_report"))}
    assert report["rating_lines"][0] == loaded.read("ratings").count()
    for source, counts in report.items():
        assert (
            sum(counts)
            == pq.read_metadata(data_dir / "sf0.001" / f"{source}.parquet").num_rows
        )


def test_statistics_job_overwrites_output_and_sorts_by_month(loaded, warehouse):
    run_job("statistics", loaded, warehouse)
    run_job("statistics", loaded, warehouse, "--genres drama")
    assert rows_of(warehouse.read("genre_top_movies").select("genre")) == [("drama",)]
    counts = warehouse.read("rating_counts")
    assert (
        counts.groupBy().sum("n_ratings").first()[0] == loaded.read("ratings").count()
    )
    monthly_counts = pq.read_table(warehouse.table("monthly_rating_counts").location)
    months = monthly_counts["yearmonth"].to_pylist()
    assert months == sorted(months)


def test_follow_and_merge(spark, odd_folder, warehouse):
    source = Warehouse(spark, str(odd_folder))
    run_job("follow", source, warehouse, "genre-lists --catch-up")
    assert genre_lists_table(warehouse).read().count() == 3
    run_job("merge", source, warehouse, "--number 1")
    assert read_merged_totals(warehouse).select("status").distinct().count() == 3


def test_strict_mode_exits_with_error_on_malformed_lines(loaded, warehouse):
    with pytest.raises(SystemExit, match="lines are malformed"):
        run_job(
            "merge",
            loaded,
            warehouse,
            f"--number 1 --strict --ratings {loaded.root}/ratings.csv",
        )
    assert rows_of(warehouse.read("load_report").select("source")) == [
        ("rating_lines",)
    ]


@pytest.mark.parametrize(
    "format, codec, mark", [("json", "gzip", "gz"), ("orc", "zlib", "zlib")]
)
def test_jobs_support_non_parquet_formats(
    spark, odd_folder, warehouse, format, codec, mark
):
    source = Warehouse(spark, str(odd_folder))
    target = Warehouse(spark, warehouse.root, format)
    output_options = f"--output-format {format} --output-option compression={codec}"
    for _ in range(2):
        run_job("transfer", source, target, output_options)
    for name in ("movies", "ratings", "tags", "movie_neighbours"):
        expected, actual = (
            sorted(map(repr, store.read(name).collect())) for store in (source, target)
        )
        assert actual == expected

    run_job("statistics", target, target, f"--input-format {format} {output_options}")
    run_job("statistics", source, warehouse)
    assert rows_of(target.read("genre_top_movies")) == rows_of(
        warehouse.read("genre_top_movies")
    )
    assert all(
        f".{mark}" in part.name for part in Path(target.root).glob(f"*.{format}/part-*")
    )
    with pytest.raises(ValueError, match="onto itself"):
        run_job("transfer", target, Warehouse(spark, f"file:{target.root}/"))


def test_topic_options_are_passed_to_stream_reader(loaded, warehouse):
    warehouse.replace("rating_messages", loaded.read("rating_messages").repartition(3))
    options = "monthly-counts --catch-up --topic-option maxFilesPerTrigger=1"
    run_job("follow", warehouse, warehouse, options)
    assert monthly_counts_table(warehouse).latest_version() == 3


def test_reports_comparison_metrics_and_skipped_backfill(
    spark, odd_folder, warehouse, capsys
):
    source = Warehouse(spark, str(odd_folder))
    for job in ("compare", "backfill", "backfill"):
        run_job(job, source, warehouse)
    captured = capsys.readouterr()
    assert all(
        word in captured.out for word in ("ndcg_at_20", "model", "popular", "realtime")
    )
    assert captured.err.count("Nothing was backfilled") == 1
