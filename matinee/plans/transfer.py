"""Copy the stored tables to another warehouse, so that all jobs can run against it."""

from collections.abc import Sequence
from functools import partial

from matinee.session import run_concurrently
from matinee.sources.tables import Warehouse

STORED_TABLES = ("movies", "ratings", "tags", "movie_neighbours")


def run_transfer(
    source: Warehouse, target: Warehouse, tables: Sequence[str] = STORED_TABLES
) -> None:
    """Overwrite each target table with a full copy of the source table, without a shuffle."""
    if any(source.table(name).is_kept_with(target.table(name)) for name in tables):
        raise ValueError("A table cannot be copied onto itself.")
    copy_jobs = (
        partial(target.replace, name, source.read(name))
        for name in dict.fromkeys(tables)
    )
    run_concurrently(target.spark, *copy_jobs)
