"""Incrementally merge deliveries into stored tables. Cost scales with delivery size, not history.

Deliveries are numbered from 1. Merges are idempotent: an already applied delivery is a no-op.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.catalogue import latest_movies
from matinee.operators.statistics import MOVIE_TOTALS_SCHEMA, merge_totals, score_totals
from matinee.plans.load import Delivery
from matinee.schemas import MOVIE
from matinee.sources.tables import Warehouse
from matinee.sources.versioned import VersionedTable

MERGED_FILES = ("movie_lines", "rating_lines")

# The last delivery to write a row (null for seed rows), and whether the row already existed.
_AUDIT_SCHEMA = "delivery BIGINT, existed BOOLEAN"


def run_merge(
    source: Warehouse, delivery: Delivery, version: int, target: Warehouse
) -> None:
    """Upsert a delivery's movies into the catalogue, and add its ratings to the per-movie totals.

    If either file is missing, an empty version is committed to its table to keep both tables at
    the same version. If a run fails between the two commits, rerun it to complete the merge. Each
    table is seeded from ``movies`` or ``ratings`` in ``source`` before its first file is merged.
    """
    if version < 1:
        raise ValueError("Deliveries are numbered from 1.")
    catalogue = _get_catalogue_table(target)
    totals = _get_totals_table(target)
    pending_tables = [table for table in (catalogue, totals) if table.is_due(version)]
    with delivery.validated(target) as parsed:
        if "movie_lines" in parsed and catalogue in pending_tables:
            catalogue.commit(source.read("movies"), 0)
            _upsert(catalogue, latest_movies(parsed["movie_lines"]), version)
        if "rating_lines" in parsed and totals in pending_tables:
            totals.commit(score_totals(source.read("ratings"), "mid"), 0)
            incoming = score_totals(parsed["rating_lines"], "mid")
            matched = (
                totals.read()
                .join(incoming, "mid", "left_semi")
                .select(*incoming.columns)
            )
            _upsert(totals, merge_totals(matched.union(incoming), "mid"), version)
    for table in pending_tables:
        table.commit(table.read().limit(0), version)
        table.compact()


def read_merged_movies(target: Warehouse) -> DataFrame:
    """Read the catalogue with each row's last-delivery ``status``: inserted, updated or kept."""
    return _read_with_status(_get_catalogue_table(target))


def read_merged_totals(target: Warehouse) -> DataFrame:
    """Read the per-movie totals, with a ``status`` column as in :func:`read_merged_movies`."""
    return _read_with_status(_get_totals_table(target))


def _get_catalogue_table(target: Warehouse) -> VersionedTable:
    location = target.path("merged_movies")
    return VersionedTable(target.spark, location, f"{MOVIE}, {_AUDIT_SCHEMA}", ["mid"])


def _get_totals_table(target: Warehouse) -> VersionedTable:
    location = target.path("merged_movie_totals")
    return VersionedTable(
        target.spark, location, f"{MOVIE_TOTALS_SCHEMA}, {_AUDIT_SCHEMA}", ["mid"]
    )


def _upsert(table: VersionedTable, updates: DataFrame, version: int) -> None:
    existing = table.read().selectExpr("mid", "true AS existed")
    audited = updates.join(existing, "mid", "left").withColumn(
        "delivery", F.lit(version).cast("bigint")
    )
    table.commit(audited, version)


def _read_with_status(table: VersionedTable) -> DataFrame:
    status = f"if(delivery = {table.latest_version()}, if(existed, 'updated', 'inserted'), 'kept')"
    return table.read().selectExpr(
        "* EXCEPT (delivery, existed)", f"{status} AS status"
    )
