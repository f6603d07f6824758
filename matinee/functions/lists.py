"""Row-level expressions on ranked lists (arrays of ``(mid, score)``). None require a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from matinee.functions.numbers import is_finite
from matinee.schemas import RECS


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return F.transform(F.array(value), body)[0]


def empty_if_null(recs: Column | str) -> Column:
    """Replace a null list with an empty array."""
    return F.coalesce(recs, F.array().cast(RECS))


def filter_valid_entries(recs: Column | str) -> Column:
    """Keep entries with a non-null movie id and a finite score, preserving order."""
    return F.filter(recs, lambda e: e.mid.isNotNull() & is_finite(e.score))


def filter_entries_above(recs: Column | str, threshold: float) -> Column:
    """Keep valid entries with a score strictly above ``threshold``, preserving order."""
    return F.filter(filter_valid_entries(recs), lambda e: e.score > threshold)


def deduplicate_entries(recs: Column | str) -> Column:
    """Deduplicate by movie id, keeping the last valid entry. Output order is not guaranteed."""

    def with_position(entry: Column, position: Column) -> Column:
        return F.struct(
            entry.mid.alias("mid"), position.alias("place"), entry.alias("entry")
        )

    def keep_last_per_movie(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda e, i: ~e.mid.eqNullSafe(F.get(ordered, i + 1).mid)
        ).entry

    def deduplicate(entries: Column) -> Column:
        has_duplicates = F.array_size(F.array_distinct(entries.mid)) < F.array_size(
            entries
        )
        deduplicated = let(
            F.sort_array(F.transform(entries, with_position)), keep_last_per_movie
        )
        return F.when(has_duplicates, deduplicated).otherwise(entries)

    return let(filter_valid_entries(recs), deduplicate)


def sort_by_score(recs: Column | str) -> Column:
    """Sort by score descending, then movie id ascending. Entries must already be valid."""
    keyed = F.transform(
        recs, lambda e: F.struct((-e.score).alias("key"), e.alias("entry"))
    )
    return F.sort_array(keyed).entry
