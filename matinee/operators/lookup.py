"""Lookups by user or movie id that avoid a full table scan."""

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame

from matinee.operators.joins import (
    ROW_BYTES,
    fits_broadcast,
    row_salt,
    broadcast_or_salted_join,
)
from matinee.session import PUSHDOWN_KEYS
from matinee.sources.scratch import stored


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Cluster rows by ``key`` for writing, so that file and page statistics allow data skipping.

    Salting spreads a hot key over several adjacent files instead of one oversized file.
    """
    salted = df.withColumn("_salt", row_salt(df))
    return (
        salted.repartitionByRange(key, "_salt").drop("_salt").sortWithinPartitions(key)
    )


def fetch_by_keys(df: DataFrame, key: str, literals: Iterable[str]) -> DataFrame:
    """Filter to the given keys, using predicate pushdown to skip row groups with no match."""
    return df.filter(f"`{key}` IN ({', '.join(literals) or 'NULL'})")


class KeySet:
    """Ids for filtering other tables, from a single-column DataFrame of at most ``size`` rows.

    The ids are pushed down to the scan if their distinct count is within the pushdown limit,
    regardless of the row count. Larger sets use a broadcast join if they fit, or a salted join.
    """

    def __init__(self, ids: DataFrame, size: int):
        (self._key,) = ids.columns
        self._ids = ids.filter(ids[0].isNotNull()).distinct()
        self._size = size

    @cached_property
    def _pushed(self) -> list[int] | None:
        max_keys = PUSHDOWN_KEYS.of(self._ids.sparkSession)
        ids = self._ids.limit(max_keys + 1).toArrow()[0].to_pylist()
        return sorted(ids) if len(ids) <= max_keys else None

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these ids, with pushdown if possible. Use when few rows match."""
        if self._pushed is None:
            return self.joined_to(df)
        return fetch_by_keys(df, self._key, (f"{id:d}L" for id in self._pushed))

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`rows_of`, or return ``df`` unfiltered if that would need a full shuffle."""
        if self._pushed is None and not fits_broadcast(df, self._size * ROW_BYTES):
            return df
        return self.rows_of(df)

    def joined_to(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` to these ids. Use when most rows match and a full scan is needed."""
        lookup_bytes = self._size * ROW_BYTES
        return broadcast_or_salted_join(
            df, self._ids, [self._key], "left_semi", lookup_bytes=lookup_bytes
        )

    def joined_once(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`joined_to`, materialising a shuffle join so that reuse does not rerun it."""
        filtered = self.joined_to(df)
        return (
            filtered if fits_broadcast(df, self._size * ROW_BYTES) else stored(filtered)
        )

    def rows_by_name(
        self,
        df: DataFrame,
        column: str,
        prefix: str,
        parse: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply :meth:`rows_of` to ``parse(df)``, where ``column`` holds ``prefix`` plus the id."""
        if self._pushed is None:
            return self.joined_to(parse(df))
        return parse(
            fetch_by_keys(df, column, (f"'{prefix}{id:d}'" for id in self._pushed))
        )
