"""Tables of latent or content vectors, and helpers to process them as matrices within a task."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.vectors import is_nonzero, is_valid_vector
from matinee.operators.joins import ROW_BYTES
from matinee.operators.lookup import KeySet

N_FACTORS = 50


@dataclass(frozen=True)
class Vectors:
    """A table with a unique ``id`` and a ``features`` array of ``size`` finite values.

    ``count`` is a measured upper bound on the row count, used to plan joins and searches.
    """

    table: DataFrame
    size: int
    count: int

    @classmethod
    def usable(cls, table: DataFrame, id_col: str, size: int = N_FACTORS) -> Self:
        """Build from a stored table, filtering out null, short and non-finite vectors."""
        valid_df = table.filter(is_valid_vector("features", size)).selectExpr(
            f"{id_col} AS id", "features"
        )
        return cls(valid_df, size, table.count())

    def nonzero(self) -> Self:
        """Filter out zero vectors, for which cosine similarity is undefined."""
        return replace(self, table=self.table.filter(is_nonzero("features")))

    def ids(self, column: str) -> KeySet:
        """Return the vector ids as a key set for filtering other tables on ``column``."""
        return KeySet(self.table.selectExpr(f"id AS {column}"), self.count)

    @property
    def bytes(self) -> int:
        return self.count * (ROW_BYTES + 8 * self.size)


def fill_null_lists(df: DataFrame, *columns: str) -> DataFrame:
    """Replace null arrays in ``columns`` with empty arrays.

    Spark is very slow at converting consecutive null arrays to Arrow.
    """
    array_cols = (
        name
        for name, dtype in df.dtypes
        if name in columns and dtype.startswith("array")
    )
    return df.withColumns({name: F.coalesce(name, F.array()) for name in array_cols})


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and list lengths. Null lists count as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.chunk(0) if lists.num_chunks == 1 else lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()


def to_matrix(lists: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    return flatten_lists(lists)[0].reshape(-1, size)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def scale_by_power_of_two(
    matrix: np.ndarray, axis: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Divide exactly by the power of two that brings the largest magnitude into [0.5, 1).

    Returns the scaled matrix and the exponent, which is per row when ``axis`` is 1.
    """
    _, exponent = np.frexp(np.abs(matrix).max(axis=axis, keepdims=True, initial=0))
    return np.ldexp(matrix, -exponent), exponent


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first to avoid overflow and underflow."""
    scaled, _ = scale_by_power_of_two(matrix, axis=1)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
