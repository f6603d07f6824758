"""Apply a Python function to a DataFrame's texts in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.llm.corpus import slice_text_batches

_OUTPUT_BATCH_ROWS = 512


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per partition to map its Arrow batches to tuples matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @wraps(func, assigned=["__name__"])
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batched(func(batches), _OUTPUT_BATCH_ROWS):
            yield pa.record_batch(
                list(map(list, zip(*results, strict=True))), schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but pass the input rows to ``func`` as tuples."""

    @wraps(func, assigned=["__name__"])
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
        return func(
            row
            for batch in slice_text_batches(batches)
            for row in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            )
        )

    return map_batches(df, process_partition, schema)
