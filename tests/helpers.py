"""Helpers for building small test tables and comparing results."""

import contextlib
import io
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee import session
from matinee.operators.vectors import Vectors

TINY_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    session.BROADCAST_BYTES.setting: "-1",
    session.HOT_KEY_ROWS.setting: "5",
    session.PUSHDOWN_KEYS.setting: "-1",
    session.BATCH_ROWS_PER_TASK.setting: "1",
    session.BLOCK_RATINGS.setting: "160",
    session.TILE_VECTORS.setting: "24",
}


def arrow_table(schema: str, rows) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def vectors(spark: SparkSession, features_by_id: dict) -> Vectors:
    rows = [
        (id, [float(x) for x in features]) for id, features in features_by_id.items()
    ]
    df = table(spark, "id BIGINT, features ARRAY<DOUBLE>", rows)
    return Vectors(df, size=len(rows[0][1]), count=len(rows))


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first and with floats rounded to six decimals."""

    def normalize(value):
        if isinstance(value, list):
            return [normalize(element) for element in value]
        if isinstance(value, tuple):
            return tuple(normalize(element) for element in value)
        return round(value, 6) if isinstance(value, float) else value

    rows = map(normalize, df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(sql: str, folder: Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _stringify_lists(rows: pa.Table) -> pa.Table:
    """Convert list columns to strings for comparison, since Arrow cannot sort by a list."""
    for index, field in enumerate(rows.schema):
        if pa.types.is_list(field.type):
            strings = pa.array(map(repr, rows[index].to_pylist()), pa.string())
            rows = rows.set_column(index, field.name, strings)
    return rows


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    actual = _stringify_lists(actual)
    expected = _stringify_lists(expected)
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name
