"""Helpers for comparing results as multisets of rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def comparable(value):
    """Convert a value to a hashable form in which NaN equals NaN."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def bag(rows) -> Counter:
    return Counter(
        map(
            comparable,
            collect_rows(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows,
        )
    )


def assert_same_rows(actual, expected) -> int:
    actual, expected = bag(actual), bag(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    return actual.total()


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def assert_same_as_sql(
    result_df: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> int:
    expected = connection.sql(query)
    types = [
        _SPARK_TYPE_NAMES.get(name, name)
        for name in (str(dtype).lower() for dtype in expected.types)
    ]
    assert result_df.dtypes == list(zip(expected.columns, types, strict=True)), (
        result_df.dtypes,
        expected.columns,
        types,
    )
    return assert_same_rows(result_df, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
