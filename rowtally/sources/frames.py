"""Conversions between Spark DataFrames and in-memory pandas or Arrow tables."""

from collections.abc import Iterable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType

Table = DataFrame | pd.DataFrame | pa.Table


def as_dataframe(table: Table, spark: SparkSession) -> DataFrame:
    """Convert a pandas or Arrow table to a Spark DataFrame. Spark DataFrames are returned unchanged.

    Column types are preserved, timezone-naive timestamps stay naive, and pandas missing values
    (None, NaN, NaT, NA) become null. The pandas index is dropped.
    """
    if isinstance(table, DataFrame):
        return table
    if isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    if not isinstance(table, pa.Table):
        raise TypeError(
            f"Expected a Spark, pandas or Arrow table, not {type(table).__name__}"
        )
    arrow_schema = pa.schema(
        [(field.name, _to_supported_arrow_type(field.type)) for field in table.schema]
    )
    spark_schema = spark.createDataFrame(arrow_schema.empty_table()).schema
    fields = [
        (
            StructField(field.name, TimestampNTZType())
            if arrow_type == pa.timestamp("us")
            else field
        )
        for field, arrow_type in zip(spark_schema, arrow_schema.types, strict=True)
    ]
    return spark.createDataFrame(
        table.cast(arrow_schema, safe=False), StructType(fields)
    )


def resolve_session(*tables: Table) -> SparkSession:
    """Return the session of the first Spark DataFrame, falling back to the active session."""
    return (
        next(
            (table.sparkSession for table in tables if isinstance(table, DataFrame)),
            None,
        )
        or SparkSession.active()
    )


def to_pandas(df: DataFrame, most_rows: int = 100_000) -> pd.DataFrame:
    """Collect a small DataFrame to pandas, preserving types. Raise rather than truncate if it exceeds `most_rows`."""
    arrow_table = df.limit(most_rows + 1).toArrow()
    if arrow_table.num_rows > most_rows:
        raise ValueError(f"A local frame may hold at most {most_rows} rows")
    return arrow_table.to_pandas(types_mapper=pd.ArrowDtype)


def create_local_relation(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame embedded in the query plan, so it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    if not columns[0]:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), names=schema.names), schema
    )


def positions(spark: SparkSession, count: int) -> DataFrame:
    """Return `position` values 0 to `count` - 1. Add them to an aggregation's input to preserve empty groups."""
    return spark.range(0, count, 1, 1).selectExpr("int(id) AS position")


def _to_supported_arrow_type(arrow_type: pa.DataType) -> pa.DataType:
    """Return the closest Arrow type that Spark supports."""
    if pa.types.is_dictionary(arrow_type):
        return _to_supported_arrow_type(arrow_type.value_type)
    if pa.types.is_timestamp(arrow_type):
        return pa.timestamp("us", arrow_type.tz)
    if pa.types.is_duration(arrow_type):
        return pa.duration("us")
    if pa.types.is_unsigned_integer(arrow_type):
        return pa.int64() if arrow_type.bit_width < 64 else pa.decimal128(20, 0)
    return pa.string() if pa.types.is_null(arrow_type) else arrow_type
