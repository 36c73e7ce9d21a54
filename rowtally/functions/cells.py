"""Typed access to the cells of a row, and their string representations."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    equal_null,
    expr,
    format_string,
    lit,
    struct,
    timestamp_diff,
    transform,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Report template for a mismatched cell, and the strings it uses for null, true and false.
ANNOTATION = "actual: %s\n mismatched: %s"
NULL_SPELLING = "None"
TRUE_SPELLING = "True"
FALSE_SPELLING = "False"

FLOAT_TYPES = (FloatType, DoubleType)
TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


class Cell(NamedTuple):
    """One column of a row: its name, column expression and data type."""

    name: str
    value: Column
    type: DataType


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def get_cells(df: DataFrame, struct_col: str | None = None) -> list[Cell]:
    """Return a `Cell` for each column of `df`, or for each field of `struct_col` if given."""
    fields, prefix = (
        (df.schema[struct_col].dataType, f"{struct_col}.")
        if struct_col
        else (df.schema, "")
    )
    return [
        Cell(field.name, col(prefix + quoted(field.name)), field.dataType)
        for field in fields
    ]


def get_cell_pairs(pairs: DataFrame) -> list[tuple[Cell, Cell]]:
    """Return the corresponding cells of the `source` and `target` structs, which must share a schema."""
    return list(
        zip(get_cells(pairs, "source"), get_cells(pairs, "target"), strict=True)
    )


def as_struct(cells: Sequence[Cell]) -> Column:
    """Pack cells into a struct, using their names as field names."""
    return struct(*[cell.value.alias(cell.name) for cell in cells])


def cell_text(cell: Cell) -> Column:
    """Format a cell as a string, hex-encoding binary values and preserving nulls."""
    if isinstance(cell.type, BinaryType):
        return F.hex(cell.value)
    return (
        cell.value if isinstance(cell.type, StringType) else cell.value.cast("string")
    )


def hash_cells(cells: Sequence[Cell], seed: int) -> Column:
    """Compute a 64-bit hash of typed values, where null equals only null, NaN equals NaN and -0.0 equals 0.0.

    Spark's hash skips nulls, so each value is prefixed with its null mask.
    """
    parts = [
        part
        for cell in cells
        for part in (_null_mask(cell.value, cell.type), cell.value)
    ]
    return xxhash64(lit(seed), *parts)


def to_epoch_micros(cell: Cell) -> Column:
    """Convert a date or timestamp to microseconds since the Unix epoch, independent of the session time zone."""
    if isinstance(cell.type, TimestampType):
        return unix_micros(cell.value)
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_diff("MICROSECOND", epoch, cell.value.cast("timestamp_ntz"))


def annotate(source: Cell, target: Cell) -> Column:
    """Return the value as a string if the cells are equal, otherwise an annotation showing both values."""
    mismatch_text = format_string(
        ANNOTATION, _null_safe_text(source), _null_safe_text(target)
    )
    return when(equal_null(source.value, target.value), cell_text(source)).otherwise(
        mismatch_text
    )


def _null_mask(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        element_masks = transform(
            value, lambda element: _null_mask(element, data_type.elementType)
        )
        return struct(value.isNull(), array_size(value), element_masks)
    if isinstance(data_type, StructType):
        return struct(
            value.isNull(),
            *[_null_mask(value[field.name], field.dataType) for field in data_type],
        )
    return value.isNull()


def _null_safe_text(cell: Cell) -> Column:
    if isinstance(cell.type, BooleanType):
        text = when(cell.value, TRUE_SPELLING).when(~cell.value, FALSE_SPELLING)
    else:
        text = cell_text(cell)
    return coalesce(text, lit(NULL_SPELLING))
