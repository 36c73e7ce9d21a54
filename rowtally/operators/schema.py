"""Schema alignment for two tables. The source's column order and types take precedence."""

from collections import Counter
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from rowtally.errors import ColumnNamesDiffer, UnsupportedTable
from rowtally.functions.cells import Cell, get_cells
from rowtally.functions.convert import convert, same_type


class TypeChange(NamedTuple):
    """A column that exists in both tables with different types."""

    column_name: str
    source_type: str
    target_type: str
    same_position: bool


def diff_column_names(
    source: StructType, target: StructType
) -> tuple[list[str], list[str]]:
    """Return the source-only and target-only column names. The comparison is case-sensitive."""
    return (
        [name for name in source.names if name not in target.names],
        [name for name in target.names if name not in source.names],
    )


def find_type_changes(source: StructType, target: StructType) -> list[TypeChange]:
    """Return the shared columns that need a cast during alignment, in source column order."""
    return [
        TypeChange(
            field.name,
            field.dataType.simpleString(),
            target[field.name].dataType.simpleString(),
            position == target.names.index(field.name),
        )
        for position, field in enumerate(source)
        if field.name in target.names
        and not same_type(field.dataType, target[field.name].dataType)
    ]


def validate_comparable(source: StructType, target: StructType) -> None:
    """Raise if the schemas have mismatched or duplicate column names, or a source type is not orderable."""
    only_in_source, only_in_target = diff_column_names(source, target)
    if only_in_source or only_in_target:
        raise ColumnNamesDiffer(only_in_source, only_in_target)
    for schema in (source, target):
        name_counts = Counter(name.lower() for name in schema.names)
        if duplicates := sorted(
            {name for name in schema.names if name_counts[name.lower()] > 1}
        ):
            raise UnsupportedTable(
                f"Column names are repeated, or differ only in case: {duplicates}"
            )
    if unorderable := [
        field.name for field in source if not _is_orderable(field.dataType)
    ]:
        raise UnsupportedTable(
            f"Map and variant columns have no order; turn them into arrays or text: {unorderable}"
        )


def cast_cells(
    df: DataFrame, schema: StructType, struct_col: str | None = None
) -> list[Cell]:
    """Return the cells of `df`, or of its `struct_col`, reordered and cast to match `schema`."""
    cells = {cell.name: cell for cell in get_cells(df, struct_col)}
    return [
        Cell(field.name, convert(cells[field.name], field.dataType), field.dataType)
        for field in schema
    ]


def align_types(target: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast the columns of a batch or streaming target to match the source `schema`."""
    validate_comparable(schema, target.schema)
    if same_type(schema, target.schema):
        return target
    try:
        return target.select(*[cell.value for cell in cast_cells(target, schema)]).toDF(
            *schema.names
        )
    except AnalysisException as error:
        raise UnsupportedTable(
            f"The target cannot be converted to the source's types: {error.getMessage()}"
        ) from error


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))
