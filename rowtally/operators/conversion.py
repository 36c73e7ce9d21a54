"""Audit type conversion of the target. Lossy casts can hide differences and introduce duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    equal_null,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rowtally.functions.cells import Cell, as_struct, get_cells
from rowtally.functions.convert import convert, same_type
from rowtally.functions.identity import strict_digest
from rowtally.operators.lookup import prepare_lookup_inputs, sparse_lookup_join
from rowtally.operators.schema import cast_cells, validate_comparable


def conversion_losses(target: DataFrame, schema: StructType) -> DataFrame:
    """Count non-null values, failed casts and values that do not round-trip for each converted column."""
    counts = [
        struct(
            lit(name),
            count(outcome),
            count_if(outcome == "failed"),
            count_if(outcome == "altered"),
        )
        for name, outcome in _conversion_outcomes(target, schema).items()
    ]
    counts_type = "array<struct<column_name string, present_values long, failed_values long, altered_values long>>"
    return target.agg(array(*counts).cast(counts_type).alias("counts")).select(
        inline("counts")
    )


def lossy_rows(target: DataFrame, schema: StructType) -> DataFrame:
    """Return (`column_name`, `loss`, `row`) for each failed or lossy cast, where `row` is the raw target row."""
    outcomes = [
        struct(lit(name), outcome)
        for name, outcome in _conversion_outcomes(target, schema).items()
    ]
    outcome_array = array(*outcomes).cast(
        "array<struct<column_name string, loss string>>"
    )
    return target.select(inline(outcome_array), struct("*").alias("row")).where(
        "loss != 'kept'"
    )


def duplicates_from_conversion(target: DataFrame, schema: StructType) -> DataFrame:
    """Return (`row`, `raw_variants`, `copies`) for converted rows produced by multiple distinct raw rows."""
    validate_comparable(schema, target.schema)
    cells = cast_cells(target, schema)
    raw_hash = strict_digest(
        [cell for cell, _ in _converted_cell_pairs(target, schema)]
    )
    hashed = target.select(
        as_struct(cells).alias("row"),
        strict_digest(cells).alias("digest"),
        raw_hash.alias("raw"),
    )
    variants = hashed.groupBy("digest", "raw").count()
    digest_counts = variants.groupBy("digest").agg(
        count("*").alias("raw_variants"), F.sum("count").alias("copies")
    )
    duplicates, key_counts = prepare_lookup_inputs(
        digest_counts, "digest", "copies", "raw_variants > 1"
    )
    joined = sparse_lookup_join(hashed.drop("raw"), duplicates, "digest", key_counts)
    return joined.select("row", "raw_variants", "copies").distinct()


def _converted_cell_pairs(
    target: DataFrame, schema: StructType
) -> list[tuple[Cell, Cell]]:
    """Return a (raw, converted) cell pair for each column whose type changes."""
    validate_comparable(schema, target.schema)
    raw_cells = {cell.name: cell for cell in get_cells(target)}
    return [
        (raw_cells[cell.name], cell)
        for cell in cast_cells(target, schema)
        if not same_type(cell.type, raw_cells[cell.name].type)
    ]


def _conversion_outcomes(target: DataFrame, schema: StructType) -> dict[str, Column]:
    """Map each converted column to an expression yielding 'failed', 'altered', 'kept', or null for null input."""
    return {
        raw.name: when(raw.value.isNull(), None)
        .when(converted.value.isNull(), "failed")
        .when(equal_null(convert(converted, raw.type), raw.value), "kept")
        .otherwise("altered")
        for raw, converted in _converted_cell_pairs(target, schema)
    }
