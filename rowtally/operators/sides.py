"""Helpers for combining the source and target tables into one DataFrame.

Operators nest the caller's columns in a struct named `row` to avoid name collisions with internal
columns. Use `select("side", "row.*")` to flatten the result.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from rowtally.operators.schema import align_types

SOURCE, TARGET = SIDES = ("source", "target")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def labelled_union(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, adding each one's name as the leading column `label_col`."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def pack(df: DataFrame) -> DataFrame:
    """Nest all columns in a single struct column `row`."""
    return df.select(struct("*").alias("row"))


def union_source_and_target(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union the source and the schema-aligned target as (`side`, `row`)."""
    return labelled_union(
        "side", {SOURCE: pack(source), TARGET: pack(align_types(target, source.schema))}
    )


def is_side(side: str) -> Column:
    if side not in SIDES:
        raise ValueError(f"A side is one of {SIDES}, not {side!r}")
    return col("side") == side


def counts_by_side(suffix: str) -> list[Column]:
    """Return aggregate expressions that count each side's rows as `source_<suffix>` and `target_<suffix>`."""
    return [expr(f"count_if(side = '{side}') AS {side}_{suffix}") for side in SIDES]
