"""Cell-level diffs of paired rows. Each function takes a DataFrame of (`source`, `target`) pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    equal_null,
    explode,
    lit,
    lower,
    row_number,
    translate,
    when,
)
from pyspark.sql.types import StringType

from rowtally.functions.cells import get_cell_pairs, cell_text
from rowtally.operators.sides import SOURCE
from rowtally.sources.scratch import stage


def changed_cells(pairs: DataFrame) -> DataFrame:
    """Explode pairs into one row per changed cell, adding `column_name` and string `source_value`, `target_value`."""
    diff_exprs = [
        when(
            ~equal_null(source.value, target.value),
            array(lit(source.name), cell_text(source), cell_text(target)),
        )
        for source, target in get_cell_pairs(pairs)
    ]
    cells = pairs.withColumn("cell", explode(array(*diff_exprs))).where(
        "cell IS NOT NULL"
    )
    select_exprs = [
        "cell[0] AS column_name",
        "cell[1] AS source_value",
        "cell[2] AS target_value",
    ]
    return cells.selectExpr("*", *select_exprs).drop("cell")


def count_change_kinds(pairs: DataFrame) -> DataFrame:
    """Count changed cells by column and change type to distinguish formatting changes from data loss."""
    old = col("source_value")
    new = col("target_value")
    string_cols = [
        field.name
        for field in pairs.schema[SOURCE].dataType
        if isinstance(field.dataType, StringType)
    ]
    kind = (
        when(new.isNull(), "to_null")
        .when(old.isNull(), "from_null")
        .when(~col("column_name").isin(string_cols), "other")
        .when(
            translate(old, " \t\r\n", "") == translate(new, " \t\r\n", ""),
            "white_space",
        )
        .when(lower(old) == lower(new), "letter_case")
        .when(old.startswith(new), "cut_short")
        .otherwise("other")
    )
    return (
        changed_cells(pairs)
        .groupBy("column_name", kind.alias("change_kind"))
        .agg(count("*").alias("cell_count"))
    )


def changed_columns(pairs: DataFrame) -> Column:
    """Return the comma-separated names of the columns that differ in each pair."""
    names = [
        when(~equal_null(source.value, target.value), source.name)
        for source, target in get_cell_pairs(pairs)
    ]
    return concat_ws(",", *names).alias("changed_columns")


def count_change_patterns(pairs: DataFrame) -> DataFrame:
    """Count pairs by their set of changed columns, and compute each set's share of all pairs."""
    counts = pairs.groupBy(changed_columns(pairs)).agg(count("*").alias("pair_count"))
    patterns = stage(counts, pairs=F.sum("pair_count"))
    return patterns.df.withColumn(
        "pair_share", col("pair_count") / (patterns.metrics["pairs"] or 1)
    )


def top_substitutions(pairs: DataFrame, per_column: int = 10) -> DataFrame:
    """Return the most frequent value substitutions per column, with a 1-based rank in `ordinal`."""
    value_cols = ["source_value", "target_value"]
    counts = (
        changed_cells(pairs)
        .groupBy("column_name", *value_cols)
        .agg(count("*").alias("cell_count"))
    )
    # Spark applies the top-N limit within each partition before shuffling by column name.
    rank = row_number().over(
        Window.partitionBy("column_name").orderBy(desc("cell_count"), *value_cols)
    )
    ranked = counts.select(
        "column_name", rank.alias("ordinal"), *value_cols, "cell_count"
    )
    return ranked.where(col("ordinal") <= per_column)
