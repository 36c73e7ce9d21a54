"""Plan and apply the minimal inserts and deletes that turn one multiset of rows into another."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from rowtally.functions.identity import strict_digest
from rowtally.operators.copies import expand_copies
from rowtally.operators.exact import (
    join_digest_counts,
    stage_with_max_copies,
    count_by_digest,
    with_digest,
)
from rowtally.operators.lookup import lookup_join
from rowtally.operators.sides import pack, union_source_and_target
from rowtally.sources.scratch import stage


def plan_repairs(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return (`repair`, `copies`, `row`) for each distinct row whose count differs between the tables."""
    rows = with_digest(union_source_and_target(source, target), strict_digest)
    return (
        join_digest_counts(
            rows, count_by_digest(rows), "source_copies != target_copies"
        )
        .selectExpr(
            "if(source_copies > target_copies, 'insert', 'delete') AS repair",
            "abs(source_copies - target_copies) AS copies",
            "row",
        )
        .distinct()
    )


def apply_repairs(df: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply a saved repair plan to `df`. Only rows affected by deletes are aggregated; the rest pass through."""
    delete_repairs = with_digest(repairs.where("repair = 'delete'"), strict_digest)
    delete_counts = stage(delete_repairs.selectExpr("digest", "copies AS surplus"))
    joined = lookup_join(
        with_digest(pack(df), strict_digest), delete_counts, "digest", "left"
    )
    remaining_counts = (
        joined.where("surplus IS NOT NULL")
        .groupBy("row", "surplus")
        .agg((count("*") - col("surplus")).alias("copies"))
        .drop("surplus")
    )
    row_counts = stage_with_max_copies(
        remaining_counts.unionByName(
            repairs.where("repair = 'insert'").select("row", "copies")
        )
    )
    expanded_rows = expand_copies(row_counts.df, row_counts.metrics["most_copies"])
    return (
        joined.where("surplus IS NULL")
        .select("row.*")
        .union(expanded_rows.select("row.*"))
    )


def has_same_rows(source: DataFrame, target: DataFrame) -> bool:
    """Return whether two tables contain the same rows, compared cell by cell, with the same counts."""
    return (
        count_by_digest(
            with_digest(union_source_and_target(source, target), strict_digest)
        )
        .where("source_copies != target_copies")
        .isEmpty()
    )
