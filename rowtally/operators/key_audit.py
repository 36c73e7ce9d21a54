"""Audit a candidate key across a migration, allowing for missing, duplicate or mistyped values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rowtally.functions.cells import quoted
from rowtally.functions.identity import strict_digest
from rowtally.operators.edits import changed_columns
from rowtally.operators.exact import with_digest
from rowtally.operators.lookup import sparse_lookup_join
from rowtally.operators.pairing import score_pairs
from rowtally.operators.sides import SIDES, counts_by_side, union_source_and_target
from rowtally.sources.scratch import stage


def audit_key(source: DataFrame, target: DataFrame, key_column: str) -> DataFrame:
    """Return (`key`, `verdict`, `source_rows`, `target_rows`, `changed_columns`, `jaccard`) per `key_column` value.

    The verdict is the first that applies: 'no_key' (null), 'only_in_source', 'only_in_target', 'equal' (both sides
    have the same distinct rows), 'changed' (one distinct row on each side) or 'ambiguous'. Changed keys also include
    the differing columns and the rows' Jaccard index, with no threshold applied. Verdicts are computed from digest
    counts that are partially aggregated before the shuffle; full rows are fetched only for changed keys.
    """
    rows = union_source_and_target(source, target).withColumn(
        "key", col(f"row.{quoted(key_column)}")
    )
    variants = (
        with_digest(rows, strict_digest)
        .groupBy("key", "digest")
        .agg(*counts_by_side("copies"))
    )
    verdict_sql = """CASE WHEN key IS NULL THEN 'no_key'
                      WHEN sum(target_copies) = 0 THEN 'only_in_source'
                      WHEN sum(source_copies) = 0 THEN 'only_in_target'
                      WHEN bool_and(source_copies > 0 AND target_copies > 0) THEN 'equal'
                      WHEN count_if(source_copies > 0) = 1 AND count_if(target_copies > 0) = 1 THEN 'changed'
                      ELSE 'ambiguous' END AS verdict"""
    totals = [F.sum(f"{side}_copies").alias(f"{side}_rows") for side in SIDES]
    key_summary = stage(variants.groupBy("key").agg(expr(verdict_sql), *totals)).df

    key_counts = key_summary.selectExpr("key", "source_rows + target_rows AS count")
    changed_rows = sparse_lookup_join(
        rows, stage(key_summary.where("verdict = 'changed'")), "key", key_counts
    )
    pairs = changed_rows.groupBy(key_summary.columns).agg(
        *[
            expr(f"first(row) FILTER (WHERE side = '{side}') AS {side}")
            for side in SIDES
        ]
    )
    change_details = score_pairs(pairs).select(
        *key_summary.columns, changed_columns(pairs), "jaccard"
    )
    return change_details.unionByName(
        key_summary.where("verdict != 'changed'"), allowMissingColumns=True
    )
