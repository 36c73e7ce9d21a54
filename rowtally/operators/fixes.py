"""Apply a change log of fixes to a table with no primary key.

The log has the columns `fix_id`, `issued_at`, `logged_at` and `fix_kind`, plus the table's columns. Fixes are
ordered by `issued_at`, then `fix_id`, and each id is applied once: 'insert' adds one copy of the row, 'delete'
removes all existing copies, and other kinds are ignored. Only a row's latest delete therefore matters, so
the log does not need to be replayed sequentially.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    expr,
    lit,
    percentile_approx,
    struct,
)

from rowtally.functions.cells import quoted
from rowtally.functions.identity import strict_digest
from rowtally.operators.exact import with_digest
from rowtally.operators.lookup import lookup_join
from rowtally.operators.sides import pack
from rowtally.sources.scratch import stage


def with_row_key(rows: DataFrame) -> DataFrame:
    """Add `row_key`, a hash shared by `row` structs that are equal in every cell."""
    return with_digest(rows, strict_digest).withColumnRenamed("digest", "row_key")


def prepare_fixes(fixes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the inserts and deletes of a batch or streaming log as (`turn`, `deletes`, `row`, `row_key`)."""
    return with_row_key(
        fixes.where("fix_kind IN ('insert', 'delete')").select(
            struct("issued_at", "fix_id").alias("turn"),
            expr("fix_kind = 'delete' AS deletes"),
            struct(*map(quoted, columns)).alias("row"),
        )
    )


def apply_fixes(df: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return the table with all fixes applied."""
    keyed_fixes = prepare_fixes(fixes, df.columns)
    inserts = keyed_fixes.where("NOT deletes").dropDuplicates(["turn"])
    rows = with_row_key(pack(df)).unionByName(inserts, allowMissingColumns=True)
    return (
        _with_last_delete(rows, keyed_fixes)
        .where("last_delete IS NULL OR turn > last_delete")
        .select("row.*")
    )


def compute_net_changes(fixes: DataFrame) -> DataFrame:
    """Aggregate fixes per `row_key`: whether the row was `deleted`, and the copies `inserted` since its last delete."""
    distinct_fixes = fixes.select("row_key", "turn", "deletes").distinct()
    return (
        _with_last_delete(distinct_fixes, fixes)
        .groupBy("row_key")
        .agg(
            bool_or("deletes").alias("deleted"),
            expr("count_if(last_delete IS NULL OR turn > last_delete) AS inserted"),
        )
    )


def split_by_log_time(fixes: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split a log by `logged_at` into at most `max_batches` consecutive batches of roughly equal size."""
    logged_at = col("logged_at")
    data_type = fixes.schema["logged_at"].dataType
    quantiles = [i / max_batches for i in range(max_batches)]
    bounds = (
        fixes.agg(
            array_distinct(percentile_approx(logged_at, quantiles)).cast(
                "array<string>"
            )
        ).first()[0]
        or []
    )
    cutoffs = [logged_at >= lit(bound).cast(data_type) for bound in bounds[1:]]
    return [
        fixes.where(lower & ~upper)
        for lower, upper in pairwise([lit(True), *cutoffs, lit(False)])
    ]


def _with_last_delete(rows: DataFrame, fixes: DataFrame) -> DataFrame:
    last_deletes = (
        fixes.where("deletes")
        .groupBy("row_key")
        .agg(F.max("turn").alias("last_delete"))
    )
    return lookup_join(rows, stage(last_deletes), "row_key", "left")
