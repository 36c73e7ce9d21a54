"""Reconcile the totals of an amount column between two tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    when,
)

from rowtally.functions.cells import as_struct, quoted
from rowtally.functions.similarity import DEFAULT_THRESHOLD
from rowtally.operators.classify import classify
from rowtally.operators.exact import distinct_unmatched
from rowtally.operators.schema import cast_cells
from rowtally.operators.sides import SOURCE, TARGET, labelled_union, pack
from rowtally.sources.scratch import stage


def reconcile_amounts(
    source: DataFrame,
    target: DataFrame,
    amount_col: str,
    group_by: list[Column],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Reconcile sums of `amount_col`, grouped by `group_by` expressions over the type-aligned `row` struct.

    Invariant: `source` - `lost` + `added` + `edited` + `copies` = `target`. `lost` and `added` sum source and target
    orphans. `edited` is the target-minus-source difference for changed rows, and `copies` the same for matched rows.
    `unconverted` counts target amounts that became null when cast. Rows are matched across all groups.

    Only unmatched rows are shuffled. The contribution of matched rows is derived as the residual of the totals.
    """
    amount = col(f"row.{quoted(amount_col)}")
    unmatched_df = stage(
        distinct_unmatched(source, target).withColumn(
            "id", monotonically_increasing_id()
        )
    ).df
    classified_df = classify(unmatched_df, threshold).rows.df.select(
        expr("if(partner_id IS NULL, 'orphan ', 'changed ') || side AS kind"),
        "row",
        "copies",
        lit(False),
    )
    converted_df = target.select(
        as_struct(cast_cells(target, source.schema)).alias("row"),
        isnotnull(quoted(amount_col)).alias("given"),
    )
    dfs_by_side = {
        SOURCE: pack(source).withColumn("given", lit(False)),
        TARGET: converted_df,
    }
    rows = (
        labelled_union("kind", dfs_by_side)
        .selectExpr("kind", "row", "1L AS copies", "given")
        .union(classified_df)
    )

    def sum_amount(kind: str) -> Column:
        return coalesce(
            F.sum(when(col("kind") == kind, amount * col("copies"))), lit(0)
        )

    lost = sum_amount("orphan source")
    added = sum_amount("orphan target")
    edited = sum_amount("changed target") - sum_amount("changed source")
    return rows.groupBy(group_by).agg(
        sum_amount(SOURCE).alias("source"),
        lost.alias("lost"),
        added.alias("added"),
        edited.alias("edited"),
        (sum_amount(TARGET) - sum_amount(SOURCE) + lost - added - edited).alias(
            "copies"
        ),
        sum_amount(TARGET).alias("target"),
        count_if(col("given") & amount.isNull()).alias("unconverted"),
    )
