"""Infer human-readable rules that explain changed cells, and the condition under which each rule applies.

Each changed cell yields candidate rules that map its source value to its target value, with parameters derived
from the two values. Each cell is assigned its candidate with the highest support, and rules with too few
cells are pruned. Each remaining rule is then given the source-row condition that best predicts it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from rowtally.functions.cells import TIME_TYPES, Cell, cell_text, get_cells
from rowtally.learning.rule_proposals import proposals
from rowtally.operators.edits import changed_cells
from rowtally.operators.lookup import lookup_join, sparse_lookup_join
from rowtally.operators.sides import SOURCE
from rowtally.sources.scratch import stage

UNEXPLAINED = "unexplained"
ANY_ROW = "any row"

# Minimum fraction of a rule's cells that a condition must cover, and minimum lift over the rule's base rate.
_MIN_COVERAGE = 0.8
_MIN_LIFT = 1.5
# The probability that a rule's cells meet a condition by chance must be below exp(-_MIN_EVIDENCE).
_MIN_EVIDENCE = 15

_RULE_KEYS = ["column_name", "rule"]


def infer_change_rules(
    pairs: DataFrame, source_df: DataFrame, min_cells: int = 3
) -> DataFrame:
    """Return one row per column and rule for (`source`, `target`) pairs whose source rows come from `source_df`.

    `cell_count` and `column_share` are the number and fraction of the column's changed cells that the rule explains.
    Cells with no rule are reported as 'unexplained'. `applies_where` is a condition on the source row,
    `rows_in_scope` counts the source rows that meet it, and `hit_rate` is the fraction of those changed by the rule.

    `min_cells` is the minimum support for a rule, regardless of table size. Increase it to suppress spurious rules.
    """
    cells_df = explain_changed_cells(
        pairs,
        min_cells,
        _candidate_conditions(get_cells(pairs, SOURCE)).alias("conditions"),
    )
    example = expr(
        "min(struct(nvl(length(source_value), 0), source_value, target_value)) AS example"
    )
    rules_df = stage(
        cells_df.groupBy(_RULE_KEYS).agg(count("*").alias("cell_count"), example)
    ).df
    column_totals = stage(
        rules_df.groupBy("column_name").agg(F.sum("cell_count").alias("column_cells"))
    )
    return _with_scopes(
        lookup_join(rules_df, column_totals, "column_name"), cells_df, source_df
    ).selectExpr(
        *_RULE_KEYS,
        "cell_count",
        "cell_count / column_cells AS column_share",
        "applies_where",
        "rows_in_scope",
        "hit_rate",
        "example.source_value AS example_source",
        "example.target_value AS example_target",
    )


def explain_changed_cells(
    pairs: DataFrame, min_cells: int, *extra_cols: Column
) -> DataFrame:
    """Return each changed cell with its assigned `rule`, plus `extra_cols` evaluated on its row pair."""
    cells = stage(
        proposals(changed_cells(pairs), get_cells(pairs, SOURCE)).select(
            monotonically_increasing_id().alias("id"),
            "column_name",
            "source_value",
            "target_value",
            "proposals",
            *extra_cols,
        )
    )
    has_min_support = col("count") >= min_cells
    candidates_df = cells.df.select(
        "id", "column_name", posexplode("proposals").alias("preference", "rule")
    )
    candidates_df = candidates_df.withColumn("rule_id", xxhash64(*_RULE_KEYS))
    support = stage(candidates_df.groupBy("rule_id").count().where(has_min_support))
    best_rules_df = stage(
        lookup_join(candidates_df, support, "rule_id", key_counts=support.df)
        .groupBy("id")
        .agg(expr("min(struct(-count, preference, rule, rule_id)) AS best"))
        .select("id", "best.rule", "best.rule_id")
    ).df
    frequent_rules = stage(
        best_rules_df.groupBy("rule_id").count().where(has_min_support)
    )
    explained_df = lookup_join(
        best_rules_df,
        frequent_rules,
        "rule_id",
        "left_semi",
        key_counts=frequent_rules.df,
    )
    return cells.df.join(explained_df, "id", "left").fillna({"rule": UNEXPLAINED})


def _with_scopes(
    rules_df: DataFrame, cells_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Add each rule's highest-lift condition, falling back to `ANY_ROW` if none meets the thresholds."""
    cell_conditions_df = cells_df.select(
        *_RULE_KEYS, explode("conditions").alias("applies_where")
    )
    hits_df = cell_conditions_df.groupBy(*_RULE_KEYS, "applies_where").agg(
        count("*").alias("hits")
    )
    candidates = stage(
        hits_df.join(rules_df, _RULE_KEYS).where(
            f"hits >= cell_count * {_MIN_COVERAGE}"
        )
    )

    row_conditions_df = source_df.select(
        explode(_candidate_conditions(get_cells(source_df))).alias("applies_where")
    )
    distinct_conditions = candidates.narrowed(
        candidates.df.select("applies_where").distinct()
    )
    sizes_df = (
        sparse_lookup_join(row_conditions_df, distinct_conditions, "applies_where")
        .groupBy("applies_where")
        .count()
    )
    return (
        candidates.df.join(
            sizes_df.withColumnRenamed("count", "rows_in_scope"), "applies_where"
        )
        .selectExpr(
            "*",
            "hits / rows_in_scope AS hit_rate",
            "hits / rows_in_scope / cell_count * max(rows_in_scope) OVER (PARTITION BY column_name, rule) AS lift",
        )
        .where(
            f"applies_where = '{ANY_ROW}' OR (lift >= {_MIN_LIFT} AND (hits - 1) * ln(lift) >= {_MIN_EVIDENCE})"
        )
        .withColumn(
            "place",
            expr(
                "rank() OVER (PARTITION BY column_name, rule ORDER BY lift DESC, applies_where)"
            ),
        )
        .where("place = 1")
    )


def _candidate_conditions(cells: list[Cell]) -> Column:
    """Build an array of human-readable conditions that a row meets.

    Includes `ANY_ROW`, each cell's value, the year and month of each date or timestamp, and non-ASCII string flags.
    """
    conditions = [lit(ANY_ROW)]
    for cell in cells:
        text = cell_text(cell)
        equality_condition = concat(lit(f"{cell.name} = '"), text, lit("'"))
        conditions.append(
            when(cell.value.isNull(), f"{cell.name} is null").otherwise(
                equality_condition
            )
        )
        if isinstance(cell.type, TIME_TYPES):
            periods = [
                substring(text, 1, len(period)) for period in ("yyyy", "yyyy-MM")
            ]
            conditions += [
                concat(lit(f"{cell.name} in "), period) for period in periods
            ]
        elif isinstance(cell.type, StringType):
            conditions.append(
                when(octet_length(text) > length(text), f"{cell.name} is not ASCII")
            )
    return array_compact(array(*conditions))
