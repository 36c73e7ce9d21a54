"""Similarity threshold tuning from manually labelled pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, when

from rowtally.functions.similarity import DEFAULT_THRESHOLD
from rowtally.operators.ordering import RunningTotals, with_order_id
from rowtally.operators.pairing import score_pairs
from rowtally.sources.scratch import stage


def best_threshold(
    pairs_df: DataFrame, default_threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the observed score that maximises F1 on pairs (`source`, `target`, `label`), plus the default's F1.

    Ties go to the highest score. Pairs with a null label are ignored; the result is empty if no pair is labelled.
    """
    score_counts_df = (
        score_pairs(pairs_df.where("label IS NOT NULL"), default_threshold)
        .groupBy("jaccard", "is_similar")
        .agg(expr("count_if(label) AS same"), expr("count_if(NOT label) AS other"))
    )
    default_metrics = {
        name: expr(f"nvl(sum(if(is_similar, {name}, 0)), 0)")
        for name in ("same", "other")
    }
    sorted_scores = stage(
        with_order_id(score_counts_df, [desc("jaccard")]), **default_metrics
    )
    totals = RunningTotals(sorted_scores.df, same=col("same"), other=col("other"))

    def f1_score(true_positives: Column, false_positives: Column) -> Column:
        denominator = true_positives + false_positives + totals.total("same")
        return when(true_positives > 0, 2 * true_positives / denominator).otherwise(0.0)

    cumulative_df = sorted_scores.df.withColumns(
        {
            "true_positives": totals.through_row("same"),
            "false_positives": totals.through_row("other"),
        }
    )
    return (
        cumulative_df.select(
            col("jaccard").alias("best_threshold"),
            f1_score(col("true_positives"), col("false_positives")).alias("best_f1"),
            "true_positives",
            "false_positives",
            (totals.total("same") - col("true_positives")).alias("false_negatives"),
            f1_score(
                *[
                    lit(sorted_scores.metrics[key]).cast("long")
                    for key in default_metrics
                ]
            ).alias("default_f1"),
        )
        .orderBy(desc("best_f1"), desc("best_threshold"))
        .limit(1)
    )
