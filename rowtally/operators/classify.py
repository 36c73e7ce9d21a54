"""Classify unmatched rows as changed, lost or added.

An unmatched row is *changed* if it is similar to an unmatched row on the other side, and an *orphan*
otherwise. Exactly matched rows are excluded from similarity matching.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)

from rowtally.functions.cells import get_cells
from rowtally.functions.identity import RowHasher, text_digest
from rowtally.functions.similarity import DEFAULT_THRESHOLD, Tokenizer, row_tokens
from rowtally.operators.copies import expand_copies
from rowtally.operators.exact import distinct_unmatched
from rowtally.operators.ordering import RunningTotals, row_order, with_order_id
from rowtally.operators.set_join import match_sides
from rowtally.operators.sides import SIDES, is_side
from rowtally.sources.scratch import Staged, stage

_IS_CHANGED = "partner_id IS NOT NULL"
_IS_ORPHAN = "partner_id IS NULL"


@dataclass(frozen=True)
class Classification:
    """Distinct unmatched rows, each with its best similarity match, if any.

    `rows` contains `side`, `row`, `copies`, `id` (ordered by `row`), `partner_id` and `jaccard`.
    """

    rows: Staged

    @property
    def orphans(self) -> DataFrame:
        """Orphan rows (`side`, `row`) from both sides, including duplicates."""
        return self._all_copies(self.rows.df.where(_IS_ORPHAN)).select("side", "row")

    def only_in(self, side: str) -> DataFrame:
        """Return one side's orphan rows in the source schema, including duplicates."""
        return self.orphans.where(is_side(side)).select("row.*")

    def changed(self, keep_copies: bool = False) -> DataFrame:
        """Return changed rows (`side`, `row`) from both sides, deduplicated unless `keep_copies` is set."""
        changed_df = self.rows.df.where(_IS_CHANGED)
        return (self._all_copies(changed_df) if keep_copies else changed_df).select(
            "side", "row"
        )

    def changed_counts(self, keep_copies: bool = False) -> tuple[int, int]:
        """Return the number of changed rows in the source and target."""
        source, target = (
            self.rows.metrics[f"changed_{side}_{'copies' if keep_copies else 'rows'}"]
            for side in SIDES
        )
        return source, target

    def orphan_counts(self) -> tuple[int, int]:
        """Return the number of orphan rows in the source and target, including duplicates."""
        source, target = (self.rows.metrics[f"orphan_{side}_copies"] for side in SIDES)
        return source, target

    def changed_in_order(
        self, keep_copies: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return source and target changed rows (`ordinal`, `row`), each numbered from 1 ordering by all columns."""
        changed_df = self.rows.df.where(_IS_CHANGED)
        weight = col("copies") if keep_copies else lit(1)
        totals = RunningTotals(
            changed_df, **{side: when(is_side(side), weight) for side in SIDES}
        )

        def number_side_rows(side: str) -> DataFrame:
            side_df = changed_df.where(is_side(side)).withColumn(
                "ordinal", totals.through_row(side)
            )
            if keep_copies:
                side_df = self._all_copies(side_df).withColumn(
                    "ordinal", expr("ordinal - copies + copy")
                )
            return side_df.select("ordinal", "row")

        source, target = map(number_side_rows, SIDES)
        return source, target

    def _all_copies(self, df: DataFrame) -> DataFrame:
        return expand_copies(df, self.rows.metrics["most_copies"])


def classify_unmatched(
    source: DataFrame,
    target: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    row_hasher: RowHasher = text_digest,
    tokenizer: Tokenizer = row_tokens,
) -> Classification:
    """Classify the unmatched rows of two tables as changed rows or orphans."""
    unmatched_df = distinct_unmatched(source, target, row_hasher)
    return classify(
        stage(with_order_id(unmatched_df, row_order(unmatched_df))).df,
        threshold,
        tokenizer,
    )


def classify(
    unmatched_df: DataFrame, threshold: float, tokenizer: Tokenizer = row_tokens
) -> Classification:
    """Classify staged, deduplicated unmatched rows (`id`, `side`, `row`, `copies`)."""
    best_matches = match_sides(
        token_sets(unmatched_df, tokenizer), threshold
    ).best_partners()
    metrics = {"most_copies": "max(copies)"}
    for side in SIDES:
        metrics[f"changed_{side}_rows"] = f"count_if(side = '{side}' AND {_IS_CHANGED})"
        metrics[f"changed_{side}_copies"] = (
            f"sum(if(side = '{side}' AND {_IS_CHANGED}, copies, 0))"
        )
        metrics[f"orphan_{side}_copies"] = (
            f"sum(if(side = '{side}' AND {_IS_ORPHAN}, copies, 0))"
        )
    rows = unmatched_df.select("id", "side", "row", "copies").join(
        best_matches, ["side", "id"], "left"
    )
    return Classification(
        stage(
            rows, **{name: expr(f"coalesce({sql}, 0)") for name, sql in metrics.items()}
        )
    )


def token_sets(df: DataFrame, tokenizer: Tokenizer = row_tokens) -> DataFrame:
    """Tokenize the `row` struct and return (`side`, `id`, `tokens`)."""
    return df.select("side", "id", tokenizer(get_cells(df, "row")).alias("tokens"))


def threshold_sweep(
    source: DataFrame, target: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Count changed and orphan rows, including duplicates, at each percentage threshold.

    A single similarity join at the lowest threshold finds each row's best score, which is reused for the others.
    """
    rows = stage(
        distinct_unmatched(source, target).withColumn(
            "id", monotonically_increasing_id()
        )
    ).df
    matches = match_sides(token_sets(rows), min(percents) / 100).best_partners()
    scores = rows.join(matches, ["side", "id"], "left").selectExpr(
        "side", "copies", "coalesce(jaccard, 0) AS jaccard"
    )

    def build_counts_expr(percent: int) -> str:
        sum_exprs = [
            f"coalesce(sum(if(side = '{side}' AND jaccard {op} {percent} / 100, copies, 0)), 0) AS {name}_{side}"
            for name, op in (("changed", ">="), ("only_in", "<"))
            for side in SIDES
        ]
        return f"struct({percent} AS threshold_percent, {', '.join(sum_exprs)})"

    sweep = array(*[expr(build_counts_expr(int(percent))) for percent in percents])
    return scores.agg(sweep.alias("sweep")).select(inline("sweep"))
