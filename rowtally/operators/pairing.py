"""Pair changed rows for comparison. A pairs DataFrame holds the two rows in `source` and `target` structs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from rowtally.errors import RowCountMismatch
from rowtally.functions.cells import annotate, get_cell_pairs, get_cells
from rowtally.functions.similarity import (
    DEFAULT_THRESHOLD,
    all_tokens,
    threshold_to_fraction,
    meets_threshold,
    row_tokens,
    shared_tokens,
)
from rowtally.operators.classify import Classification
from rowtally.operators.lookup import lookup_join
from rowtally.operators.sides import SIDES, SOURCE, TARGET, is_side


def require_equal_counts(
    classification: Classification, keep_duplicates: bool = False
) -> None:
    """Raise `RowCountMismatch` unless both sides have the same number of changed rows."""
    source_count, target_count = classification.changed_counts(keep_duplicates)
    if source_count != target_count:
        raise RowCountMismatch(source_count, target_count)


def pair_by_position(
    classification: Classification, keep_duplicates: bool = False
) -> DataFrame:
    """Inner join each side's changed rows on sort position, returning (`ordinal`, `source`, `target`).

    A change in a leading column reorders the row and misaligns every pair between its old and new positions.
    """
    source, target = classification.changed_in_order(keep_duplicates)
    return source.toDF("ordinal", SOURCE).join(
        target.toDF("ordinal", TARGET).hint("merge"), "ordinal"
    )


def pair_with_best_target(classification: Classification) -> DataFrame:
    """Pair each distinct changed source row with its most similar target row, breaking ties by sort order."""
    matches = _with_best_match(
        classification, classification.rows.df.where(is_side(SOURCE))
    )
    return matches.selectExpr("row AS source", "partner AS target")


def pair_by_best_match(classification: Classification) -> DataFrame:
    """Pair each distinct changed row on either side with its best match on the other; mutual matches appear once."""
    matches = _with_best_match(classification, classification.rows.df).where(
        "side = 'source' OR partners_pick != id"
    )
    return matches.selectExpr(
        *[f"if(side = '{side}', row, partner) AS {side}" for side in SIDES]
    )


def annotate_pairs(pairs: DataFrame) -> DataFrame:
    """Merge each pair into a single `row` struct of strings, showing both values for cells that differ."""
    row = struct(
        *[
            annotate(source, target).alias(source.name)
            for source, target in get_cell_pairs(pairs)
        ]
    )
    return pairs.withColumn("row", row).drop(*SIDES)


def cell_diff(
    classification: Classification, keep_duplicates: bool = False
) -> DataFrame:
    """Pair changed rows by position and annotate them as (`ordinal`, `row`). Raise if the row counts differ."""
    require_equal_counts(classification, keep_duplicates)
    return annotate_pairs(pair_by_position(classification, keep_duplicates))


def score_pairs(pairs: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add `shared_tokens`, `all_tokens`, `jaccard` and `is_similar` to a pairs DataFrame."""
    tokens = {f"{side}_tokens": row_tokens(get_cells(pairs, side)) for side in SIDES}
    overlap = col("shared_tokens")
    union_size = col("all_tokens")
    return (
        pairs.withColumns(tokens)
        .withColumns(
            {"shared_tokens": shared_tokens(*tokens), "all_tokens": all_tokens(*tokens)}
        )
        .withColumn("jaccard", overlap / union_size)
        .withColumn(
            "is_similar",
            meets_threshold(
                overlap, overlap + union_size, threshold_to_fraction(threshold)
            ),
        )
        .drop(*tokens)
    )


def _with_best_match(classification: Classification, rows: DataFrame) -> DataFrame:
    """Join each row to its best match, adding `partner` and `partners_pick`, the id of the partner's own best match."""
    staged = classification.rows
    partners = staged.narrowed(
        staged.df.selectExpr(
            "id AS partner_id", "row AS partner", "partner_id AS partners_pick"
        )
    )
    return lookup_join(rows.where("partner_id IS NOT NULL"), partners, "partner_id")
