"""Separate reviewed and accepted differences from those that are still open."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rowtally.functions.cells import get_cells
from rowtally.functions.identity import md5_digest, identifier
from rowtally.operators.copies import expand_copies
from rowtally.operators.exact import distinct_unmatched, stage_with_max_copies


class AcceptanceSplit(NamedTuple):
    """Unmatched rows (`side`, `row`), including duplicates, split into accepted and open differences."""

    accepted: DataFrame
    open: DataFrame


def split_by_acceptance(
    source_df: DataFrame, target_df: DataFrame, accepted_df: DataFrame
) -> AcceptanceSplit:
    """Split unmatched rows by whether `accepted_df` (`side`, `identifier`) lists them at least once."""
    accepted_keys_df = (
        accepted_df.select("side", md5_digest("identifier").alias("key"))
        .distinct()
        .withColumn("accepted", lit(True))
    )
    unmatched_df = distinct_unmatched(source_df, target_df)
    keyed_df = unmatched_df.withColumn(
        "key", md5_digest(identifier(get_cells(unmatched_df, "row")))
    )
    staged = stage_with_max_copies(
        keyed_df.join(accepted_keys_df, ["side", "key"], "left").drop("key")
    )
    expanded_df = expand_copies(staged.df, staged.metrics["most_copies"])
    return AcceptanceSplit(
        *(
            expanded_df.where(condition).select("side", "row")
            for condition in ("accepted", "accepted IS NULL")
        )
    )
