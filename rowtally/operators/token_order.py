"""Prepare token sets for the similarity join by hashing tokens to 64 bits and sorting them rarest first."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer, expr, xxhash64

from rowtally.operators.lookup import lookup_join
from rowtally.operators.sides import SIDES, is_side
from rowtally.sources.scratch import Staged, stage

# A token found in at most this many sets is rare: its bucket is small, so its exact count does not matter.
RARE_TOKEN_THRESHOLD = 32

SET_COLUMNS = ["id", "tokens", "size", "rare", "bits"]


@dataclass(frozen=True)
class OrderedSets:
    """One side of a similarity join: staged `order_tokens` output with a unique `id`, and its size metrics."""

    df: DataFrame
    count: int
    longest: int
    tokens: int
    posting_bytes: int

    def where(self, condition: str) -> "OrderedSets":
        """Filter the sets, keeping the existing metrics as upper bounds."""
        return replace(self, df=self.df.where(condition))

    def with_postings_of(self, posting_bytes: int) -> "OrderedSets":
        return replace(self, posting_bytes=posting_bytes)


def find_frequent_tokens(sets: DataFrame) -> DataFrame:
    """Return (`token`, `count`) for each token in the `tokens` arrays whose count exceeds `RARE_TOKEN_THRESHOLD`."""
    return (
        _explode_token_hashes(sets.select("tokens"))
        .groupBy("token")
        .count()
        .where(col("count") > RARE_TOKEN_THRESHOLD)
    )


def order_tokens(sets: DataFrame, frequent_tokens: Staged) -> DataFrame:
    """Sort each `tokens` array by the counts in `frequent_tokens`; the other columns must uniquely identify the set.

    Adds `size`, `rare` (the number of leading rare tokens) and `bits` (a 64-bit signature of the set). The join
    is correct with any counts as long as both sides use the same ones; accurate counts make it fast.
    """
    tokens_with_counts = lookup_join(
        _explode_token_hashes(sets),
        frequent_tokens,
        "token",
        "left",
        key_counts=frequent_tokens.df,
    )
    return tokens_with_counts.groupBy(*sets.drop("tokens").columns).agg(
        expr("sort_array(collect_list(struct(count, token))).token AS tokens"),
        expr("int(count(*)) AS size"),
        expr("int(count_if(count IS NULL)) AS rare"),
        expr("bit_xor(shiftleft(1L, int(token & 63))) AS bits"),
    )


def stage_sets(ordered: DataFrame) -> OrderedSets:
    """Stage the output of `order_tokens`."""
    staged = stage(ordered, measures=_set_size_metrics("size"))
    return OrderedSets(staged.df, *staged.metrics["measures"])


def stage_sides(ordered: DataFrame) -> tuple[OrderedSets, OrderedSets]:
    """Stage `order_tokens` output that has a `side` column, and return the source and target sets."""
    return split_sides(stage_both_sides(ordered))


def stage_both_sides(ordered: DataFrame) -> Staged:
    return stage(
        ordered,
        **{
            side: _set_size_metrics(f"if(side = '{side}', size, NULL)")
            for side in SIDES
        },
    )


def split_sides(staged: Staged) -> tuple[OrderedSets, OrderedSets]:
    """Split the output of `stage_both_sides` into the source and target sets."""
    source, target = (
        OrderedSets(staged.df.where(is_side(side)), *staged.metrics[side])
        for side in SIDES
    )
    return source, target


def _set_size_metrics(size_expr: str) -> Column:
    """Aggregate the `OrderedSets` metrics, assuming at most two postings per token, each holding half a set."""
    sums = (
        f"nvl(sum({size_expr}), 0), nvl(sum({size_expr} * ({size_expr} * 8L + 160)), 0)"
    )
    return expr(f"array(count({size_expr}), nvl(max({size_expr}), 0), {sums})")


def _explode_token_hashes(sets: DataFrame) -> DataFrame:
    # Use explode_outer: with plain explode, Spark evaluates the tokens two more times to check for an empty array.
    tokens = sets.withColumn("token", explode_outer("tokens")).where(
        "token IS NOT NULL"
    )
    return tokens.withColumn("token", xxhash64("token")).drop("tokens")
