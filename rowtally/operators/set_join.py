"""Exact set similarity join: find pairs of token sets whose Jaccard index meets a threshold.

Prefix filtering compares sets only within the buckets of their rarest tokens (see `postings`). Bucket sizes
are measured before the join, and skewed buckets use a separate exact algorithm (see `crowded`). No pair is
missed, and finding only each set's best match stays cheap even when a third of all sets are mutually similar.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from rowtally.functions.similarity import (
    DEFAULT_THRESHOLD,
    threshold_to_fraction,
    meets_threshold,
    shared_tokens,
)
from rowtally.operators.crowded import (
    TailMatches,
    select_best_partners,
    find_skewed_buckets,
    match_crowded,
    needs_skew_handling,
)
from rowtally.operators.lookup import lookup_join
from rowtally.operators.postings import (
    build_prefix_postings,
    split_into_sub_buckets,
    join_postings,
)
from rowtally.operators.sides import SIDES, SOURCE, TARGET, labelled_union, is_side
from rowtally.operators.token_order import (
    SET_COLUMNS,
    OrderedSets,
    find_frequent_tokens,
    order_tokens,
    stage_sets,
    stage_sides,
)
from rowtally.session import broadcast_threshold
from rowtally.sources.scratch import Staged, stage

# Postings of larger sets omit their tokens, because including them is quadratic in the set size.
CARRIED_TOKENS = 128

_JACCARD = "shared / (sizes - shared) AS jaccard"


@dataclass(frozen=True)
class Matches:
    """The result of a similarity search, readable as all pairs or as only the best matches."""

    found: DataFrame
    crowded: TailMatches | None

    def pairs(self) -> DataFrame:
        """Return the deduplicated similar pairs as (`source_id`, `target_id`, `shared`, `jaccard`)."""
        matches = (
            self.found.unionByName(self.crowded.all_pairs())
            if self.crowded
            else self.found
        )
        pairs = matches.groupBy("source_id", "target_id", "sizes").agg(
            F.max("shared").alias("shared")
        )
        return pairs.selectExpr("source_id", "target_id", "shared", _JACCARD)

    def connections(self) -> DataFrame:
        """Return edges with the same connected components as `pairs`, without listing all near-duplicate pairs."""
        edges = self.found.select("source_id", "target_id")
        return (
            edges.union(self.crowded.connections()) if self.crowded else edges
        ).distinct()

    def best_partners(self) -> DataFrame:
        """Return each matched set's best match as (`side`, `id`, `partner_id`, `jaccard`); ties go to the lowest id."""
        edges = self.found.selectExpr(
            "stack(2, 'source', source_id, target_id, 'target', target_id, source_id) AS (side, id, partner_id)",
            _JACCARD,
        )
        return select_best_partners(
            edges.unionByName(self.crowded.best_links()) if self.crowded else edges,
            "side",
            "id",
        )


def match_sides(sets: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> Matches:
    """Find similar source-target pairs in (`side`, `id`, `tokens`). `sets` is read twice."""
    return search(*prepare_sides(sets), threshold)


def similarity_self_join(
    sets: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return all similar pairs in (`id`, `tokens`), with the lower id as `source_id`. `sets` is read twice."""
    ordered = stage_sets(order_tokens(sets, stage(find_frequent_tokens(sets))))
    return search(ordered, ordered, threshold).pairs().where("source_id < target_id")


def prepare_sides(sets: DataFrame) -> tuple[OrderedSets, OrderedSets]:
    """Sort the tokens of (`side`, `id`, `tokens`) by their combined frequency across both sides."""
    return stage_sides(order_tokens(sets, stage(find_frequent_tokens(sets))))


def search(
    source: OrderedSets, target: OrderedSets, threshold: float = DEFAULT_THRESHOLD
) -> Matches:
    """Run the similarity join on two sides whose tokens were sorted by the same frequency counts."""
    fraction = threshold_to_fraction(threshold)
    return search_postings(
        build_sub_bucketed_postings(union_sides(source, target), fraction),
        source,
        target,
        fraction,
    )


def union_sides(source: OrderedSets, target: OrderedSets) -> DataFrame:
    return labelled_union(
        "side",
        {SOURCE: source.df.select(SET_COLUMNS), TARGET: target.df.select(SET_COLUMNS)},
    )


def build_sub_bucketed_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    return split_into_sub_buckets(
        build_prefix_postings(sets, threshold), threshold, col("frequent")
    )


def search_postings(
    postings: DataFrame, source: OrderedSets, target: OrderedSets, threshold: Fraction
) -> Matches:
    """Join source and target postings. Only `frequent` buckets are checked for skew; the others must be small."""
    tail_matches = None
    if needs_skew_handling(source.count * target.count, source.count + target.count):
        postings, tail_matches = _split_skewed_buckets(postings, threshold)
    return Matches(_join_directly(postings, source, target, threshold), tail_matches)


def _split_skewed_buckets(
    postings: DataFrame, threshold: Fraction
) -> tuple[DataFrame, TailMatches | None]:
    """Return the postings that can be joined directly, and the matches from the skewed buckets."""
    skewed = stage(
        find_skewed_buckets(postings.where("frequent")),
        pairs=F.sum("pairs"),
        most=F.max("count"),
    )
    if not skewed.rows or not needs_skew_handling(
        skewed.metrics["pairs"], skewed.metrics["most"]
    ):
        return postings, None
    joined = lookup_join(postings, skewed, "bucket", "left", key_counts=skewed.df)
    tail_matches = (
        match_crowded(joined.where("pairs > 0"), threshold)
        if skewed.metrics["pairs"]
        else None
    )
    return joined.where("pairs IS NULL"), tail_matches


def _join_directly(
    postings: DataFrame, source: OrderedSets, target: OrderedSets, threshold: Fraction
) -> DataFrame:
    has_long_sets = max(source.longest, target.longest) > CARRIED_TOKENS
    if has_long_sets:
        postings = postings.withColumn(
            "rest", expr(f"if(size <= {CARRIED_TOKENS}, rest, NULL)")
        )
    left, right = (postings.where(is_side(side)) for side in SIDES)

    # Spark's size estimate ignores the fan-out from sets to postings, so pick the strategy from the measured bound.
    broadcast_limit = broadcast_threshold(postings.sparkSession)
    if min(source.posting_bytes, target.posting_bytes) > broadcast_limit:
        right = right.hint("merge")
    elif source.posting_bytes < target.posting_bytes:
        left = broadcast(left)
    else:
        right = broadcast(right)

    pairs = join_postings(left, right, threshold)
    return (
        _verify_long_sets(pairs, source, target, threshold) if has_long_sets else pairs
    )


def _verify_long_sets(
    pairs: DataFrame, source: OrderedSets, target: OrderedSets, threshold: Fraction
) -> DataFrame:
    """Look up the tokens of candidate pairs whose postings omitted them, and apply the threshold."""
    pairs = stage(pairs.distinct()).df
    candidates = pairs.where("shared IS NULL")
    verified = candidates
    for side, sets in zip(SIDES, (source, target), strict=True):
        join_key = f"{side}_id"
        tokens = sets.df.selectExpr(f"id AS {join_key}", f"tokens AS {side}_tokens")
        token_lookup = Staged(tokens, sets.count, sets.posting_bytes, {})
        verified = lookup_join(
            verified,
            token_lookup,
            join_key,
            key_counts=candidates.groupBy(join_key).count(),
        )
    verified = verified.withColumn(
        "shared", shared_tokens("source_tokens", "target_tokens")
    )
    verified = verified.where(meets_threshold(col("shared"), col("sizes"), threshold))
    return pairs.where("shared IS NOT NULL").unionByName(
        verified.select(*pairs.columns)
    )
