"""Exact skew handling for similarity join buckets that are too large for pairwise comparison.

Three steps are applied in order, none of which drops a set:

1. Deduplicate: within a bucket, sets with the same size and remaining tokens form one suffix group (*tail*)
   and are compared once. For example, a million placeholder rows that differ only by ID form a single tail.
2. Split buckets that are still skewed by the next common token, as long as this reduces work.
3. Partition the remaining skewed buckets into bounded-size tiles that are compared in separate tasks.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    pmod,
    xxhash64,
)

from rowtally.functions.identity import content_digest
from rowtally.operators.lookup import lookup_join
from rowtally.operators.postings import (
    extend_prefixes,
    split_into_sub_buckets,
    join_postings,
    min_overlap,
    next_prefix_length,
)
from rowtally.operators.sides import SIDES, SOURCE, TARGET, counts_by_side, is_side
from rowtally.session import shuffle_partitions
from rowtally.sources.scratch import Staged, stage

# A bucket is considered skewed above this many pairs or postings.
BUCKET_PAIRS = 100_000
BUCKET_POSTINGS = 200_000
# Up to this many pairs across all skewed buckets, direct comparison is faster than skew handling.
NEGLIGIBLE_PAIRS = 4_000_000
# Pairs per new posting above which a split is worthwhile, and the maximum split depth.
SPLIT_GAIN = 50
MAX_SPLITS = 4
# Postings per side of a tile.
TILE_POSTINGS = 2_000
# Members per chunk when expanding a pair of tails into member pairs.
CHUNK_MEMBERS = 256


def needs_skew_handling(pairs: float, max_postings: int) -> bool:
    """Return whether the total pair count or the largest bucket's posting count is too high for a plain join."""
    return pairs > NEGLIGIBLE_PAIRS or max_postings > BUCKET_POSTINGS


def find_skewed_buckets(postings: DataFrame, *measures: Column) -> DataFrame:
    """Return (`bucket`, `source_postings`, `target_postings`, `count`, `pairs`) and `measures` per skewed bucket."""
    return (
        postings.groupBy("bucket")
        .agg(*counts_by_side("postings"), count("*").alias("count"), *measures)
        .withColumn("pairs", expr("double(source_postings) * target_postings"))
        .where(f"pairs > {BUCKET_PAIRS} OR count > {BUCKET_POSTINGS}")
    )


@dataclass(frozen=True)
class TailMatches:
    """Similar pairs in compressed form: every member of one tail is similar to every member of another.

    `members` has (`tail`, `id`), `tails` has (`tail`, `count`), and `pairs` has `sizes`, `shared` and the
    structs `source_id` and `target_id` (`tail`, `first`, `count`), where `first` is the minimum member ID.
    """

    members: DataFrame
    tails: Staged
    pairs: DataFrame

    def all_pairs(self) -> DataFrame:
        """Expand tail pairs into all member pairs, chunking to distribute large tail pairs across tasks."""
        num_chunks = ceil(col("count") / CHUNK_MEMBERS)
        members = lookup_join(
            self.members, self.tails, "tail", key_counts=self.tails.df
        )
        chunks = members.groupBy(
            "tail", pmod(xxhash64("id"), num_chunks).alias("chunk")
        ).agg(collect_list("id"))
        pairs = self.pairs
        for side in SIDES:
            chunk_expr = f"explode(sequence(0L, ceil({side}_id.count / {CHUNK_MEMBERS}) - 1)) AS chunk"
            pairs = (
                pairs.selectExpr("*", f"{side}_id.tail AS tail", chunk_expr)
                .repartition(shuffle_partitions(pairs.sparkSession), "tail", "chunk")
                .join(
                    chunks.toDF("tail", "chunk", f"{side}_ids").hint("merge"),
                    ["tail", "chunk"],
                )
                .drop("tail", "chunk", f"{side}_id")
            )
        return pairs.selectExpr(
            "explode(source_ids) AS source_id", "target_ids", "sizes", "shared"
        ).selectExpr("source_id", "explode(target_ids) AS target_id", "sizes", "shared")

    def connections(self) -> DataFrame:
        """Return edges linking each tail pair's minimum IDs, and each member to one similar tail's minimum ID."""
        representative_edges = self.pairs.select("source_id.first", "target_id.first")
        return self.best_links().select("id", "partner_id").union(representative_edges)

    def best_links(self) -> DataFrame:
        """Link each member to the minimum ID of its best-matching tail: (`side`, `id`, `partner_id`, `jaccard`)."""
        candidates = self.pairs.selectExpr(
            """stack(2, 'source', source_id.tail, target_id.first, 'target', target_id.tail, source_id.first)
               AS (side, tail, partner_id)""",
            "shared / (sizes - shared) AS jaccard",
        )
        best_matches = stage(select_best_partners(candidates, "side", "tail"))
        return lookup_join(
            self.members, best_matches, "tail", key_counts=self.tails.df
        ).drop("tail")


def select_best_partners(candidates: DataFrame, *keys: str) -> DataFrame:
    """Select the `partner_id` with the highest `jaccard` per key, breaking ties by lowest ID."""
    best_matches = candidates.groupBy(*keys).agg(
        expr("min(struct(-jaccard AS loss, partner_id)) AS best")
    )
    return best_matches.selectExpr(*keys, "best.partner_id", "-best.loss AS jaccard")


def match_crowded(postings: DataFrame, threshold: Fraction) -> TailMatches:
    """Find similar pairs between the source and target postings of skewed buckets."""
    tail_keys = ["side", "bucket", "size", "shared", "rest"]
    members = postings.withColumn("tail", content_digest(*tail_keys))
    tails = stage(
        members.groupBy("tail", *tail_keys).agg(
            F.min("id").alias("first"), count("*").alias("count")
        )
    )
    tail_postings = tails.df.selectExpr(
        "side",
        "struct(tail, first, count) AS id",
        "size",
        "bucket",
        "shared",
        "rest",
        "array_size(rest) + shared AS reach",
        "array_size(rest) + shared AS span",
        "aggregate(rest, 0L, (bits, token) -> bits ^ shiftleft(1L, int(token & 63))) AS bits",
    )
    matches = _split_and_join(tail_postings, threshold, MAX_SPLITS)
    return TailMatches(
        members.select("tail", "id"),
        tails.narrowed(tails.df.select("tail", "count")),
        matches.groupBy("source_id", "target_id", "sizes").agg(
            F.max("shared").alias("shared")
        ),
    )


def _split_and_join(
    postings: DataFrame, threshold: Fraction, remaining_splits: int
) -> DataFrame:
    should_split = lit(remaining_splits > 0) & (
        col("pairs") > col("new_postings") * SPLIT_GAIN
    )
    skewed = stage(
        find_skewed_buckets(
            postings, F.sum(next_prefix_length(threshold)).alias("new_postings")
        ).withColumn("split", should_split),
        splits=count_if("split"),
    )
    if not skewed.rows:
        return _join_sides(postings, threshold)

    annotated = lookup_join(postings, skewed, "bucket", "left", key_counts=skewed.df)
    matches = _join_sides(
        _tile_skewed_buckets(
            annotated.where("pairs IS NULL OR (pairs > 0 AND NOT split)")
        ),
        threshold,
    )
    if not skewed.metrics["splits"]:
        return matches

    parents = annotated.where("split").select(*postings.columns)
    # Very small sets can meet the threshold without another common token, so also keep them grouped by parent bucket.
    overlap_met = parents.where(col("shared") >= min_overlap(threshold)).withColumns(
        {
            "rest": F.slice("rest", 1, 0),
            "reach": col("shared"),
            "bucket": xxhash64("bucket"),
        }
    )
    children = split_into_sub_buckets(
        extend_prefixes(parents, threshold).unionByName(overlap_met),
        threshold,
        lit(True),
    )
    return matches.unionByName(
        _split_and_join(stage(children).df, threshold, remaining_splits - 1)
    )


def _tile_skewed_buckets(postings: DataFrame) -> DataFrame:
    """Salt both sides of each skewed bucket, replicating postings to form one bucket per pair of salt values."""
    num_salts = {
        side: f"ceil(coalesce({side}_postings, 1) / {TILE_POSTINGS})" for side in SIDES
    }
    salted = postings.selectExpr(
        "*",
        f"pmod(xxhash64(id), if(side = 'source', {num_salts[SOURCE]}, {num_salts[TARGET]})) AS own",
        f"explode(sequence(0L, if(side = 'source', {num_salts[TARGET]}, {num_salts[SOURCE]}) - 1)) AS other",
    )
    return salted.withColumn(
        "bucket",
        expr(
            "if(side = 'source', xxhash64(bucket, own, other), xxhash64(bucket, other, own))"
        ),
    )


def _join_sides(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Join with a fixed partition count, since these buckets need far more compute than their size suggests."""
    num_partitions = shuffle_partitions(postings.sparkSession)
    source, target = (
        postings.where(is_side(side)).repartition(num_partitions, "bucket")
        for side in SIDES
    )
    return join_postings(source, target.hint("merge"), threshold)
