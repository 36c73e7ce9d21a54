"""Candidate pair generation within buckets, for when only the connected components are needed.

A *posting* is (`key`, `indexed`, `entry`, `members`). Two entries can be linked only if they share a key under which
at least one of them is indexed. `entry` is a struct with a `node` field, and entries that sort higher are more
representative. An entry may represent several `members`, which share all its buckets.

Large groups of near-duplicates create oversized buckets with too many pairs to enumerate. Entries are therefore first
compared only with each bucket's *hub*, its most representative indexed entry, which merges most of such a group into
one component. After that, only cross-component pairs can change the result, so exactly those are generated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, pmod, xxhash64

from rowtally.llm.corpus import join_lookup, settle
from rowtally.operators.components import connected_components
from rowtally.operators.lookup import lookup_join
from rowtally.session import shuffle_partitions
from rowtally.sources.scratch import Staged

# Approximate maximum number of rows per side that a task compares for one key.
TILE_ROWS = 2_000


def with_hubs(postings: DataFrame) -> Staged:
    """Keep the postings of buckets that can produce a pair, adding the bucket's `hub` and an `is_hub` flag."""
    hub = expr("max(if(indexed, entry, NULL)) AS hub")
    buckets = postings.groupBy("key").agg(hub, F.sum("members").alias("count"))
    buckets = settle(buckets.where("count > 1 AND hub IS NOT NULL"))
    eligible = settle(
        lookup_join(
            postings,
            buckets.narrowed(buckets.df.drop("count")),
            "key",
            key_counts=buckets.df,
        )
    )
    return eligible.narrowed(
        eligible.df.withColumn("is_hub", expr("entry.node = hub.node"))
    )


def hub_pairs(postings: Staged, pair_filter: Column) -> DataFrame:
    """Return distinct node pairs (`a`, `b`) where `b` is a hub of `a`. `pair_filter` tests entries `a` and `b`."""
    pairs_df = (
        postings.df.selectExpr("entry AS a", "hub AS b")
        .where("a.node != b.node")
        .where(pair_filter)
    )
    return pairs_df.selectExpr("a.node AS a", "b.node AS b").distinct()


def cross_component_pairs(postings: Staged, pair_filter: Column) -> DataFrame:
    """Return distinct node pairs (`a`, `b`) that share a bucket, pass `pair_filter` and differ in `component`.

    Members of the hub's component are never compared with each other within that bucket.
    """
    buckets_df = postings.df.groupBy("key").agg(
        expr("max(if(is_hub, component, NULL)) AS leading"),
        expr("min(component) != max(component) AS mixed"),
    )
    mixed_keys = settle(buckets_df.where("mixed").drop("mixed"))
    if not mixed_keys.rows:
        return postings.df.selectExpr("entry.node AS a", "entry.node AS b").where(
            lit(False)
        )
    flagged_df = settle(
        join_lookup(postings, mixed_keys, "key").withColumn(
            "leads", expr("component = leading")
        )
    ).df
    probe_flags = expr("explode(if(leads, array(false), array(false, true)))")
    probe_df = flagged_df.where("indexed").withColumn("leads", probe_flags)
    pairs_df = grid_join(
        probe_df.selectExpr(
            "struct(key, leads) AS lane", "entry AS a", "component AS a_component"
        ),
        flagged_df.selectExpr(
            "struct(key, leads) AS lane", "entry AS b", "component AS b_component"
        ),
        "lane",
    )
    candidates_df = pairs_df.where("a_component != b_component").where(pair_filter)
    return candidates_df.selectExpr(
        "least(a.node, b.node) AS a", "greatest(a.node, b.node) AS b"
    ).distinct()


def cross_component_tiles(postings: Staged, weight: Column) -> DataFrame:
    """Assign the postings of multi-component buckets to tiles, adding `tile` and `party` (a group within the tile).

    Two postings of a bucket that differ in `component` have different `party` values in exactly one tile, so a task
    can enumerate the pairs without shuffling them. Each side of a tile has a `weight` of at most about `TILE_ROWS`.
    A bucket's heaviest component always has the highest `party` value, and no tile pairs it with itself.
    """
    weights = postings.df.groupBy("key", "component").agg(F.sum(weight).alias("weight"))
    sizes = weights.groupBy("key").agg(
        expr("max(struct(weight, component)) AS most"), F.sum("weight").alias("count")
    )
    grids = sizes.where("count > most.weight").selectExpr(
        "key",
        "count",
        "most.component AS heaviest",
        f"ceil((count - most.weight) / {TILE_ROWS}) AS light",
        f"if(count > {TILE_ROWS}, ceil(most.weight / {TILE_ROWS}), 0) AS heavy",
    )
    grids = settle(grids)
    hash_sql = "xxhash64(entry.node)"
    side_sql = f"if(component = heaviest AND heavy > 0, light + pmod({hash_sql}, heavy), pmod({hash_sql}, light))"
    salted_df = lookup_join(postings.df, grids, "key", key_counts=grids.df).withColumn(
        "side", expr(side_sql)
    )
    salted_df = salted_df.withColumn(
        "other",
        expr("explode(sequence(0L, if(side < light, light + heavy, light) - 1))"),
    )
    return salted_df.selectExpr(
        *postings.df.columns,
        "xxhash64(key, least(side, other), greatest(side, other)) AS tile",
        f"CASE WHEN side != other THEN side WHEN component = heaviest THEN {2**63 - 1}L ELSE component END AS party",
    )


def with_components(nodes: Staged, components: Staged) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    return join_lookup(nodes, components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def merge_components(components: Staged, links: Staged) -> Staged:
    """Return the connected components (`node`, `component`) after adding the edges in `links`."""
    if not links.rows:
        return components
    return connected_components(
        components.df.select("node", "component").union(links.df),
        components.rows + links.rows,
    )


def grid_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join staged tables that may both be skewed, splitting each hot key's pairs into bounded tiles."""
    keys_df = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    grids = keys_df.groupBy(key).agg(
        expr(f"ceil(count_if(is_left) / {TILE_ROWS}) AS rows"),
        expr(f"ceil(count_if(NOT is_left) / {TILE_ROWS}) AS columns"),
        count("*").alias("count"),
    )
    grids = settle(
        grids.where(f"rows * columns > 0 OR count > {TILE_ROWS}"), most=F.max("count")
    )
    if (grids.metrics["most"] or 0) <= TILE_ROWS:
        return left.join(right, key)

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid_df = lookup_join(
            df,
            grids.narrowed(grids.df.where("rows * columns > 0")),
            key,
            key_counts=grids.df,
        )
        tiled_df = with_grid_df.select(
            *df.columns,
            pmod(xxhash64(*df.columns), col(salt_col)).alias(salt_col),
            expr(f"explode(sequence(0L, {replica_col} - 1))").alias(replica_col),
        )
        # Fix the partition count, or Spark would coalesce tiles by byte size rather than by pair count.
        return tiled_df.repartition(
            shuffle_partitions(df.sparkSession), key, "rows", "columns"
        )

    joined = assign_tiles(left, "rows", "columns").join(
        assign_tiles(right, "columns", "rows"), [key, "rows", "columns"]
    )
    return joined.drop("rows", "columns")
