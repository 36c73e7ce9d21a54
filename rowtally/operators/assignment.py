"""One-to-one matching on edges (`source_id`, `target_id`, `jaccard`) whose IDs are unique across both sides.

Connected components are independent, so small components are batched and solved locally within tasks.
Larger ones are solved exactly with iterative joins, so no task receives more than `TASK_EDGES` of their edges.
"""

import itertools
import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from rowtally.operators import graph_kernels
from rowtally.operators.augmenting import augment_in_parallel
from rowtally.operators.components import connected_components
from rowtally.operators.lookup import lookup_join
from rowtally.operators.ordering import number_rows
from rowtally.operators.sides import union_all
from rowtally.sources.scratch import Staged, stage

# Maximum edges of one component per task, and target number of edges per batch (`pack`) of small components.
TASK_EDGES = 400_000
PACK_EDGES = 10_000
# Maximum-weight matching is superlinear on dense components, so above this size it runs on a sparse core subgraph.
DIRECT_EDGES = 40_000
# Edges per node added to the core in the first iteration. The limit grows by this amount in each later iteration.
CORE_EDGES_PER_NODE = 3
# Jaccard scores are summed as integer multiples of this unit so that ties are exact.
WEIGHT_UNIT = 1e-12

_ENDS = ["source_id", "target_id"]
_EDGE = [*_ENDS, "jaccard"]
_EDGE_SCHEMA = "source_id long, target_id long, jaccard double"


def greedy_matching(edges: Staged) -> DataFrame:
    """Greedily select edges with no shared endpoints, by descending Jaccard score and then ascending IDs."""
    matched_dfs = []
    while True:
        batched_edges, large_edges = _split_by_size(edges, TASK_EDGES)
        matched_dfs.append(_greedy_match_per_pack(batched_edges))
        if large_edges is None:
            return union_all(matched_dfs)
        dominant = stage(_dominant_edges(large_edges))
        matched_dfs.append(dominant.df)
        for endpoint in _ENDS:
            large_edges = lookup_join(
                large_edges,
                dominant.narrowed(dominant.df.select(endpoint)),
                endpoint,
                "left_anti",
            )
        edges = stage(large_edges.select(_EDGE))


def max_weight_matching(edges: Staged) -> DataFrame:
    """Return the edges of a matching that maximizes the total Jaccard score."""
    return _matching_with_prices(
        edges, min(DIRECT_EDGES, TASK_EDGES), _solve_by_column_generation
    ).select(_EDGE)


def _split_by_size(edges: Staged, max_edges: int) -> tuple[DataFrame, DataFrame | None]:
    """Return small-component edges batched by `pack`, and any large-component edges staged with their `component`."""
    labels = connected_components(edges.df.select(_ENDS))
    small = lookup_join(
        edges.df, labels.narrowed(labels.df.toDF("source_id", "component")), "source_id"
    )
    large = None
    if edges.rows > max_edges:
        oversized = stage(
            small.groupBy("component").count().where(col("count") > max_edges)
        )
        if oversized.rows:
            joined = lookup_join(
                small, oversized, "component", "left", key_counts=oversized.df
            )
            small = joined.where("count IS NULL")
            large = stage(joined.where("count IS NOT NULL").drop("count")).df
    num_batches = max(1, math.ceil(edges.rows / PACK_EDGES))
    return (
        small.select(
            *_EDGE, pmod(xxhash64("component"), lit(num_batches)).alias("pack")
        ),
        large,
    )


def _apply_per_pack(
    batched_edges: DataFrame, kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return batched_edges.groupBy("pack").applyInArrow(
        lambda edges: kernel(edges.drop_columns("pack")), schema
    )


def _greedy_match_per_pack(batched_edges: DataFrame) -> DataFrame:
    return _apply_per_pack(batched_edges, graph_kernels.greedy, _EDGE_SCHEMA)


def _dominant_edges(edges: DataFrame) -> DataFrame:
    """Return edges that are guaranteed to be in the greedy matching.

    These are the edges ranked first at both endpoints, plus the greedy matching of each component's top
    `TASK_EDGES` edges. The latter speeds up progress on chains where each edge depends on the previous one.
    """
    ranked = number_rows(edges, ["component", desc("jaccard"), *_ENDS])
    min_ranks = [
        ranked.groupBy(key).agg(F.min("ordinal").alias("ordinal")).select("ordinal")
        for key in _ENDS
    ]
    mutual_best = ranked.join(
        min_ranks[0].join(min_ranks[1], "ordinal"), "ordinal", "left_semi"
    ).select(_EDGE)
    offsets = stage(
        ranked.groupBy("component").agg(
            F.min("ordinal").alias("start"), count("*").alias("count")
        )
    )
    top_df = lookup_join(ranked, offsets, "component", key_counts=offsets.df).where(
        f"ordinal < start + {TASK_EDGES}"
    )
    return mutual_best.unionByName(
        _greedy_match_per_pack(top_df.selectExpr(*_EDGE, "component AS pack"))
    ).distinct()


def _matching_with_prices(
    edges: Staged, max_edges: int, solve_large: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return a maximum-weight matching with each edge's `weight` and the target's dual `price` proving optimality."""
    small, large = _split_by_size(edges, max_edges)
    solved = _apply_per_pack(
        _with_weights(small),
        graph_kernels.best_total,
        f"{_EDGE_SCHEMA}, weight long, price long",
    )
    return (
        solved
        if large is None
        else solved.unionByName(solve_large(_with_weights(large.select(_EDGE))))
    )


def _solve_by_column_generation(edges: DataFrame) -> DataFrame:
    """Solve large components on a sparse core, adding only edges with a positive gain at the current dual prices.

    Large components are usually dense, so their core is small or disconnected. The matching is globally
    optimal once no edge outside the core has a weight above the sum of its endpoints' dual values.
    """
    core, candidates = edges.select(_EDGE).limit(0), edges.withColumn(
        "gain", col("weight")
    )
    for top_k in itertools.count(CORE_EDGES_PER_NODE, CORE_EDGES_PER_NODE):
        new_core = stage(
            union_all(
                [core, *[_top_edges_by_gain(candidates, key, top_k) for key in _ENDS]]
            ).distinct()
        )
        matching = stage(
            _matching_with_prices(new_core, TASK_EDGES, augment_in_parallel)
        )
        profits = matching.narrowed(
            matching.df.selectExpr("source_id", "weight - price AS profit")
        )
        prices = matching.narrowed(matching.df.select("target_id", "price"))
        priced = lookup_join(
            lookup_join(edges, profits, "source_id", "left"),
            prices,
            "target_id",
            "left",
        )
        improving = stage(
            priced.withColumn(
                "gain", expr("weight - nvl(profit, 0) - nvl(price, 0)")
            ).where("gain > 0")
        )
        if not improving.rows:
            return matching.df
        core, candidates = new_core.df, improving.df


def _top_edges_by_gain(edges: DataFrame, endpoint: str, top_k: int) -> DataFrame:
    """Return each node's `top_k` edges by `gain`. Spark applies the limit per partition before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(endpoint).orderBy(desc("gain"), xxhash64(*_ENDS))
    )
    return edges.withColumn("place", rank).where(col("place") <= top_k).select(_EDGE)


def _with_weights(edges: DataFrame) -> DataFrame:
    return edges.withColumn("weight", floor(col("jaccard") / WEIGHT_UNIT + 0.5))
