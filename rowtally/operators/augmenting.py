"""Join-based maximum-weight matching for graphs where even a sparse core is too large for one task.

Runs successive shortest paths in parallel. The matching is always optimal for the sources added so far. Each
pending source bids for the target with the highest gain net of its reassignment cost. The cheapest reassignment
paths form a forest, so the best bid in each tree can be applied without conflicting with other augmenting
paths. Costs never decrease, so a source with no positive gain can be dropped permanently.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, inline, max_by, struct, xxhash64

from rowtally.operators.lookup import lookup_join
from rowtally.sources.scratch import Staged, stage

_MOVE_EXPR = "array(struct(source_id, target_id, jaccard, weight))"


def augment_in_parallel(edges: DataFrame) -> DataFrame:
    """Optimally match materialized edges (`source_id`, `target_id`, `jaccard`, `weight`) and add the dual `price`."""
    matching = stage(edges.limit(0))
    pending = stage(edges)
    while True:
        costs = _reassignment_costs(edges, matching)
        if not pending.rows:
            return matching.df.join(
                costs.df.selectExpr("target_id", "cost AS price"), "target_id"
            )
        bids = stage(
            _best_gain_per_key(
                _with_gains(pending.df, costs).where("gain > 0"), "source_id"
            )
        )
        winning_bids = stage(_best_gain_per_key(bids.df, "tree")).df
        new_edges = winning_bids.select(inline("moves"))
        unchanged = matching.df.join(new_edges, "source_id", "left_anti").join(
            new_edges, "target_id", "left_anti"
        )
        matching = stage(unchanged.unionByName(new_edges))
        outbid_sources = bids.narrowed(
            bids.df.select("source_id").join(winning_bids, "source_id", "left_anti")
        )
        pending = stage(
            lookup_join(pending.df, outbid_sources, "source_id", "left_semi")
        )


def _reassignment_costs(edges: DataFrame, matching: Staged) -> Staged:
    """Compute the minimum `cost` to free each matched target, the required `moves`, and the `tree` they end in.

    The initial cost is that of leaving the target's source unmatched. Bellman-Ford iterations then try
    reassigning sources to other targets until no cost decreases.
    """
    empty_moves = f"slice({_MOVE_EXPR}, 1, 0) AS moves"
    costs = stage(
        matching.df.selectExpr(
            "target_id", "weight AS cost", "target_id AS tree", empty_moves
        )
    )
    assigned = matching.narrowed(
        matching.df.selectExpr(
            "source_id", "target_id AS held_id", "weight AS held_weight"
        )
    )
    alternatives = stage(
        lookup_join(edges, assigned, "source_id").where("target_id != held_id")
    )
    num_improved = alternatives.rows
    while num_improved:
        best_paths = _best_gain_per_key(
            _with_gains(alternatives.df, costs), "held_id"
        ).selectExpr(
            "held_id AS target_id",
            "struct(held_weight - gain AS cost, tree, moves) AS detour",
        )
        compared = costs.df.join(best_paths, "target_id", "left").withColumn(
            "improved", expr("detour.cost < cost")
        )
        update_exprs = [
            f"if(improved, detour.{name}, {name}) AS {name}"
            for name in ("cost", "tree", "moves")
        ]
        costs = stage(
            compared.selectExpr("target_id", *update_exprs, "improved"),
            improved=count_if("improved"),
        )
        num_improved = costs.metrics["improved"]
        costs = costs.narrowed(costs.df.drop("improved"))
    return costs


def _with_gains(edges: DataFrame, costs: Staged) -> DataFrame:
    """Add the net `gain` of matching each edge, the required `moves`, and the `tree` they end in."""
    return lookup_join(edges, costs, "target_id", "left").withColumns(
        {
            "gain": expr("weight - coalesce(cost, 0)"),
            "tree": expr("coalesce(tree, target_id)"),
            "moves": expr(f"coalesce(concat({_MOVE_EXPR}, moves), {_MOVE_EXPR})"),
        }
    )


def _best_gain_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the highest-gain row per key, breaking ties by hash to spread equal bids across targets."""
    sort_key = struct("gain", xxhash64("source_id", "target_id"))
    return (
        df.groupBy(key)
        .agg(max_by(struct(*df.columns), sort_key).alias("best"))
        .select("best.*")
    )
