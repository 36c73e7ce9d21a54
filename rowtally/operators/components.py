"""Connected components by iterative graph contraction.

Each task merges the nodes connected within its partition. Nodes assigned to multiple roots link those roots,
forming a much smaller graph for the next iteration. Roots are chosen in pseudorandom order, so the number
of iterations is logarithmic in component size, regardless of diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, expr

from rowtally.operators import graph_kernels
from rowtally.operators.lookup import lookup_join
from rowtally.sources.scratch import Staged, stage

# Maximum number of edges a task holds in memory at once.
CHUNK_EDGES = 2_000_000


def connected_components(edges: DataFrame, num_edges: int | None = None) -> Staged:
    """Return (`node`, `component`) for a materialized edge list with two integer endpoint columns.

    If `num_edges` is known and smaller than one chunk, a single pass is enough.
    """
    chunk_size = CHUNK_EDGES
    edges = edges.toDF("left", "right")

    def contract_edges(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            lambda batches: graph_kernels.local_roots(batches, chunk_size),
            "node long, root long",
        )

    if num_edges is not None and num_edges < chunk_size:
        return stage(contract_edges(edges.coalesce(1)).toDF("node", "component"))
    roots = contract_edges(
        edges.repartitionByRange("left", "right").sortWithinPartitions("left")
    )
    # A node has at most one root per chunk, which bounds the size of the `collect_set` result.
    merged = stage(
        roots.groupBy("node").agg(
            F.min("root").alias("component"), collect_set("root").alias("roots")
        ),
        links=expr("count_if(array_size(roots) > 1)"),
    )
    labels = merged.narrowed(merged.df.drop("roots"))
    if not merged.metrics["links"]:
        return labels

    root_edges = (
        merged.df.select("component", explode("roots").alias("root"))
        .where("component != root")
        .distinct()
    )
    root_map = connected_components(root_edges)
    joined = lookup_join(
        labels.df,
        root_map.narrowed(root_map.df.toDF("component", "whole")),
        "component",
        "left",
    )
    return stage(joined.selectExpr("node", "coalesce(whole, component) AS component"))
