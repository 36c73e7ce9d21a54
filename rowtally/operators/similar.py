"""List pairs of similar rows, rather than only checking whether a row has a match."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, monotonically_increasing_id

from rowtally.functions.cells import get_cells
from rowtally.functions.identity import identifier
from rowtally.functions.similarity import (
    DEFAULT_THRESHOLD,
    Tokenizer,
    row_tokens,
    split_tokens,
)
from rowtally.operators.assignment import max_weight_matching, greedy_matching
from rowtally.operators.classify import token_sets
from rowtally.operators.components import connected_components
from rowtally.operators.exact import distinct_unmatched, unmatched_rows
from rowtally.operators.lookup import lookup_join
from rowtally.operators.minhash import search_bands
from rowtally.operators.ordering import with_order_id
from rowtally.operators.set_join import (
    Matches,
    match_sides,
    similarity_self_join,
    prepare_sides,
    search,
)
from rowtally.operators.sides import SIDES, counts_by_side
from rowtally.operators.token_order import OrderedSets, stage_sides
from rowtally.sources.scratch import Staged, stage

_PAIR_COLUMNS = ["source_identifier", "target_identifier", "jaccard"]


@dataclass(frozen=True)
class SimilarityGraph:
    """A bipartite graph of the distinct identifiers of unmatched rows, with edges between similar identifiers.

    Operations use ids that preserve the identifiers' sort order; the identifier strings are joined back at the end.
    """

    identifiers: Staged
    source: OrderedSets
    target: OrderedSets
    threshold: float

    @classmethod
    def of(
        cls, source: DataFrame, target: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> "SimilarityGraph":
        rows = unmatched_rows(source, target)
        distinct = rows.select(
            "side", identifier(get_cells(rows, "row")).alias("identifier")
        ).distinct()
        identifiers = stage(with_order_id(distinct, ["identifier"]))
        sets = identifiers.df.select(
            "side", "id", split_tokens("identifier").alias("tokens")
        )
        return cls(identifiers, *prepare_sides(sets), threshold)

    def pairs(self) -> DataFrame:
        """Return all similar pairs as (`source_identifier`, `target_identifier`, `jaccard`)."""
        return self._named(self._edges()).select(_PAIR_COLUMNS)

    def approximate_pairs(self, miss_rate: float = 0.02) -> DataFrame:
        """Return similar pairs with exact Jaccard indexes; each is missed with probability at most `miss_rate`."""
        return self._named(
            search_bands(self.source, self.target, self.threshold, miss_rate).pairs()
        ).select(_PAIR_COLUMNS)

    def best_partners(self) -> DataFrame:
        """Return the pairs where one member is the other's best match; `picked_by` is the side that selected it."""
        best_matches = (
            self._search()
            .best_partners()
            .selectExpr(
                "if(side = 'source', id, partner_id) AS source_id",
                "if(side = 'source', partner_id, id) AS target_id",
                "jaccard",
                "side",
            )
            .groupBy("source_id", "target_id", "jaccard")
            .agg(*counts_by_side("picks"))
        )
        picked_by = "CASE WHEN source_picks = 0 THEN 'target' WHEN target_picks = 0 THEN 'source' ELSE 'both' END"
        return self._named(best_matches).selectExpr(
            *_PAIR_COLUMNS, f"{picked_by} AS picked_by"
        )

    def near_misses(self, lower_threshold: float) -> DataFrame:
        """Return pairs of identifiers that have no match but would be similar at `lower_threshold`."""
        matched = self._search().best_partners()
        unmatched = self.source.df.unionByName(self.target.df).join(
            matched, ["side", "id"], "left_anti"
        )
        return self._named(
            search(*stage_sides(unmatched), lower_threshold).pairs()
        ).select(_PAIR_COLUMNS)

    def clusters(self) -> DataFrame:
        """Return each matched identifier with the id and size of its connected component."""
        labels = connected_components(stage(self._search().connections()).df)
        members = self.identifiers.df.join(
            labels.df.withColumnRenamed("node", "id"), "id"
        )
        sizes = stage(members.groupBy("component").agg(*counts_by_side("members")))
        counts = sizes.df.selectExpr(
            "component", "source_members + target_members AS count"
        )
        return lookup_join(members, sizes, "component", key_counts=counts).selectExpr(
            "side",
            "identifier",
            "string(component) AS cluster_id",
            "source_members",
            "target_members",
        )

    def one_to_one(self) -> DataFrame:
        """Match pairs greedily by descending similarity; unassigned candidates get a null on the other side."""
        edges = stage(self._edges())
        matching = greedy_matching(edges)
        for side in SIDES:
            matching = matching.join(
                edges.df.select(f"{side}_id").distinct(), f"{side}_id", "full"
            )
        return self._named(matching).select(_PAIR_COLUMNS)

    def best_total(self) -> DataFrame:
        """Return each source identifier that has an edge, with its assignment in a maximum-weight matching."""
        edges = stage(self._edges())
        matching = (
            edges.df.select("source_id")
            .distinct()
            .join(max_weight_matching(edges), "source_id", "left")
        )
        return self._named(matching).select(_PAIR_COLUMNS)

    def _search(self) -> Matches:
        return search(self.source, self.target, self.threshold)

    def _edges(self) -> DataFrame:
        return self._search().pairs().drop("shared")

    def _named(self, pairs: DataFrame) -> DataFrame:
        return join_node_column(
            pairs,
            self.identifiers,
            "identifier",
            [f"{side}_identifier" for side in SIDES],
        )


def join_node_column(
    pairs: DataFrame, nodes: Staged, column: str, aliases: Sequence[str]
) -> DataFrame:
    """Look up `column` in `nodes` for each pair's `source_id` and `target_id`, adding it under the two `aliases`."""
    joined = pairs = pairs if nodes.fits_broadcast else stage(pairs).df
    for side, alias in zip(SIDES, aliases, strict=True):
        join_key = f"{side}_id"
        node_lookup = nodes.narrowed(
            nodes.df.selectExpr(f"id AS {join_key}", f"{column} AS {alias}")
        )
        joined = lookup_join(
            joined,
            node_lookup,
            join_key,
            "left",
            key_counts=pairs.groupBy(join_key).count(),
        )
    return joined


def find_similar_row_pairs(
    source: DataFrame,
    target: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    tokenizer: Tokenizer = row_tokens,
) -> DataFrame:
    """Return all similar pairs of distinct unmatched rows as (`source`, `target`, `shared`, `jaccard`)."""
    rows = stage(
        distinct_unmatched(source, target).withColumn(
            "id", monotonically_increasing_id()
        )
    )
    pairs = match_sides(token_sets(rows.df, tokenizer), threshold).pairs()
    return join_node_column(pairs, rows, "row", SIDES).select(
        *SIDES, "shared", "jaccard"
    )


def find_near_duplicates(
    df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return near duplicates as (`first_identifier`, `second_identifier`, `jaccard`), smaller identifier first."""
    distinct = df.select(identifier(get_cells(df)).alias("identifier")).distinct()
    identifiers = stage(distinct.withColumn("id", monotonically_increasing_id()))
    pairs = similarity_self_join(
        identifiers.df.select("id", split_tokens("identifier").alias("tokens")),
        threshold,
    )
    return join_node_column(pairs, identifiers, "identifier", SIDES).select(
        least(*SIDES).alias("first_identifier"),
        greatest(*SIDES).alias("second_identifier"),
        "jaccard",
    )
