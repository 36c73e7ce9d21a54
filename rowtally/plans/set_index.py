"""A persistent inverted index of token sets. Search cost scales with the postings probed, not with index size."""

import math
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowtally.functions.identity import content_digest
from rowtally.functions.similarity import threshold_to_fraction
from rowtally.operators import set_join
from rowtally.operators.set_join import build_sub_bucketed_postings, search_postings
from rowtally.operators.sides import SOURCE, TARGET, union_all
from rowtally.operators.token_order import SET_COLUMNS, OrderedSets
from rowtally.sources.scratch import stage
from rowtally.sources.tables import KeyedTable


class SetIndex:
    """An index supporting batch inserts, deletes and searches. Sets and probes must use the same token order.

    Postings are partitioned by bucket. Their storage is quadratic in set size, so long sets, and sets that
    could match one, are stored whole and their postings are rebuilt for each search.
    """

    def __init__(self, spark: SparkSession, path: str, threshold: float):
        self._threshold = threshold_to_fraction(threshold)
        self._postings = KeyedTable(
            spark, f"{path}/postings", "posting", found_by="bucket"
        )
        self._long_sets = KeyedTable(spark, f"{path}/long_sets", "id")

    def update(self, batch_id: int, sets: OrderedSets) -> None:
        """Upsert a batch of sets, deleting those whose optional `removed` column is true."""
        changes = (
            sets.df
            if "removed" in sets.df.columns
            else sets.df.withColumn("removed", lit(False))
        )
        max_indexed_size = math.floor(set_join.CARRIED_TOKENS * self._threshold)
        changes = changes.select(*SET_COLUMNS, "removed")
        is_long = col("size") > max_indexed_size
        if sets.longest > max_indexed_size:
            self._long_sets.upsert(batch_id, changes.where(is_long))
        postings = self._posted(changes.where(~is_long), SOURCE)
        self._postings.upsert(
            batch_id,
            postings.withColumn("posting", content_digest("id", "bucket")),
            sets.tokens // 2,
        )

    def best_partners(self, probes: OrderedSets) -> DataFrame:
        """Return `Matches.best_partners` with the indexed sets as the source and the probes as the target."""
        probe_postings = stage(self._posted(probes.df.select(SET_COLUMNS), TARGET))
        candidate_postings = stage(self._postings.find(probe_postings).drop("posting"))
        postings = [probe_postings.df, candidate_postings.df]
        long_sets, max_set_size = probes.df.limit(0), 0
        if self._long_sets.stored_rows():
            long_sets = self._long_sets.read()
            max_set_size = sys.maxsize
            postings.append(self._posted(long_sets, SOURCE))
        # The size of the indexed side is not measured, so it must never be broadcast.
        max_set_count = candidate_postings.rows + self._long_sets.stored_rows()
        indexed_sets = OrderedSets(
            long_sets,
            max_set_count,
            max_set_size,
            tokens=sys.maxsize,
            posting_bytes=sys.maxsize,
        )
        # A token that was rare when the order was frozen may now be a hot key, so measure every bucket.
        postings = union_all(postings).withColumn("frequent", lit(True))
        return search_postings(
            postings, indexed_sets, probes, self._threshold
        ).best_partners()

    def _posted(self, sets: DataFrame, side: str) -> DataFrame:
        return build_sub_bucketed_postings(
            sets.withColumn("side", lit(side)), self._threshold
        )
