"""Match streaming micro-batches against a static table by row digest."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rowtally.operators.exact import with_digest
from rowtally.operators.lookup import lookup_join
from rowtally.operators.sides import pack
from rowtally.sources.scratch import new_scratch_path, stage
from rowtally.sources.tables import KeyedTable


class DigestLookup:
    """A lookup of a table's row digests, computed once and reused across micro-batches.

    If too large to broadcast, it is stored in partitions and each micro-batch reads only those it needs.
    """

    def __init__(self, df: DataFrame):
        self._spark = spark = df.sparkSession
        self._digests = stage(with_digest(pack(df)).select("digest").distinct())
        self._in_parts = KeyedTable(spark, new_scratch_path(spark), "digest")
        if not self._digests.fits_broadcast:
            self._in_parts.upsert(0, self._digests.df, self._digests.rows)

    def mark(self, batch_df: DataFrame) -> DataFrame:
        """Add a boolean `matched` column indicating whether each row's `digest` is in the lookup."""
        digests = self._digests
        if self._in_parts.has(0):
            staged = stage(batch_df, read_with=self._spark)
            batch_df = staged.df
            digests = stage(self._in_parts.find(staged))
        joined = lookup_join(
            batch_df,
            digests.narrowed(digests.df.withColumn("matched", lit(True))),
            "digest",
            "left",
        )
        return joined.withColumn("matched", col("matched").isNotNull())
