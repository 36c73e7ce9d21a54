"""Merge batches of corrections into a stored copy of a table that has no primary key."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from rowtally.operators.fixes import prepare_fixes, with_row_key, compute_net_changes
from rowtally.operators.sides import pack
from rowtally.sources.scratch import Staged, stage
from rowtally.sources.tables import KeyedTable, values_of


class BatchChanges(NamedTuple):
    """The `found_by` keys affected by a batch (`touched`), and all rows with those keys `before` and `after` it."""

    touched: Staged
    before: DataFrame
    after: DataFrame


class CorrectedTable:
    """A table's distinct rows and their counts (`copies`), updated by fixes that may arrive out of order.

    A late-arriving fix can undo earlier ones, so the sequence numbers (`turn`) of each row's fixes are retained.
    Each batch recomputes the affected rows' counts from their original counts and this history, reading and
    rewriting only the partitions that contain those rows. `transform` optionally replaces the `row` struct with
    other columns to store for each distinct row, and `found_by` may name one of them as the partition key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: list[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        found_by: str = "row_key",
    ):
        self.rows = KeyedTable(spark, f"{path}/rows", "row_key", found_by=found_by)
        self._history = KeyedTable(spark, f"{path}/fixes", "turn", found_by="row_key")
        self._spark = spark
        self._columns = columns
        self._describe = transform
        self._found_by = found_by

    def start_from(self, table: DataFrame) -> None:
        """Save the initial table as batch 0, unless that batch already exists."""
        if not self.rows.has(0):
            rows = self._describe(with_row_key(pack(table)))
            row_counts = rows.groupBy(*rows.columns).agg(
                count("*").alias("original_copies")
            )
            self.rows.upsert(
                0,
                row_counts.withColumn("copies", col("original_copies")),
                table.count(),
            )

    def merge(self, batch_id: int, fixes: DataFrame) -> BatchChanges:
        """Merge a batch of fixes idempotently. Batch IDs start at 1.

        Returns the rows it looked up, without the `row` struct, so callers do not need to repeat the lookup.
        """
        keyed_fixes = self._describe(prepare_fixes(fixes, self._columns))
        batch = stage(keyed_fixes.distinct(), read_with=self._spark)
        self._history.upsert(
            batch_id, batch.df.select("turn", "row_key", "deletes"), batch.rows
        )
        history = stage(self._history.find(batch, before=batch_id + 1)).df
        affected_keys = values_of(batch, self._found_by)
        before = stage(self.rows.find(affected_keys, before=batch_id).drop("row")).df
        updates = stage(
            batch.df.drop("turn", "deletes")
            .distinct()
            .join(compute_net_changes(history), "row_key")
            .join(before.select("row_key", "original_copies"), "row_key", "left")
            .fillna({"original_copies": 0})
            .withColumn("copies", expr("if(deleted, 0, original_copies) + inserted"))
            .withColumn("removed", expr("copies = 0"))
            .drop("deleted", "inserted")
        ).df
        self.rows.upsert(batch_id, updates, batch.rows)
        unchanged = before.join(updates, "row_key", "left_anti")
        return BatchChanges(
            affected_keys,
            before,
            updates.where("NOT removed").select(before.columns).unionByName(unchanged),
        )
