"""Row IDs that are stable across passes over a corpus, and staging of intermediate tables with shuffle cleanup."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, isnull, lit, struct

from rowtally.llm.arrays import sizes_to_offsets, to_numpy
from rowtally.operators import lookup
from rowtally.session import broadcast_threshold
from rowtally.sources.scratch import Staged, stage

# Avoiding a shuffle of all document text justifies a higher limit than the session's broadcast join threshold.
ROW_FACTS_BYTES = 32 << 20


class NumberedTable(NamedTuple):
    """A table with schema (`row_id`, `row`), plus its row count and the total size of its rows."""

    df: DataFrame
    rows: int
    size: int

    def join(self, lookup_table: Staged, how: str) -> DataFrame:
        """Join a lookup table on `row_id`, broadcasting it up to `ROW_FACTS_BYTES` and shuffling beyond that."""
        if (
            lookup_table.bytes <= ROW_FACTS_BYTES
            and broadcast_threshold(self.df.sparkSession) >= 0
        ):
            return self.df.join(broadcast(lookup_table.df), "row_id", how)
        return lookup.lookup_join(self.df, lookup_table, "row_id", how, balanced=True)


def assign_row_ids(table: DataFrame, size: Column | None = None) -> NumberedTable:
    """Assign consecutive IDs from 0 based on each row's position in its Parquet file, without shuffling the rows.

    The IDs distinguish rows whose own ID is null or duplicated, and do not depend on Spark's file splits
    or on task retries. Any input other than a plain Parquet scan is staged first. One row per file is
    collected and broadcast, which is smaller than the file listing that Spark already holds.
    """
    if _reads_parquet(table):
        metadata = table.metadataColumn("_metadata")
        indexed_df = table.select(
            struct("*").alias("row"),
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("index"),
            (lit(0) if size is None else size).alias("size"),
        )
        aggregates = [
            count("*").alias("rows"),
            expr("max(index) + 1 AS end"),
            F.sum("size").alias("size"),
        ]
        file_stats = (
            indexed_df.groupBy("file").agg(*aggregates).toArrow().sort_by("file")
        )
        if file_stats["rows"].equals(file_stats["end"]):
            offsets = sizes_to_offsets(to_numpy(file_stats["rows"]))
            starts = table.sparkSession.createDataFrame(
                pa.table({"file": file_stats["file"], "start": offsets[:-1]})
            )
            rows = indexed_df.join(broadcast(starts), "file").selectExpr(
                "start + index AS row_id", "row"
            )
            return NumberedTable(
                rows,
                int(offsets[-1]),
                sum(filter(None, file_stats["size"].to_pylist())),
            )
    return assign_row_ids(settle(table).df, size)


def settle(table: DataFrame, **metrics: Column) -> Staged:
    """Stage a table and have Spark clean up its upstream shuffle files, which are no longer needed."""
    with setting(
        table.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return stage(table, **metrics)


def join_lookup(
    rows: Staged, lookup_table: Staged, key: str, how: str = "inner"
) -> DataFrame:
    """Run `lookup_join`, skipping hot key detection if there are too few rows for any key to be hot."""
    return lookup.lookup_join(
        rows.df, lookup_table, key, how, balanced=rows.rows <= lookup.SLICE_ROWS
    )


def document_sort_key(*extra_columns: str) -> Column:
    """Build a sort key that orders by `doc_id` (nulls last), then `row_id`, then `extra_columns`."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_id", *extra_columns)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a session config value, unless the caller has already set one."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def _reads_parquet(table: DataFrame) -> bool:
    plan = table._jdf.queryExecution().analyzed()
    *plan_nodes, source = (line.lstrip(" +-") for line in plan.toString().splitlines())
    is_projection_only = all(node.startswith("Project ") for node in plan_nodes)
    return (
        is_projection_only
        and bool(re.fullmatch("Relation .* parquet", source))
        and plan.deterministic()
    )
