"""Global ordering, row numbering and running totals without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from rowtally.functions.cells import get_cells
from rowtally.session import shuffle_partitions
from rowtally.sources.scratch import stage

# `monotonically_increasing_id` stores the row position in this many low bits, and the partition id above them.
POSITION_BITS = 33


def with_order_id(
    df: DataFrame, keys: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Add a unique, non-consecutive `id` that increases with `keys`, as a surrogate for wide sort keys.

    Range boundaries are resampled on each evaluation, so stage the result before reusing it.
    """
    partitioned = (
        df.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else df.repartitionByRange(*keys)
    )
    return partitioned.sortWithinPartitions(*keys).withColumn(
        "id", monotonically_increasing_id()
    )


def row_order(df: DataFrame) -> list[Column]:
    """Return sort keys for the `row` struct: its typed cells from left to right, nulls first and NaN last."""
    return [cell.value for cell in get_cells(df, "row")]


def position_in_partition(order_id: Column) -> Column:
    """Extract the zero-based position within the partition from a monotonically increasing id."""
    return order_id.bitwiseAND((1 << POSITION_BITS) - 1)


class RunningTotals:
    """Cumulative sums ordered by `id` over a staged result of `with_order_id`, or a subset of its rows.

    Each range partition is summed independently and offset by the total of the preceding partitions.
    Only the per-partition totals are collected to the driver.
    """

    def __init__(self, ordered: DataFrame, **weights: Column):
        self._weights = weights
        self._partition = shiftright("id", POSITION_BITS).cast("int")
        sums = ordered.groupBy(self._partition.alias("partition")).agg(
            *[F.sum(weight).alias(name) for name, weight in weights.items()]
        )
        self._sums = {row["partition"]: row.asDict() for row in sums.collect()}

    def total(self, name: str) -> int:
        return sum(row[name] or 0 for row in self._sums.values())

    def before_partition(self, name: str) -> Column:
        """Return the sum of the named weight over all partitions preceding the current row's."""
        sums = [
            self._sums.get(partition, {}).get(name) or 0
            for partition in range(max(self._sums, default=0))
        ]
        offsets = ", ".join(f"{offset}L" for offset in accumulate(sums, initial=0))
        return get(expr(f"array({offsets})"), self._partition)

    def through_row(self, name: str) -> Column:
        """Return the cumulative sum of the named weight, including the current row."""
        window = (
            Window.partitionBy(self._partition)
            .orderBy("id")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return self.before_partition(name) + coalesce(
            F.sum(self._weights[name]).over(window), lit(0)
        )


def number_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Add `ordinal`, a consecutive 1-based row number ordered by `keys`, using one shuffle.

    Ties are broken by input partition so that a large group of duplicates spans many range partitions. The
    partition count is fixed; otherwise Spark would coalesce them because duplicates compress so well.
    """
    tagged = df.withColumn("origin", spark_partition_id())
    ordered = stage(
        with_order_id(
            tagged, [*keys, "origin"], shuffle_partitions(df.sparkSession)
        ).drop("origin")
    ).df
    partition_offset = RunningTotals(ordered, rows=lit(1)).before_partition("rows")
    return ordered.withColumn(
        "ordinal", partition_offset + position_in_partition(col("id")) + 1
    ).drop("id")


def sort_rows(df: DataFrame) -> DataFrame:
    """Number the rows of a keyless table, ordered by all columns, and return (`ordinal`, `row`)."""
    packed = df.select(struct("*").alias("row"))
    return number_rows(packed, row_order(packed)).select("ordinal", "row")
