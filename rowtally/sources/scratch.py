"""Staging of intermediate results in the cluster's shared checkpoint directory.

Staging a DataFrame protects it from executor loss and truncates the lineage of iterative jobs. Statistics
are collected during the write, so later steps can choose a join strategy based on its actual size.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from rowtally.functions.cells import quoted
from rowtally.session import broadcast_threshold, shuffle_partitions
from rowtally.sources.files import Location

# Below this size, creating a file costs more than writing its data.
_SMALL_FILE_BYTES = 512 * 2**10

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame with its row count, uncompressed size and requested metrics."""

    df: DataFrame
    rows: int
    bytes: int
    metrics: Mapping[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= broadcast_threshold(self.df.sparkSession)

    def narrowed(self, subset_df: DataFrame) -> "Staged":
        """Wrap a filter or projection of this DataFrame, keeping the measured size as an upper bound."""
        return replace(self, df=subset_df)


def stage(
    table: DataFrame, read_with: SparkSession | None = None, **metrics: Column
) -> Staged:
    """Materialize a DataFrame to Parquet and read it back. `metrics` are aggregates evaluated during the write.

    Pass `read_with` to move a micro-batch out of its streaming session, where adaptive query execution is disabled.
    """
    spark = read_with or table.sparkSession
    path = new_scratch_path(spark)
    row_size_sql = " + ".join(
        _size_in_bytes_sql(quoted(field.name), field.dataType) for field in table.schema
    )
    observation = Observation()
    _coalesce_if_small(table).observe(
        observation,
        F.expr("count(*) AS rows"),
        F.expr(f"coalesce(sum({row_size_sql}), 0) AS bytes"),
        *[metric.alias(name) for name, metric in metrics.items()],
    ).write.parquet(path)
    stats = observation.get
    return Staged(
        spark.read.schema(table.schema).parquet(path),
        stats["rows"],
        stats["bytes"],
        stats,
    )


def stages_without_shuffle(table: DataFrame) -> bool:
    """Return True if `stage` adds no shuffle. An observation upstream of a shuffle double-counts retried tasks."""
    return _coalesce_if_small(table) is table


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged within the block on exit. Jobs that persist their results run in such a scope."""
    with _scratch_folder(spark).new_folder_for_block() as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the current `scratch_scope` (or, if none, the application) exits."""
    return (_scratch_folder(spark) / uuid.uuid4().hex).path


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique default output path that is retained after the application exits."""
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtally-"))
    return sc.getCheckpointDir()


def _coalesce_if_small(table: DataFrame) -> DataFrame:
    """Reduce output partitions when the inputs are small, to avoid writing a tiny file per shuffle partition.

    Adaptive query execution already does this when enabled. Only the write loses parallelism, not upstream stages.
    """
    spark = table.sparkSession
    aqe_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = shuffle_partitions(spark)
    if num_partitions <= 4 * num_cores or all(
        spark.conf.get(key) == "true" for key in aqe_keys
    ):
        return table
    leaves = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return (
        table.repartition(num_cores)
        if input_bytes < num_partitions * _SMALL_FILE_BYTES
        else table
    )


def _scratch_folder(spark: SparkSession) -> Location:
    return _scope.get() or _application_folder(spark, get_checkpoint_dir(spark))


@functools.lru_cache(maxsize=16)
def _application_folder(spark: SparkSession, parent: str) -> Location:
    return Location(spark, parent).new_folder_until_exit()


def _size_in_bytes_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of `expr` in bytes."""
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16L",
                *[
                    _size_in_bytes_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                    for field in dtype
                ],
            ]
        )
    if isinstance(dtype, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}) + 8L, 8L)"
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return f"coalesce(array_size({expr}) * 8L + 24L, 8L)"
    if isinstance(dtype, (ArrayType, MapType)):
        return f"coalesce(octet_length(string({expr})) + cardinality({expr}) * 8L + 24L, 8L)"
    return "8L"
