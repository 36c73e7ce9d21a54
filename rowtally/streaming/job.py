"""A streaming job that incrementally updates a persisted table."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowtally.sources.scratch import scratch_scope
from rowtally.sources.tables import BatchedTable

# Rows may arrive arbitrarily late, so state never expires. Use RocksDB to keep it on disk, off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A job that merges each micro-batch of `stream` into `table` exactly once; `result` reads the current output.

    Offsets and state are checkpointed under `path`. A job recreated with the same path resumes from that checkpoint.
    """

    stream: DataFrame
    path: str
    table: BatchedTable
    merge: Callable[[int, DataFrame], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(
        self, state_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start the query. `trigger` is passed to Spark; `state_partitions` cannot change after the first run."""
        spark = self.stream.sparkSession
        writer = self.stream.writeStream.foreachBatch(self._on_batch).outputMode(
            self.output_mode
        )
        writer = writer.trigger(**trigger) if trigger else writer
        settings = {
            key: value
            for key, value in _STATE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _temporary_conf(spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.path}/checkpoint"
            ).start()

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data, in as many micro-batches as the source produces, and return the result."""
        self.start(state_partitions, availableNow=True).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_number = batch_id + 1
        if self.table.has(batch_number):
            # Already committed before a restart. The batch must still be executed to advance Spark's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.stream.sparkSession):
            self.merge(batch_number, batch_df)


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings so a streaming query can copy them at startup."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
