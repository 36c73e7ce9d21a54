"""Replay a static DataFrame as a streaming source, for backfills and dry runs."""

import math

from pyspark.sql import DataFrame

from rowtally.sources.editions import SnapshotStore

# Use several files per micro-batch so it is read in parallel even when the input was a single file.
_FILES_PER_BATCH = 4


def replay_as_stream(df: DataFrame, path: str, num_batches: int = 3) -> DataFrame:
    """Stream the rows of `df`, unchanged, in approximately `num_batches` micro-batches.

    The rows are written under `path` once. Later calls stream the same files, so a job can resume.
    """
    spark = df.sparkSession
    store = SnapshotStore(spark, path)
    if store.latest() is None:
        with store.publishing() as snapshot:
            rows_per_file = math.ceil(df.count() / (num_batches * _FILES_PER_BATCH))
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                (snapshot.folder / "files").path
            )
    data_dir = (store.latest().folder / "files").path
    num_files = len(spark.read.schema(df.schema).parquet(data_dir).inputFiles())
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", math.ceil(num_files / num_batches)
    )
    return reader.parquet(data_dir)
