"""Direct file I/O from Spark tasks, on any shared storage supported by pyarrow.

Each task attempt writes to unique file names and returns one row per file. Spark commits the rows of only one
attempt per task to the file *listing*, which readers use to discover files. Retried or speculative tasks therefore
never overwrite a file, and orphaned files are never read.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Maps Hadoop URI schemes to their pyarrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def new_file_name(file_index: int, suffix: str) -> str:
    """Return a unique file name for the current task. Names sort by partition ID, then by `file_index`."""
    return f"{TaskContext.get().partitionId():07}-{file_index:05}-{uuid.uuid4().hex[:12]}{suffix}"


def create(folder_uri: str, name: str) -> pa.NativeFile:
    filesystem, folder = _resolve(folder_uri)
    filesystem.create_dir(folder)
    return filesystem.open_output_stream(
        f"{folder}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    filesystem, folder = _resolve(folder_uri)
    return filesystem.open_input_file(f"{folder}/{name}")


def map_files(
    listing_df: DataFrame,
    read_file: Callable[[dict], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `read_file` to each row of a file listing, with about one file per task."""

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            output
            for batch in batches
            for file in batch.to_pylist()
            for output in read_file(file)
        )

    return listing_df.repartitionByRange(
        max(listing_df.count(), 1), col("file")
    ).mapInArrow(read_partition, schema)


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"{_SCHEMES.get(scheme, scheme)}:{rest}")
