"""Streaming jobs that monitor tables during ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from rowtally.functions.identity import as_fingerprint
from rowtally.operators.exact import count_by_digest, with_digest
from rowtally.operators.schema import align_types
from rowtally.operators.sides import pack, union_source_and_target
from rowtally.sources.tables import AppendTable, KeyedTable
from rowtally.streaming.job import StreamJob
from rowtally.streaming.known_rows import DigestLookup


def unmatched_arrivals(
    source: DataFrame, target_stream: DataFrame, path: str
) -> StreamJob:
    """Build a job that appends each target row with no match in the source, cast to the source schema."""
    hashed_rows = with_digest(pack(align_types(target_stream, source.schema)))
    source_lookup = DigestLookup(source)
    sink = AppendTable(source.sparkSession, f"{path}/unmatched", source.schema)

    def merge_batch(batch_number: int, batch_df: DataFrame) -> None:
        sink.append(
            batch_number,
            source_lookup.mark(batch_df).where("NOT matched").select("row.*"),
        )

    return StreamJob(hashed_rows, path, sink, merge_batch, sink.read)


def duplicate_groups(stream: DataFrame, path: str) -> StreamJob:
    """Build a job that tracks (`fingerprint`, `copies`) for duplicate rows, however far apart they arrive."""
    counts = with_digest(pack(stream)).groupBy("digest").agg(count("*").alias("copies"))
    updates = counts.where("copies > 1").select(
        as_fingerprint("digest").alias("fingerprint"), "copies"
    )
    sink = KeyedTable(
        stream.sparkSession, f"{path}/groups", "fingerprint", updates.schema
    )
    return StreamJob(updates, path, sink, sink.upsert, sink.read, "update")


def open_differences(
    source_stream: DataFrame, target_stream: DataFrame, path: str
) -> StreamJob:
    """Build a job that tracks (`fingerprint`, `side`, `copies`) for rows in only one stream until a match arrives."""
    updates = count_by_digest(
        with_digest(union_source_and_target(source_stream, target_stream))
    ).select(
        as_fingerprint("digest").alias("fingerprint"),
        expr("if(source_copies > 0, 'source', 'target') AS side"),
        expr("source_copies + target_copies AS copies"),
        expr("source_copies > 0 AND target_copies > 0 AS removed"),
    )
    sink = KeyedTable(
        updates.sparkSession,
        f"{path}/open",
        "fingerprint",
        updates.drop("removed").schema,
    )
    return StreamJob(updates, path, sink, sink.upsert, sink.read, "update")
