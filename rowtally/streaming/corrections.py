"""Streaming jobs that process corrections, which may arrive late, out of order or more than once.

The input stream uses the fix log schema; see `rowtally.operators.fixes`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    to_date,
    transform,
    xxhash64,
)

from rowtally.functions.cells import as_struct, get_cells
from rowtally.functions.identity import content_digest
from rowtally.functions.similarity import DEFAULT_THRESHOLD, row_tokens
from rowtally.operators.copies import expand_copies
from rowtally.operators.exact import unmatched_rows, with_digest
from rowtally.operators.lookup import lookup_join
from rowtally.operators.schema import cast_cells
from rowtally.operators.sides import SOURCE, TARGET, is_side
from rowtally.operators.token_order import (
    find_frequent_tokens,
    order_tokens,
    stage_sets,
)
from rowtally.plans.corrected import CorrectedTable
from rowtally.plans.set_index import SetIndex
from rowtally.sources.scratch import new_scratch_path, stage
from rowtally.sources.tables import AppendTable, KeyedTable
from rowtally.streaming.job import StreamJob
from rowtally.streaming.known_rows import DigestLookup

_DAILY_COUNTS = {
    "insert_count": "fix_kind = 'insert'",
    "delete_count": "fix_kind = 'delete'",
    "matching_inserts": "fix_kind = 'insert' AND matched",
    "matching_deletes": "fix_kind = 'delete' AND matched",
    "late_count": "late",
}


def corrected_target(target: DataFrame, fixes: DataFrame, path: str) -> StreamJob:
    """Build a job that merges fixes into a persisted copy of the target, for use in the next comparison."""
    table = CorrectedTable(target.sparkSession, path, target.columns)
    table.start_from(target)
    return StreamJob(
        fixes,
        path,
        table.rows,
        table.merge,
        lambda: expand_copies(table.rows.read()).select("row.*"),
    )


def daily_fix_quality(
    source: DataFrame,
    fixes: DataFrame,
    path: str,
    late_after: timedelta = timedelta(hours=1),
) -> StreamJob:
    """Build a job that counts inserts, deletes, fixes matching a source row and late fixes per issue date."""
    spark = source.sparkSession
    source_lookup = DigestLookup(source)
    schema = "issued_on date, " + ", ".join(f"{name} long" for name in _DAILY_COUNTS)
    sink = KeyedTable(spark, f"{path}/days", "issued_on", schema)
    fix_events = _with_row_and_digest(fixes, source).select(
        "fix_id",
        "fix_kind",
        "digest",
        to_date("issued_at").alias("issued_on"),
        (col("logged_at") > col("issued_at") + lit(late_after)).alias("late"),
    )

    def merge_batch(batch_number: int, batch_df: DataFrame) -> None:
        count_exprs = [
            expr(f"count_if({condition}) AS {name}")
            for name, condition in _DAILY_COUNTS.items()
        ]
        batch_counts = stage(
            source_lookup.mark(batch_df).groupBy("issued_on").agg(*count_exprs),
            read_with=spark,
        ).df
        combined = (
            sink.read()
            .join(batch_counts, "issued_on", "left_semi")
            .unionByName(batch_counts)
        )
        sink.upsert(
            batch_number,
            combined.groupBy("issued_on").agg(
                *[F.sum(name).alias(name) for name in _DAILY_COUNTS]
            ),
        )

    return StreamJob(
        _deduplicate_fixes(fix_events), path, sink, merge_batch, sink.read, "update"
    )


def classify_arrivals(
    source: DataFrame,
    target: DataFrame,
    fixes: DataFrame,
    path: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamJob:
    """Build a job that classifies each insert and appends (`fix_id`, `verdict`, `best_jaccard`).

    An insert is 'matched' if its row exists in the source, 'changed' if it is similar to a source row missing
    from the target, and 'orphan' otherwise. The missing source rows are indexed once for all micro-batches.
    """
    spark = source.sparkSession
    source_lookup = DigestLookup(source)
    missing_df = unmatched_rows(source, target).where(is_side(SOURCE))
    token_sets = stage(
        missing_df.select(_hashed_tokens(missing_df))
        .distinct()
        .withColumn("id", content_digest("tokens"))
    )
    frequent_tokens = stage(find_frequent_tokens(token_sets.df))
    missing_index = SetIndex(spark, new_scratch_path(spark), threshold)
    missing_index.update(0, stage_sets(order_tokens(token_sets.df, frequent_tokens)))

    sink = AppendTable(
        spark, f"{path}/verdicts", "fix_id long, verdict string, best_jaccard double"
    )
    inserts = _with_row_and_digest(fixes.where("fix_kind = 'insert'"), source)
    tokenized_inserts = inserts.select("fix_id", "digest", _hashed_tokens(inserts))

    def merge_batch(batch_number: int, batch_df: DataFrame) -> None:
        flagged = stage(
            source_lookup.mark(batch_df).withColumn("id", content_digest("tokens")),
            read_with=spark,
        ).df
        unmatched = stage_sets(
            order_tokens(
                flagged.where("NOT matched").select("id", "tokens").distinct(),
                frequent_tokens,
            )
        )
        best_matches = stage(
            missing_index.best_partners(unmatched).where(is_side(TARGET))
        )
        scored = lookup_join(flagged, best_matches, "id", "left")
        verdict_sql = "CASE WHEN matched THEN 'matched' WHEN jaccard IS NULL THEN 'orphan' ELSE 'changed' END AS verdict"
        sink.append(
            batch_number,
            scored.selectExpr("fix_id", verdict_sql, "jaccard AS best_jaccard"),
        )

    return StreamJob(
        _deduplicate_fixes(tokenized_inserts),
        path,
        sink,
        merge_batch,
        sink.read,
        "update",
    )


def _deduplicate_fixes(fixes: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so many redeliveries
    of one fix do not cause skew. The current timestamp is fixed per micro-batch, even across retries.
    """
    timestamped = fixes.withColumn("batch_time", current_timestamp())
    distinct_fixes = timestamped.groupBy(fixes.columns).agg(
        expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return distinct_fixes.where("is_new").drop("is_new")


def _hashed_tokens(df: DataFrame) -> Column:
    """Return each row's hashed `tokens`, which keeps long strings out of the state store."""
    return transform(
        row_tokens(get_cells(df, "row")), lambda token: xxhash64(token)
    ).alias("tokens")


def _with_row_and_digest(fixes: DataFrame, source: DataFrame) -> DataFrame:
    """Add a `row` struct, cast to the source schema, and its `digest` to each fix."""
    return with_digest(
        fixes.withColumn("row", as_struct(cast_cells(fixes, source.schema)))
    )
