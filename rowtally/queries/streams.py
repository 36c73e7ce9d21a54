"""Queries that run the streaming jobs by replaying the migration tables in several micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from rowtally.queries.sql import FIXED_TARGET, LABS, RECORDS, jaccard
from rowtally.queries.tables import labs, load, records
from rowtally.session import shuffle_partitions
from rowtally.sources.replay import replay_as_stream
from rowtally.sources.scratch import new_output_path
from rowtally.streaming import corrections, loads

# Each state store adds overhead to every micro-batch, so scale the number of state partitions with the row count.
_ROWS_PER_STATE_STORE = 50_000


def _num_state_partitions(df: DataFrame) -> int:
    return min(
        shuffle_partitions(df.sparkSession),
        1 + math.ceil(df.count() / _ROWS_PER_STATE_STORE),
    )


def stream_unmatched_target(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the target lab results and flag each row that has no match in the source."""
    source, target = labs(spark, data_dir)
    path = output or new_output_path(spark, "unmatched-arrivals")
    return loads.unmatched_arrivals(
        source, replay_as_stream(target, f"{path}/arrivals"), path
    ).catch_up()


STREAM_UNMATCHED_TARGET_SQL = (
    LABS.steps() + f"SELECT {LABS.names} FROM unmatched WHERE side = 'target'"
)


def stream_duplicate_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the source lab results and detect duplicate rows."""
    source = load(spark, data_dir, "labs_source")
    path = output or new_output_path(spark, "duplicate-groups")
    return loads.duplicate_groups(
        replay_as_stream(source, f"{path}/arrivals"), path
    ).catch_up(_num_state_partitions(source))


STREAM_DUPLICATE_GROUPS_SQL = f"""
SELECT md5({LABS.joined(",")}) AS fingerprint, count(*) AS copies FROM labs_source GROUP BY 1 HAVING copies > 1
"""


def stream_open_differences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile the source and target visit streams. A difference is resolved when the matching row arrives."""
    source, target = records(spark, data_dir)
    path = output or new_output_path(spark, "open-differences")
    job = loads.open_differences(
        replay_as_stream(source, f"{path}/source"),
        replay_as_stream(target, f"{path}/target"),
        path,
    )
    return job.catch_up(_num_state_partitions(source))


STREAM_OPEN_DIFFERENCES_SQL = f"""{RECORDS.steps()}
SELECT md5(txt) AS fingerprint, side, count(*) AS copies FROM unmatched GROUP BY ALL
"""


def stream_apply_fixes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the stream of fixes into a persisted copy of the target visits table."""
    target = load(spark, data_dir, "records_target")
    fixes = load(spark, data_dir, "target_fixes")
    path = output or new_output_path(spark, "corrected-target")
    return corrections.corrected_target(
        target, replay_as_stream(fixes, f"{path}/arrivals"), path
    ).catch_up()


STREAM_APPLY_FIXES_SQL = f"SELECT * FROM {FIXED_TARGET}"

_FIXES_SQL = f"""{RECORDS.steps()},
fixes AS (
    SELECT *, txt IN (SELECT txt FROM stacked WHERE side = 'source') AS known
    FROM (SELECT *, {RECORDS.joined(",")} AS txt, {RECORDS.tokens()} AS pieces
          FROM {RECORDS.converted("(SELECT DISTINCT * FROM target_fixes)", "fix_id, fix_kind, issued_at, logged_at,")}))
"""


def stream_daily_fix_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily counts of fixes that restore source rows, delete source rows or are logged late."""
    source = load(spark, data_dir, "records_source")
    fixes = load(spark, data_dir, "target_fixes")
    path = output or new_output_path(spark, "fix-quality")
    job = corrections.daily_fix_quality(
        source, replay_as_stream(fixes, f"{path}/arrivals"), path
    )
    return job.catch_up(_num_state_partitions(fixes))


STREAM_DAILY_FIX_QUALITY_SQL = f"""{_FIXES_SQL}
SELECT issued_at::DATE AS issued_on,
       count(*) FILTER (fix_kind = 'insert') AS insert_count, count(*) FILTER (fix_kind = 'delete') AS delete_count,
       count(*) FILTER (fix_kind = 'insert' AND known) AS matching_inserts,
       count(*) FILTER (fix_kind = 'delete' AND known) AS matching_deletes,
       count(*) FILTER (logged_at > issued_at + INTERVAL 1 HOUR) AS late_count
FROM fixes GROUP BY ALL
"""


def stream_classify_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each inserted visit as an exact source match, a fuzzy match of a missing row, or an orphan."""
    fixes = load(spark, data_dir, "target_fixes")
    path = output or new_output_path(spark, "arrival-verdicts")
    job = corrections.classify_arrivals(
        *records(spark, data_dir), replay_as_stream(fixes, f"{path}/arrivals"), path
    )
    return job.catch_up(_num_state_partitions(fixes))


STREAM_CLASSIFY_ARRIVALS_SQL = f"""{_FIXES_SQL}
SELECT fix_id, CASE WHEN known THEN 'matched' WHEN score >= 0.5 THEN 'changed' ELSE 'orphan' END AS verdict,
       if(verdict = 'changed', score, NULL) AS best_jaccard
FROM (SELECT fix_id, known, max({jaccard("pieces", "string_split(u.identifier, '_')")}) AS score
      FROM fixes LEFT JOIN unmatched u ON u.side = 'source' AND NOT known WHERE fix_kind = 'insert' GROUP BY ALL)
"""
