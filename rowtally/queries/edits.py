"""Cell-level diffs of edited visits. Each visit is compared with its most similar target row."""

from pyspark.sql import DataFrame, SparkSession

from rowtally.functions.cells import get_cells
from rowtally.functions.identity import fingerprint
from rowtally.learning.change_rules import infer_change_rules
from rowtally.learning.fault_scopes import find_fault_scopes
from rowtally.operators import edits
from rowtally.operators.classify import classify_unmatched
from rowtally.operators.pairing import pair_with_best_target
from rowtally.operators.sides import SIDES
from rowtally.queries.sql import RECORDS
from rowtally.queries.tables import load, records

_CELLS_SQL = f"""{RECORDS.steps()},
cells AS (
    SELECT * FROM (
        SELECT s, t, unnest({list(RECORDS.columns)}) AS column_name, unnest(range({len(RECORDS.columns)})) AS place,
               unnest([{", ".join(f"s.{name}::VARCHAR" for name in RECORDS.columns)}]) AS source_value,
               unnest([{", ".join(f"t.{name}::VARCHAR" for name in RECORDS.columns)}]) AS target_value
        FROM row_pairs WHERE source_picks)
    WHERE source_value IS DISTINCT FROM target_value)
"""


def _pair_edited_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_with_best_target(classify_unmatched(*records(spark, data_dir)))


def changed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each changed cell with its source and target values, in long format for filtering and aggregation."""
    pairs = _pair_edited_visits(spark, data_dir)
    fingerprints = {
        f"{side}_fingerprint": fingerprint(get_cells(pairs, side)) for side in SIDES
    }
    return edits.changed_cells(pairs.withColumns(fingerprints)).drop(*SIDES)


CHANGED_CELLS_SQL = f"""{_CELLS_SQL}
SELECT md5(s.txt) AS source_fingerprint, md5(t.txt) AS target_fingerprint, column_name, source_value, target_value
FROM cells
"""


def column_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changed cells by column and change kind to distinguish formatting changes from data loss."""
    return edits.count_change_kinds(_pair_edited_visits(spark, data_dir))


COLUMN_CHANGE_SUMMARY_SQL = rf"""{_CELLS_SQL}
SELECT column_name,
       CASE WHEN target_value IS NULL THEN 'to_null'
            WHEN source_value IS NULL THEN 'from_null'
            WHEN column_name NOT IN ('patient_name', 'ward', 'diagnosis', 'second_diagnosis', 'claim_ref', 'notes')
                THEN 'other'
            WHEN regexp_replace(source_value, '[ \t\r\n]', '', 'g') = regexp_replace(target_value, '[ \t\r\n]', '', 'g')
                THEN 'white_space'
            WHEN replace(lower(source_value), 'ς', 'σ') = replace(lower(target_value), 'ς', 'σ') THEN 'letter_case'
            WHEN starts_with(source_value, target_value) THEN 'cut_short'
            ELSE 'other' END AS change_kind,
       count(*) AS cell_count
FROM cells GROUP BY ALL
"""


def change_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sets of columns that change together to help identify the root causes of most edits."""
    return edits.count_change_patterns(_pair_edited_visits(spark, data_dir))


CHANGE_PATTERNS_SQL = f"""{_CELLS_SQL}
SELECT changed_columns, count(*) AS pair_count, count(*) / sum(count(*)) OVER () AS pair_share
FROM (SELECT string_agg(column_name, ',' ORDER BY place) AS changed_columns FROM cells GROUP BY s)
GROUP BY changed_columns
"""


def top_value_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent substitutions per column, which reveal remapped codes and filled-in defaults."""
    return edits.top_substitutions(_pair_edited_visits(spark, data_dir), per_column=10)


TOP_VALUE_SUBSTITUTIONS_SQL = f"""{_CELLS_SQL}
SELECT column_name,
       row_number() OVER (PARTITION BY column_name
                          ORDER BY count(*) DESC, source_value NULLS FIRST, target_value NULLS FIRST
                          )::INTEGER AS ordinal,
       source_value, target_value, count(*) AS cell_count
FROM cells GROUP BY column_name, source_value, target_value QUALIFY ordinal <= 10
"""


def learned_change_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer readable rules that explain the edits, such as uppercasing or a time shift, and where each applies."""
    source, target = records(spark, data_dir)
    return infer_change_rules(
        pair_with_best_target(classify_unmatched(source, target)), source
    )


def reload_fault_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the faults in the reload, each with the facility and admission dates that need a backfill.

    Rows are compared after casting, so edits removed by the cast, such as an added fractional part, are not reported.
    """
    source, reload = (
        load(spark, data_dir, name) for name in ("records_source", "records_reload")
    )
    pairs = pair_with_best_target(classify_unmatched(source, reload))
    scopes = find_fault_scopes(pairs, source, group="facility_id", time="admitted_at")
    return scopes.withColumn("group", scopes["group"].cast("long")).withColumnRenamed(
        "group", "facility_id"
    )
