"""Profiling queries that locate migration errors by column, code, facility and day."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtally.operators import locate, profile
from rowtally.operators.sides import SIDES, labelled_union
from rowtally.queries.sql import LABS, RECORDS, text
from rowtally.queries.tables import TABLE_PAIRS, labs, load, load_pair, records


def column_profile_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nulls, distinct counts and max lengths per visit column, to detect nulled, recoded or truncated data."""
    return profile.profile_columns(*records(spark, data_dir))


COLUMN_PROFILE_DIFF_SQL = RECORDS.steps() + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name,
               count(*) FILTER (side = 'source' AND {name} IS NULL) AS source_nulls,
               count(*) FILTER (side = 'target' AND {name} IS NULL) AS target_nulls,
               count(DISTINCT {name}) FILTER (side = 'source') AS source_distinct,
               count(DISTINCT {name}) FILTER (side = 'target') AS target_distinct,
               max(length({text(name)})::INTEGER) FILTER (side = 'source') AS source_longest,
               max(length({text(name)})::INTEGER) FILTER (side = 'target') AS target_longest
        FROM stacked""" for name in RECORDS.columns
)


def column_mapping_by_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map source columns to target columns by value overlap, for use when renamed columns block a comparison."""
    mappings = {
        name: profile.map_columns_by_values(*load_pair(spark, data_dir, name))
        for name in TABLE_PAIRS
    }
    return labelled_union("table_pair", mappings)


_SPARK_STRING_CASTS = {
    "records": "replace(stay_days::VARCHAR, 'nan', 'NaN') AS stay_days",
    "labs": f"{text('reading')} AS reading, {text('flags')} AS flags",
    "facilities": "replace(beds::VARCHAR, 'nan', 'NaN') AS beds",
}
_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT '{pair_name}' AS table_pair, '{side}' AS side, col, val
        FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE ({casts}) FROM {pair_name}_{side}))
        RIGHT JOIN (SELECT NULL::VARCHAR AS even_if_empty) ON true
        UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE even_if_empty)))"""
    for pair_name, casts in _SPARK_STRING_CASTS.items()
    for side in SIDES
)
COLUMN_MAPPING_BY_VALUES_SQL = f"""
WITH held AS (SELECT *, count(val) OVER (PARTITION BY table_pair, side, col) AS n FROM ({_VALUES_SQL}))
SELECT s.table_pair, s.col AS source_column, t.col AS target_column,
       coalesce(count(*) / (s.n + t.n - count(*)), 0) AS jaccard
FROM held s LEFT JOIN held t ON t.table_pair = s.table_pair AND t.val = s.val AND t.side = 'target'
WHERE s.side = 'source' GROUP BY s.table_pair, s.col, t.col, s.n, t.n
QUALIFY row_number() OVER (PARTITION BY s.table_pair, s.col ORDER BY jaccard DESC, t.col) = 1
"""


def value_frequency_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab codes that were added, were removed or changed in frequency."""
    return profile.value_frequency_diff(
        *labs(spark, data_dir), ["test_code", "unit_code", "result_status", "flags"]
    )


VALUE_FREQUENCY_DIFF_SQL = f"""{LABS.steps()}
SELECT column_name, cell_value, count(*) FILTER (side = 'source') AS source_count,
       count(*) FILTER (side = 'target') AS target_count, target_count - source_count AS surplus
FROM (SELECT side, 'flags' AS column_name, unnest(flags) AS cell_value FROM stacked
      UNION ALL SELECT side, 'test_code', test_code FROM stacked
      UNION ALL SELECT side, 'unit_code', unit_code FROM stacked
      UNION ALL SELECT side, 'result_status', result_status FROM stacked)
GROUP BY column_name, cell_value HAVING surplus <> 0
"""


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the uniqueness of each column and column pair as a candidate join key for lab results."""
    return profile.score_candidate_keys(load(spark, data_dir, "labs_source"))


CANDIDATE_KEYS_SQL = "WITH distinct_rows AS (SELECT DISTINCT * FROM labs_source) " + " UNION ALL ".join(
    f"""SELECT '{",".join(key)}' AS column_names, count(*) AS combinations, count(*) FILTER (n = 1) AS identified_rows,
               identified_rows = (SELECT count(*) FROM distinct_rows) AS is_key
        FROM (SELECT count(*) AS n FROM distinct_rows GROUP BY {", ".join(key)})"""
    for key_size in (1, 2)
    for key in combinations(LABS.columns, key_size)
)


def column_blame(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column, count the mismatched visits that would match if that column were ignored."""
    return locate.attribute_mismatches(*records(spark, data_dir))


COLUMN_BLAME_SQL = f"""{RECORDS.steps()},
differing AS (SELECT * FROM stacked a ANTI JOIN stacked b ON a.side <> b.side AND {RECORDS.equal("a", "b")})
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name,
               count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'target') AS target_rows
        FROM differing a SEMI JOIN stacked b ON a.side <> b.side AND {RECORDS.equal("a", "b", but=(name,))}"""
    for name in RECORDS.columns
)


def match_rate_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact match rate of visits per facility."""
    rates = locate.match_rates(*records(spark, data_dir), col("facility_id"))
    rates = rates.withColumnRenamed("group", "facility_id")
    enriched_rates = rates.join(
        load(spark, data_dir, "facilities_source"), "facility_id", "left"
    )
    return enriched_rates.select("facility_id", "facility_name", *rates.columns[1:])


MATCH_RATE_BY_FACILITY_SQL = f"""{RECORDS.steps()}
SELECT facility_id, facility_name,
       count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'target') AS target_rows,
       count(*) FILTER (side = 'source' AND lacking) AS unmatched_source,
       count(*) FILTER (side = 'target' AND lacking) AS unmatched_target,
       (source_rows - unmatched_source) / nullif(source_rows, 0) AS match_rate
FROM (SELECT *, txt IN (SELECT txt FROM unmatched) AS lacking FROM stacked)
LEFT JOIN facilities_source USING (facility_id)
GROUP BY facility_id, facility_name
"""


def daily_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit checksums per admission date, so that only mismatched dates need a detailed comparison."""
    checksums = locate.group_checksums(
        *records(spark, data_dir), col("admitted_at").cast("date")
    )
    return checksums.withColumnRenamed("group", "admitted_on")
