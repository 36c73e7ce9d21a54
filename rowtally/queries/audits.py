"""Migration audits for referential integrity, fee totals and visit record IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rowtally.operators import references
from rowtally.operators.balance import reconcile_amounts
from rowtally.operators.key_audit import audit_key
from rowtally.queries.csv_exports import CSV_SCAN_SQL, patients
from rowtally.queries.sql import RECORDS, jaccard
from rowtally.queries.tables import labs, load_pair, records

_FEE_CATEGORIES = ("source", "lost", "added", "edited", "copies", "target")


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broken patient and facility foreign keys in visits and lab results, distinguishing new from pre-existing."""
    return references.find_broken_references(
        referring={"records": records(spark, data_dir), "labs": labs(spark, data_dir)},
        referred={
            "patient_id": patients(spark, data_dir),
            "facility_id": load_pair(spark, data_dir, "facilities"),
        },
    )


_REFERENCE_QUERIES = [
    f"SELECT '{pair}' AS table_pair, '{side}' AS side, '{column}' AS column_name, {column} AS id FROM {pair}_{side}"
    for pair in ("records", "labs")
    for side in ("source", "target")
    for column in ("patient_id", "facility_id")
]
BROKEN_REFERENCES_SQL = f"""
WITH listed(side, column_name, id, known) AS (
    SELECT side, 'patient_id', patient_id, true FROM ({CSV_SCAN_SQL})
    UNION SELECT 'source', 'facility_id', facility_id, true FROM facilities_source
    UNION SELECT 'target', 'facility_id', facility_id, true FROM facilities_target)
SELECT table_pair, column_name, id AS missing_id,
       CASE list(DISTINCT side) FILTER (known IS NULL) WHEN ['target'] THEN 'introduced' WHEN ['source'] THEN 'gone'
            ELSE 'inherited' END AS verdict,
       count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'target') AS target_rows
FROM ({" UNION ALL ".join(_REFERENCE_QUERIES)}) LEFT JOIN listed USING (side, column_name, id)
WHERE id IS NOT NULL GROUP BY table_pair, column_name, id HAVING bool_or(known IS NULL)
"""


def fee_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference in fee totals per facility and month into lost, added, edited and duplicate visits."""
    group_keys = [
        expr("row.facility_id AS facility_id"),
        expr("trunc(date(row.admitted_at), 'MM') AS admitted_month"),
    ]
    fee_exprs = [
        f"cast({name} AS decimal(38, 2)) AS {name}_fee" for name in _FEE_CATEGORIES
    ]
    reconciled = reconcile_amounts(*records(spark, data_dir), "fee", group_keys)
    return reconciled.selectExpr(
        "facility_id", "admitted_month", *fee_exprs, "unconverted AS unconverted_fees"
    )


FEE_BALANCE_SQL = f"""{RECORDS.steps()},
entries AS (
    SELECT facility_id, admitted_at, side AS kind, fee FROM stacked
    UNION ALL SELECT facility_id, admitted_at, if(side = 'source', 'lost', 'added'), fee
              FROM classified WHERE NOT changed
    UNION ALL SELECT facility_id, admitted_at, 'edited', if(side = 'source', -fee, fee) FROM classified WHERE changed
    UNION ALL SELECT facility_id, admitted_at, 'copies', if(side = 'source', -fee, fee)
              FROM stacked ANTI JOIN unmatched USING (txt)
    UNION ALL SELECT facility_id, admitted_at, 'unconverted', NULL
              FROM records_target WHERE fee IS NOT NULL AND {RECORDS.conversions["fee"]} IS NULL)
SELECT facility_id, date_trunc('month', admitted_at)::DATE AS admitted_month,
       {", ".join(f"coalesce(sum(fee) FILTER (kind = '{name}'), 0)::DECIMAL(38, 2) AS {name}_fee" for name in _FEE_CATEGORIES)},
       count(*) FILTER (kind = 'unconverted') AS unconverted_fees
FROM entries GROUP BY ALL
"""


def record_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile visits by `record_id`, which also detects edits too large for similarity matching."""
    return audit_key(*records(spark, data_dir), "record_id").withColumnRenamed(
        "key", "record_id"
    )


_DIFFERING_COLUMNS_SQL = ", ".join(
    f"if(s.{name} IS DISTINCT FROM t.{name}, '{name}', NULL)"
    for name in RECORDS.columns
)
RECORD_ID_AUDIT_SQL = f"""{RECORDS.steps()},
variants AS (
    SELECT {RECORDS.names}, count(*) FILTER (side = 'source') AS n, count(*) FILTER (side = 'target') AS m
    FROM stacked GROUP BY ALL),
numbers AS (
    SELECT record_id,
           CASE WHEN record_id IS NULL THEN 'no_key' WHEN sum(m) = 0 THEN 'only_in_source'
                WHEN sum(n) = 0 THEN 'only_in_target' WHEN min(n * m) > 0 THEN 'equal'
                WHEN count(*) = 2 AND max(n * m) = 0 THEN 'changed' ELSE 'ambiguous' END AS verdict,
           sum(n)::BIGINT AS source_rows, sum(m)::BIGINT AS target_rows
    FROM variants GROUP BY record_id),
edits AS (
    SELECT record_id, verdict, concat_ws(',', {_DIFFERING_COLUMNS_SQL}) AS changed_columns,
           {jaccard(RECORDS.tokens("s."), RECORDS.tokens("t."))} AS jaccard
    FROM numbers JOIN variants s USING (record_id) JOIN variants t USING (record_id)
    WHERE verdict = 'changed' AND s.n > 0 AND t.m > 0)
SELECT * FROM numbers LEFT JOIN edits USING (record_id, verdict)
"""
