"""Queries that repair the target and track how corrections affect discrepancies."""

from pyspark.sql import DataFrame, SparkSession

from rowtally.operators import trend
from rowtally.operators.fixes import apply_fixes, split_by_log_time
from rowtally.plans import repair
from rowtally.plans.incremental import IncrementalComparison
from rowtally.queries.sql import FIXED_TARGET, LABS, RECORDS
from rowtally.queries.tables import labs, load, records
from rowtally.sources.scratch import new_output_path


def repair_target(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair a saved copy of the labs target to match its source, and return the minimal inserts and deletes."""
    repairs = repair.repair_target(
        *labs(spark, data_dir), output or new_output_path(spark, "repair")
    ).repairs
    return repairs.select("repair", "copies", "row.*")


REPAIR_TARGET_SQL = f"""{LABS.steps()}
SELECT if(lack > 0, 'insert', 'delete') AS repair, abs(lack)::BIGINT AS copies, {LABS.names}
FROM (SELECT {LABS.names}, sum(if(side = 'source', 1, -1)) AS lack FROM stacked GROUP BY ALL) WHERE lack <> 0
"""


def discrepancy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify visit discrepancies as resolved, persisting or new after applying the logged corrections."""
    source, target = records(spark, data_dir)
    return trend.discrepancy_trend(
        source, target, apply_fixes(target, load(spark, data_dir, "target_fixes"))
    )


DISCREPANCY_TREND_SQL = f"""
SELECT side, md5(txt) AS fingerprint, if(count(*) = 2, 'persisting', min(trend)) AS trend
FROM (({RECORDS.steps()} SELECT DISTINCT side, txt, 'resolved' AS trend FROM unmatched)
      UNION ALL ({RECORDS.steps(FIXED_TARGET)} SELECT DISTINCT side, txt, 'new' FROM unmatched))
GROUP BY side, txt
"""


def incremental_recheck(
    spark: SparkSession, data_dir: str, output: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Merge all corrections into a saved comparison in batches, and return the remaining changed and orphan visits."""
    comparison = IncrementalComparison(
        *records(spark, data_dir), output or new_output_path(spark, "comparison")
    )
    for batch_id, fixes in enumerate(
        split_by_log_time(load(spark, data_dir, "target_fixes"), num_batches), start=1
    ):
        comparison.merge(batch_id, fixes)
    return comparison.verdicts()


INCREMENTAL_RECHECK_SQL = f"""{RECORDS.steps(FIXED_TARGET)}
SELECT side, identifier, if(changed, 'changed', 'orphan') AS verdict, count(*) AS copies FROM classified GROUP BY ALL
"""
