"""Reconcile all table pairs of a migration in one resumable run."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rowtally.errors import ColumnNamesDiffer, RowCountMismatch, UnsupportedTable
from rowtally.plans.reconcile import Options, compare
from rowtally.session import map_concurrently
from rowtally.sources.editions import SnapshotStore
from rowtally.sources.frames import create_local_relation
from rowtally.sources.scratch import scratch_scope
from rowtally.sources.tables import save_table

logger = logging.getLogger(__name__)


class ReconciliationResult(NamedTuple):
    """Result for one table pair. The counts are None if the tables could not be compared."""

    table_pair: str
    verdict: str
    changed_source: int | None = None
    changed_target: int | None = None
    only_in_source: int | None = None
    only_in_target: int | None = None
    matched_rows: int | None = None
    duplicates_in_source: int | None = None
    duplicates_in_target: int | None = None


_RESULT_SCHEMA = "table_pair string, verdict string, " + ", ".join(
    f"{name} long" for name in ReconciliationResult._field_defaults
)


def reconcile_batch(
    spark: SparkSession,
    pairs: Mapping[str, tuple[DataFrame, DataFrame]],
    run_path: str,
    options: Options = Options(),
    max_concurrency: int = 3,
) -> DataFrame:
    """Reconcile named (source, target) pairs, up to `max_concurrency` at a time, and return one result per pair.

    Reports are written to `reports/<name>` under `run_path`, and the results table to `verdicts`. A pair that
    fails validation produces no report and does not stop the others. Calling again with the same path resumes
    the run and skips completed pairs; use a new path to start a new run.
    """

    def load_or_reconcile(name: str) -> ReconciliationResult:
        progress_store = SnapshotStore(spark, f"{run_path}/progress/{name}")
        if completed := progress_store.latest():
            return ReconciliationResult(**completed.manifest)
        with progress_store.publishing() as snapshot, scratch_scope(spark):
            result = _reconcile_pair(
                name, *pairs[name], f"{run_path}/reports/{name}", options
            )
            snapshot.manifest.update(result._asdict())
        return result

    results = map_concurrently(spark, load_or_reconcile, pairs, max_concurrency)
    return save_table(
        create_local_relation(spark, results, _RESULT_SCHEMA), f"{run_path}/verdicts"
    )


def _reconcile_pair(
    name: str, source: DataFrame, target: DataFrame, report_path: str, options: Options
) -> ReconciliationResult:
    try:
        comparison = compare(source, target, options)
    except (ColumnNamesDiffer, UnsupportedTable) as error:
        logger.warning("%s: %s", name, error)
        return ReconciliationResult(
            name,
            (
                "column_names_differ"
                if isinstance(error, ColumnNamesDiffer)
                else "unsupported_table"
            ),
        )

    try:
        comparison.save(report_path)
        verdict = "reported"
    except RowCountMismatch as error:
        logger.warning("%s: %s", name, error)
        verdict = "row_count_mismatch"

    exact = comparison.exact
    classification = comparison.classification
    source_count = source.count() if exact.source_rows is None else exact.source_rows
    unmatched_source_count = (
        classification.changed_counts(keep_copies=True)[0]
        + classification.orphan_counts()[0]
    )
    return ReconciliationResult(
        name,
        verdict,
        *classification.changed_counts(options.keep_copies),
        *classification.orphan_counts(),
        source_count - unmatched_source_count,
        *exact.duplicate_counts(),
    )
