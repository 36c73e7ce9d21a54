"""Exact comparison: find matched, unmatched and duplicate rows in two tables.

Comparisons start from the row count per digest on each side. The counts are partially aggregated before the
shuffle, which moves 32 bytes per distinct row. The relevant digests are then joined back to the rows, so
tables that mostly match are never shuffled in full.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, least, lit

from rowtally.functions.cells import get_cells
from rowtally.functions.identity import (
    RowHasher,
    as_fingerprint,
    strict_digest,
    text_digest,
)
from rowtally.operators.copies import collapse_copies, expand_copies
from rowtally.operators.lookup import (
    lookup_join,
    prepare_lookup_inputs,
    sparse_lookup_join,
)
from rowtally.operators.sides import (
    SIDES,
    SOURCE,
    TARGET,
    counts_by_side,
    is_side,
    pack,
    union_source_and_target,
)
from rowtally.sources.scratch import Staged, stages_without_shuffle, stage

# Number of matched rows to show in a report.
MATCHED_SAMPLE_ROWS = 1000

_IS_MATCHED = "(source_copies > 0 AND target_copies > 0)"
_IS_DUPLICATED = "(source_copies > 1 OR target_copies > 1)"
_TOTAL_COPIES_EXPR = "source_copies + target_copies"
_SAMPLE_KEY_EXPR = "hex(digest) AS lot"


def with_digest(rows: DataFrame, hasher: RowHasher = text_digest) -> DataFrame:
    """Add a `digest` column containing the hash of the `row` struct."""
    return rows.withColumn("digest", hasher(get_cells(rows, "row")))


def count_by_digest(rows: DataFrame) -> DataFrame:
    """Count rows per `digest` and `side`, returning (`digest`, `source_copies`, `target_copies`)."""
    return rows.groupBy("digest").agg(*counts_by_side("copies"))


def join_digest_counts(rows: DataFrame, counts: DataFrame, condition: str) -> DataFrame:
    """Join rows to their digest `counts`, keeping only digests that satisfy the SQL `condition`."""
    lookup_table, key_counts = prepare_lookup_inputs(
        counts, "digest", _TOTAL_COPIES_EXPR, condition
    )
    return sparse_lookup_join(rows, lookup_table, "digest", key_counts)


def unmatched_rows(
    source: DataFrame, target: DataFrame, hasher: RowHasher = text_digest
) -> DataFrame:
    """Return all unmatched rows as (`side`, `row`), including duplicates. Copy counts do not affect matching."""
    rows = with_digest(union_source_and_target(source, target), hasher)
    return join_digest_counts(rows, count_by_digest(rows), f"NOT {_IS_MATCHED}").select(
        "side", "row"
    )


def distinct_unmatched(
    source: DataFrame, target: DataFrame, hasher: RowHasher = text_digest
) -> DataFrame:
    """Return the deduplicated unmatched rows as (`side`, `row`, `copies`)."""
    return collapse_copies(unmatched_rows(source, target, hasher))


def matched_rows(
    source: DataFrame, target: DataFrame, hasher: RowHasher = text_digest
) -> DataFrame:
    """Return the source rows that exist in the target, preserving source duplicates."""
    rows = with_digest(union_source_and_target(source, target), hasher)
    missing, key_counts = prepare_lookup_inputs(
        count_by_digest(rows), "digest", "source_copies", "target_copies = 0"
    )
    return lookup_join(
        rows.where(is_side(SOURCE)), missing, "digest", "left_anti", key_counts
    ).select("row.*")


def matched_sample(
    source: DataFrame,
    target: DataFrame,
    size: int = MATCHED_SAMPLE_ROWS,
    hasher: RowHasher = text_digest,
) -> DataFrame:
    """Sample up to `size` matched source rows by digest, so the sample is deterministic and spans the table."""
    rows = with_digest(union_source_and_target(source, target), hasher)
    sampled_digests = stage(
        count_by_digest(rows).where(_IS_MATCHED).orderBy("digest").limit(size)
    )
    sample = sparse_lookup_join(rows.where(is_side(SOURCE)), sampled_digests, "digest")
    return _sample_by_digest(
        collapse_copies(sample.selectExpr("row", _SAMPLE_KEY_EXPR)), size
    )


def fingerprint_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count rows per fingerprint on each side, returning (`side`, `fingerprint`, `copies`)."""
    unpivot_expr = (
        "stack(2, 'source', source_copies, 'target', target_copies) AS (side, copies)"
    )
    counts = (
        count_by_digest(with_digest(union_source_and_target(source, target)))
        .selectExpr("digest", unpivot_expr)
        .where("copies > 0")
    )
    return counts.select(
        "side", as_fingerprint("digest").alias("fingerprint"), "copies"
    )


def duplicate_groups(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return fingerprints that occur more than once within a table as (`side`, `fingerprint`, `copies`)."""
    return fingerprint_counts(source, target).where("copies > 1")


def duplicate_rows(df: DataFrame, hasher: RowHasher = text_digest) -> DataFrame:
    """Return every occurrence of each duplicated row, including the first."""
    rows = with_digest(pack(df), hasher)
    duplicate_digests = stage(rows.groupBy("digest").count().where("count > 1"))
    return sparse_lookup_join(
        rows, duplicate_digests, "digest", key_counts=duplicate_digests.df
    ).select("row.*")


def copy_count_diff(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return fingerprints present in both tables with different counts; `surplus` is target minus source."""
    count_mismatches = count_by_digest(
        with_digest(union_source_and_target(source, target))
    ).where(f"{_IS_MATCHED} AND source_copies != target_copies")
    return count_mismatches.select(
        as_fingerprint("digest").alias("fingerprint"),
        "source_copies",
        "target_copies",
        expr("target_copies - source_copies AS surplus"),
    )


def fingerprint_collisions(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return fingerprints shared by non-identical rows, which cause false matches and false duplicates."""
    variants = (
        _with_both_digests(source, target)
        .groupBy("text_digest", "digest")
        .agg(*counts_by_side("copies"))
    )
    groups = variants.groupBy("text_digest").agg(
        count("*").alias("variants"),
        F.sum("source_copies").alias("source_rows"),
        F.sum("target_copies").alias("target_rows"),
    )
    return groups.where("variants > 1").select(
        as_fingerprint("text_digest").alias("fingerprint"),
        "variants",
        "source_rows",
        "target_rows",
    )


def compare_strict(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return rows with no cell-by-cell match on the other side as (`side`, `row`, `hidden_by_text`).

    `hidden_by_text` flags rows that a text-based comparison would report as matched.
    """
    rows = _with_both_digests(source, target)
    counts = rows.groupBy("digest").agg(
        F.min("text_digest").alias("text_digest"), *counts_by_side("copies")
    )
    text_window = Window.partitionBy("text_digest")
    has_text_match = (
        least(
            F.max("source_copies").over(text_window),
            F.max("target_copies").over(text_window),
        )
        > 0
    )
    flagged_counts = counts.withColumn("hidden_by_text", has_text_match).drop(
        "text_digest"
    )
    return join_digest_counts(
        rows.drop("text_digest"), flagged_counts, f"NOT {_IS_MATCHED}"
    ).select("side", "row", "hidden_by_text")


@dataclass(frozen=True)
class ExactComparison:
    """The five result DataFrames of an exact comparison, each with exactly the source's columns.

    `findings` is the output of `stage_findings`. `source_rows` is the source row count, or None if unavailable.
    """

    findings: Staged
    sample_size: int
    source_rows: int | None

    @property
    def unmatched_source(self) -> DataFrame:
        return self._all_copies(SOURCE, "NOT matched")

    @property
    def unmatched_target(self) -> DataFrame:
        return self._all_copies(TARGET, "NOT matched")

    @property
    def duplicates_in_source(self) -> DataFrame:
        return self._all_copies(SOURCE, "duplicated")

    @property
    def duplicates_in_target(self) -> DataFrame:
        return self._all_copies(TARGET, "duplicated")

    @property
    def matched_sample(self) -> DataFrame:
        return _sample_by_digest(
            self.findings.df.where(is_side(SOURCE)).where("matched"), self.sample_size
        )

    def duplicate_counts(self) -> tuple[int, int]:
        """Return the number of source and target rows that have a duplicate in their own table."""
        source_count, target_count = (
            self.findings.metrics[f"duplicates_in_{side}"] for side in SIDES
        )
        return source_count, target_count

    def _all_copies(self, side: str, condition: str) -> DataFrame:
        rows = self.findings.df.where(is_side(side)).where(condition)
        return expand_copies(rows, self.findings.metrics["most_copies"]).select("row.*")


def exact_findings(
    source: DataFrame, target: DataFrame, hasher: RowHasher, sample_size: int
) -> tuple[DataFrame, int | None]:
    """Return the distinct unmatched, duplicated and sampled matched rows, along with the source row count.

    Columns: `side`, `row`, `lot`, `matched`, `duplicated`, `copies`. The row count is an observed metric on
    the digest counts; it is None when executor loss could make that metric inaccurate.
    """
    rows = with_digest(union_source_and_target(source, target), hasher)
    counts = count_by_digest(rows)
    is_unique_match = f"{_IS_MATCHED} AND NOT {_IS_DUPLICATED}"
    totals = Observation()
    issues = counts.observe(
        totals, expr("coalesce(sum(source_copies), 0) AS rows")
    ).where(f"NOT ({is_unique_match})")
    selected_counts = issues.union(
        counts.where(is_unique_match).orderBy("digest").limit(sample_size)
    )
    findings = collapse_copies(
        join_digest_counts(rows, selected_counts, "true").selectExpr(
            "side",
            "row",
            _SAMPLE_KEY_EXPR,
            f"{_IS_MATCHED} AS matched",
            "if(side = 'source', source_copies, target_copies) > 1 AS duplicated",
        )
    )
    return findings, (
        totals.get["rows"] if stages_without_shuffle(selected_counts) else None
    )


def compare_exact(
    source: DataFrame,
    target: DataFrame,
    hasher: RowHasher = text_digest,
    sample_size: int = MATCHED_SAMPLE_ROWS,
) -> ExactComparison:
    """Find unmatched and duplicate rows on both sides, plus a matched sample, in two scans of the tables."""
    findings, source_rows = exact_findings(source, target, hasher, sample_size)
    return ExactComparison(stage_findings(findings), sample_size, source_rows)


def stage_findings(findings: DataFrame) -> Staged:
    """Stage the rows from `exact_findings`, counting each side's duplicates during the write."""
    count_sql = "coalesce(sum(if(duplicated AND side = '{}', copies, 0)), 0)"
    return stage_with_max_copies(
        findings,
        **{f"duplicates_in_{side}": expr(count_sql.format(side)) for side in SIDES},
    )


def stage_with_max_copies(rows: DataFrame, **metrics: Column) -> Staged:
    """Stage distinct rows and record the maximum of `copies` as the `most_copies` metric."""
    return stage(rows, most_copies=F.max("copies"), **metrics)


def _with_both_digests(source: DataFrame, target: DataFrame) -> DataFrame:
    rows = with_digest(union_source_and_target(source, target), strict_digest)
    return rows.withColumn("text_digest", text_digest(get_cells(rows, "row")))


def _sample_by_digest(distinct_rows: DataFrame, size: int) -> DataFrame:
    """Return the first `size` rows by sample key `lot`, using duplicates only if there are too few distinct rows."""
    sample = (
        distinct_rows.orderBy("lot", "row")
        .limit(size)
        .withColumn("copies", least("copies", lit(size)))
    )
    return (
        expand_copies(sample, size)
        .orderBy("copy", "lot", "row")
        .limit(size)
        .select("row.*")
    )
