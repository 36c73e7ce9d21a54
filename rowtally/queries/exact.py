"""Content-based row matching: unmatched rows, duplicates, and strict or relaxed comparisons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowtally.functions.cells import get_cells
from rowtally.functions.identity import (
    fingerprint,
    identifier,
    ignore_columns,
    normalize_strings,
)
from rowtally.operators import exact
from rowtally.operators.accepted import split_by_acceptance
from rowtally.operators.schema import align_types
from rowtally.operators.sides import SIDES, SOURCE, TARGET, labelled_union, is_side
from rowtally.operators.tolerance import (
    AbsoluteTolerance,
    RelativeTolerance,
    find_unmatched_with_tolerance,
)
from rowtally.queries.sql import LABS, RECORDS, PairSql
from rowtally.queries.tables import load_labelled_pairs, labs, load, records


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every source visit with the fingerprint used to match it."""
    source = load(spark, data_dir, "records_source")
    return source.withColumn("fingerprint", fingerprint(get_cells(source)))


ROW_FINGERPRINT_SQL = (
    f"SELECT *, md5({RECORDS.joined(',')}) AS fingerprint FROM records_source"
)


def distinct_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lab result fingerprints on each side."""
    return exact.fingerprint_counts(*labs(spark, data_dir)).drop("copies")


DISTINCT_IDENTITIES_SQL = (
    LABS.steps() + "SELECT DISTINCT side, md5(txt) AS fingerprint FROM stacked"
)


def unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with no match on the other side, including duplicates."""
    return exact.unmatched_rows(*records(spark, data_dir)).select("side", "row.*")


UNMATCHED_ROWS_SQL = RECORDS.steps() + f"SELECT side, {RECORDS.names} FROM unmatched"


def unmatched_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source lab results with no exact match in the target."""
    return (
        exact.unmatched_rows(*labs(spark, data_dir))
        .where(is_side(SOURCE))
        .select("row.*")
    )


UNMATCHED_SOURCE_SQL = (
    LABS.steps() + f"SELECT {LABS.names} FROM unmatched WHERE side = 'source'"
)


def unmatched_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target lab results with no exact match in the source."""
    return (
        exact.unmatched_rows(*labs(spark, data_dir))
        .where(is_side(TARGET))
        .select("row.*")
    )


UNMATCHED_TARGET_SQL = (
    LABS.steps() + f"SELECT {LABS.names} FROM unmatched WHERE side = 'target'"
)


def matched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source visits with an exact match in the target."""
    return exact.matched_rows(*records(spark, data_dir))


MATCHED_ROWS_SQL = f"""{RECORDS.steps()}
SELECT {RECORDS.names} FROM stacked WHERE side = 'source' AND txt IN (SELECT txt FROM stacked WHERE side = 'target')
"""


def matched_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 1,000 matched lab results as evidence for a report."""
    return exact.matched_sample(*labs(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each duplicated visit per side, to detect double loads and placeholder rows."""
    return exact.duplicate_groups(*records(spark, data_dir))


DUPLICATE_GROUPS_SQL = f"""{RECORDS.steps()}
SELECT side, md5(txt) AS fingerprint, count(*) AS copies FROM stacked GROUP BY ALL HAVING count(*) > 1
"""


def duplicates_in_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all occurrences of each duplicated source visit."""
    return exact.duplicate_rows(load(spark, data_dir, "records_source"))


DUPLICATES_IN_SOURCE_SQL = f"""{RECORDS.steps()}
SELECT {RECORDS.names} FROM stacked WHERE side = 'source' QUALIFY count(*) OVER (PARTITION BY txt) > 1
"""


def duplicates_in_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all occurrences of each duplicated target visit, after casting to the source types."""
    source, target = records(spark, data_dir)
    return exact.duplicate_rows(align_types(target, source.schema))


DUPLICATES_IN_TARGET_SQL = f"""{RECORDS.steps()}
SELECT {RECORDS.names} FROM stacked WHERE side = 'target' QUALIFY count(*) OVER (PARTITION BY txt) > 1
"""


def compare_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched and duplicate lab results of both sides, labelled by section."""
    comparison = exact.compare_exact(*labs(spark, data_dir))
    sections = {
        "unmatched_source": comparison.unmatched_source,
        "unmatched_target": comparison.unmatched_target,
        "duplicates_in_source": comparison.duplicates_in_source,
        "duplicates_in_target": comparison.duplicates_in_target,
    }
    return labelled_union("section", sections)


COMPARE_EXACT_SQL = f"""{LABS.steps()}
SELECT 'unmatched_' || side AS section, {LABS.names} FROM unmatched
UNION ALL SELECT 'duplicates_in_' || side, {LABS.names} FROM stacked QUALIFY count(*) OVER (PARTITION BY side, txt) > 1
"""


def copy_count_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lab results present on both sides with different counts, which set-based matching does not flag."""
    return exact.copy_count_diff(*labs(spark, data_dir))


COPY_COUNT_DIFF_SQL = f"""{LABS.steps()}
SELECT md5(txt) AS fingerprint, count(*) FILTER (side = 'source') AS source_copies,
       count(*) FILTER (side = 'target') AS target_copies, target_copies - source_copies AS surplus
FROM stacked GROUP BY txt HAVING source_copies > 0 AND target_copies > 0 AND surplus <> 0
"""


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fingerprints shared by distinct visits because nulls are skipped and commas are not escaped."""
    return exact.fingerprint_collisions(*records(spark, data_dir))


FINGERPRINT_COLLISIONS_SQL = f"""{RECORDS.steps()}
SELECT md5(txt) AS fingerprint, count(DISTINCT ({RECORDS.names})) AS variants,
       count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'target') AS target_rows
FROM stacked GROUP BY txt HAVING variants > 1
"""


def compare_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits that differ in a cell-by-cell comparison, even if values only moved between columns."""
    return exact.compare_strict(*records(spark, data_dir)).select(
        "side", "row.*", "hidden_by_text"
    )


COMPARE_STRICT_SQL = f"""{RECORDS.steps()}
SELECT side, {RECORDS.names}, txt NOT IN (SELECT txt FROM unmatched) AS hidden_by_text
FROM stacked a ANTI JOIN stacked b ON a.side <> b.side AND {RECORDS.equal("a", "b")}
"""


def compare_selected_columns(
    spark: SparkSession,
    data_dir: str,
    ignored_columns: tuple[str, ...] = ("result_status", "reported_at"),
) -> DataFrame:
    """Return the full rows of lab results that remain unmatched when `ignored_columns` are not compared."""
    return exact.unmatched_rows(
        *labs(spark, data_dir), ignore_columns(ignored_columns)
    ).select("side", "row.*")


_SELECTED_LABS = PairSql(
    "labs",
    tuple(
        name for name in LABS.columns if name not in ("result_status", "reported_at")
    ),
    {},
)
COMPARE_SELECTED_COLUMNS_SQL = f"""{LABS.steps()}, keyed AS (SELECT *, {_SELECTED_LABS.joined(",")} AS selected FROM stacked)
SELECT side, {LABS.names} FROM keyed a ANTI JOIN keyed b ON a.side <> b.side AND a.selected = b.selected
"""


def compare_normalized_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits that remain unmatched after normalizing case, whitespace and Unicode form."""
    return exact.unmatched_rows(*records(spark, data_dir), normalize_strings()).select(
        "side", "row.*"
    )


# DuckDB's lower() does not map a word-final capital sigma to the Greek final sigma, so replace it first.
_NORMALIZED_COLUMNS_SQL = ", ".join(
    rf"""nullif(trim(regexp_replace(lower(regexp_replace(nfc_normalize({name}), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
                                    '[ \t\r\n]+', ' ', 'g'), ' '), '') AS {name}"""
    for name in (
        "patient_name",
        "ward",
        "diagnosis",
        "second_diagnosis",
        "claim_ref",
        "notes",
    )
)
COMPARE_NORMALIZED_TEXT_SQL = f"""{RECORDS.steps()},
keyed AS (SELECT unnest(r), {RECORDS.joined(",")} AS plain FROM (SELECT r, * REPLACE ({_NORMALIZED_COLUMNS_SQL}) FROM stacked r))
SELECT side, {RECORDS.names} FROM keyed a ANTI JOIN keyed b ON a.side <> b.side AND a.plain = b.plain
"""


def compare_within_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched lab results, tolerating rounding errors and `reported_at` differences of up to 1 ms."""
    tolerances = {
        "reading": RelativeTolerance(1e-6),
        "reported_at": AbsoluteTolerance(1000),
    }
    return find_unmatched_with_tolerance(*labs(spark, data_dir), tolerances).select(
        "side", "row.*"
    )


COMPARE_WITHIN_TOLERANCE_SQL = f"""{LABS.steps()}
SELECT side, {LABS.names} FROM stacked a ANTI JOIN stacked b
ON a.side <> b.side AND {LABS.equal("a", "b", but=("reading", "reported_at"))}
AND (a.reading IS NOT DISTINCT FROM b.reading OR isfinite(a.reading) AND isfinite(b.reading)
     AND abs(a.reading - b.reading) <= 1e-6 * greatest(abs(a.reading), abs(b.reading)))
AND (a.reported_at IS NOT DISTINCT FROM b.reported_at OR abs(epoch_us(a.reported_at) - epoch_us(b.reported_at)) <= 1000)
"""


def membership_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched lab results, flagged by whether a reviewer has already accepted the difference."""
    confirmed = load_labelled_pairs(spark, data_dir).where("label")
    identifiers = {
        side: confirmed.select(
            identifier(get_cells(confirmed, side)).alias("identifier")
        )
        for side in SIDES
    }
    worklist = split_by_acceptance(
        *labs(spark, data_dir), labelled_union("side", identifiers)
    )
    accepted = worklist.accepted.select("side", lit(True).alias("accepted"), "row.*")
    return accepted.union(worklist.open.select("side", lit(False), "row.*"))


MEMBERSHIP_FILTER_SQL = f"""{LABS.steps()}
SELECT side,
       if(side = 'source', identifier IN (SELECT {LABS.joined("_", "source_")} FROM pair_reviews WHERE same_result),
          identifier IN (SELECT {LABS.joined("_", "target_")} FROM pair_reviews WHERE same_result)) AS accepted,
       {LABS.names}
FROM unmatched
"""
