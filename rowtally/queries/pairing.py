"""Queries that pair changed source and target rows by position or by similarity."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rowtally.errors import RowCountMismatch
from rowtally.functions.cells import get_cells
from rowtally.functions.identity import fingerprint
from rowtally.operators import ordering, pairing
from rowtally.operators.classify import classify_unmatched
from rowtally.operators.sides import SIDES
from rowtally.operators.similar import SimilarityGraph
from rowtally.queries.sql import LABS, RECORDS, jaccard
from rowtally.queries.tables import load_labelled_pairs, labs, load, load_pair, records
from rowtally.session import map_concurrently
from rowtally.sources.frames import create_local_relation

logger = logging.getLogger(__name__)


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the source lab results, ordering by all columns."""
    return ordering.sort_rows(load(spark, data_dir, "labs_source")).select(
        "ordinal", "row.*"
    )


SORT_ROWS_SQL = (
    f"SELECT row_number() OVER (ORDER BY {LABS.order()}) AS ordinal, * FROM labs_source"
)


def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for equal changed-row counts on both sides, with and without duplicates, as positional pairing requires."""

    def count_changed_rows(pair_name: str) -> list[tuple]:
        classification = classify_unmatched(*load_pair(spark, data_dir, pair_name))
        return [
            (pair_name, mode, *classification.changed_counts(mode == "bag"))
            for mode in ("bag", "set")
        ]

    rows = [
        row
        for result in map_concurrently(spark, count_changed_rows, ["records", "labs"])
        for row in result
    ]
    counts = create_local_relation(
        spark,
        rows,
        "table_pair string, counting string, source_rows long, target_rows long",
    )
    return counts.selectExpr("*", "source_rows = target_rows AS is_equal")


ROW_COUNT_CHECK_SQL = " UNION ALL ".join(
    f"""({pair.positions(keep_copies=mode == "bag")}
        SELECT '{pair.name}' AS table_pair, '{mode}' AS counting,
               n AS source_rows, m AS target_rows, n = m AS is_equal
        FROM sizes)""" for pair in (RECORDS, LABS) for mode in ("bag", "set")
)


def pair_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair changed visits by position, with a similarity flag to identify pairs of unrelated rows."""
    pairs = pairing.score_pairs(
        pairing.pair_by_position(classify_unmatched(*records(spark, data_dir)))
    )
    fingerprints = [
        fingerprint(get_cells(pairs, side)).alias(f"{side}_fingerprint")
        for side in SIDES
    ]
    return pairs.select("ordinal", *fingerprints, "jaccard", "is_similar")


PAIR_BY_POSITION_SQL = f"""{RECORDS.positions()}
SELECT *, jaccard >= 0.5 AS is_similar
FROM (SELECT ordinal, md5(s.txt) AS source_fingerprint, md5(t.txt) AS target_fingerprint,
             {jaccard("string_split(s.identifier, '_')", "string_split(t.identifier, '_')")} AS jaccard
      FROM by_position)
"""


def cell_annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reviewed pair, showing both values in each differing cell."""
    return pairing.annotate_pairs(load_labelled_pairs(spark, data_dir)).select(
        "review_id", "row.*"
    )


CELL_ANNOTATE_SQL = (
    f"SELECT review_id, {LABS.annotated('source_', 'target_')} FROM pair_reviews"
)


def cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changed visits paired by position, showing both values in each differing cell.

    If the changed-row counts differ between the sides, log both counts and return an empty DataFrame.
    """
    source, target = records(spark, data_dir)
    try:
        return pairing.cell_diff(classify_unmatched(source, target)).select(
            "ordinal", "row.*"
        )
    except RowCountMismatch as exc:
        logger.warning("%s", exc)
        return create_local_relation(
            spark,
            [],
            ", ".join(["ordinal long", *[f"{name} string" for name in source.columns]]),
        )


CELL_DIFF_SQL = f"""{RECORDS.positions()}
SELECT ordinal, {RECORDS.annotated()} FROM by_position WHERE (SELECT n = m FROM sizes)
"""


def pair_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each changed lab result with the most similar row on the other side."""
    return SimilarityGraph.of(*labs(spark, data_dir)).best_partners()


PAIR_BY_SIMILARITY_SQL = f"""{LABS.steps()},
picks AS (
    SELECT *, row_number() OVER (PARTITION BY source_identifier ORDER BY jaccard DESC, target_identifier) = 1 AS s,
              row_number() OVER (PARTITION BY target_identifier ORDER BY jaccard DESC, source_identifier) = 1 AS t
    FROM alike)
SELECT * EXCLUDE (s, t), CASE WHEN s AND t THEN 'both' WHEN s THEN 'source' ELSE 'target' END AS picked_by
FROM picks WHERE s OR t
"""


def pair_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily pair changed lab results one-to-one by descending similarity, also returning unpaired rows."""
    return SimilarityGraph.of(*labs(spark, data_dir)).one_to_one()


def pair_best_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair changed lab results one-to-one, maximizing total similarity."""
    return SimilarityGraph.of(*labs(spark, data_dir)).best_total()
