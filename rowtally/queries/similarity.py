"""Similarity queries that classify unmatched rows as changed, missing or added."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, sort_array

from rowtally.functions.cells import get_cells
from rowtally.functions.identity import identifier
from rowtally.functions.similarity import cell_facts, split_tokens
from rowtally.operators import classify
from rowtally.operators.pairing import score_pairs
from rowtally.operators.sides import SIDES, SOURCE, TARGET, labelled_union
from rowtally.operators.similar import (
    SimilarityGraph,
    find_similar_row_pairs,
    find_near_duplicates,
)
from rowtally.queries.sql import LABS, RECORDS
from rowtally.queries.tables import load_labelled_pairs, labs, load, records


def row_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifier and token set of every source lab result."""
    source = load(spark, data_dir, "labs_source")
    return (
        source.select(identifier(get_cells(source)).alias("identifier"))
        .withColumn("tokens", sort_array(split_tokens("identifier")))
        .withColumn("token_count", array_size("tokens"))
    )


ROW_TOKENS_SQL = f"""
SELECT *, len(tokens)::INTEGER AS token_count
FROM (SELECT {LABS.joined("_")} AS identifier, list_sort({LABS.tokens()}) AS tokens FROM labs_source)
"""


def jaccard_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of each reviewed pair and flag whether it meets the threshold."""
    scores = score_pairs(load_labelled_pairs(spark, data_dir))
    return scores.select(
        "review_id", "shared_tokens", "all_tokens", "jaccard", "is_similar"
    )


JACCARD_SCORE_SQL = f"""
SELECT *, shared_tokens / all_tokens AS jaccard, jaccard >= 0.5 AS is_similar
FROM (SELECT review_id, len(list_intersect(s, t))::INTEGER AS shared_tokens,
             len(list_distinct(s || t))::INTEGER AS all_tokens
      FROM (SELECT review_id, {LABS.tokens("source_")} AS s, {LABS.tokens("target_")} AS t FROM pair_reviews))
"""


def similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of unmatched lab results with a Jaccard similarity of at least 0.5."""
    return SimilarityGraph.of(*labs(spark, data_dir)).pairs()


SIMILAR_PAIRS_SQL = LABS.steps() + "SELECT * FROM alike"


def similar_pairs_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return similar pairs of lab results, counting only equal values in the same column as shared tokens."""
    pairs = find_similar_row_pairs(*labs(spark, data_dir), tokenizer=cell_facts)
    identifiers = [
        identifier(get_cells(pairs, side)).alias(f"{side}_identifier") for side in SIDES
    ]
    return pairs.select(*identifiers, "jaccard", col("shared").alias("equal_cells"))


_NON_NULL_COUNT_SQL = " + ".join(
    f"({name} IS NOT NULL)::INTEGER" for name in LABS.columns
)
_MATCHING_CELL_COUNT_SQL = " + ".join(
    f"(s.{name} IS NOT NULL AND s.{name} IS NOT DISTINCT FROM t.{name})::INTEGER"
    for name in LABS.columns
)
SIMILAR_PAIRS_BY_CELL_SQL = f"""{LABS.steps()},
facts AS (SELECT DISTINCT *, {_NON_NULL_COUNT_SQL} AS n FROM unmatched),
agreements AS (
    SELECT s.identifier AS source_identifier, t.identifier AS target_identifier, s.n + t.n AS n,
           {_MATCHING_CELL_COUNT_SQL} AS equal_cells
    FROM facts s, facts t WHERE s.side = 'source' AND t.side = 'target')
SELECT source_identifier, target_identifier, equal_cells / (n - equal_cells) AS jaccard, equal_cells
FROM agreements WHERE 3 * equal_cells >= n
"""


def similar_rows_in_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate source visits, which were probably entered twice. Exact duplicates are excluded."""
    return find_near_duplicates(load(spark, data_dir, "records_source"))


SIMILAR_ROWS_IN_SOURCE_SQL = f"""
WITH tokens AS (
    SELECT identifier, unnest(pieces) AS token, len(pieces) AS n
    FROM (SELECT *, list_distinct(string_split(identifier, '_')) AS pieces
          FROM (SELECT DISTINCT {RECORDS.joined("_")} AS identifier FROM records_source)))
SELECT a.identifier AS first_identifier, b.identifier AS second_identifier, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM tokens a JOIN tokens b ON a.token = b.token AND a.identifier < b.identifier
GROUP BY a.identifier, b.identifier, a.n, b.n HAVING jaccard >= 0.5
"""


def classify_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split unmatched lab results into four sections: orphans and numbered changed rows for each side."""
    classification = classify.classify_unmatched(*labs(spark, data_dir))
    sections = {}
    for side, changed_rows in zip(
        SIDES, classification.changed_in_order(), strict=True
    ):
        sections[f"only_in_{side}"] = classification.only_in(side).selectExpr(
            "bigint(NULL) AS ordinal", "*"
        )
        sections[f"changed_{side}"] = changed_rows.select("ordinal", "row.*")
    return labelled_union("section", sections)


CLASSIFY_UNMATCHED_SQL = f"""{LABS.positions()}
SELECT 'changed_' || side AS section, ordinal, {LABS.names} FROM numbered
UNION ALL SELECT 'only_in_' || side, NULL, {LABS.names} FROM classified WHERE NOT changed
"""


def only_in_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing visits: unmatched source rows with no similar unmatched row in the target."""
    return classify.classify_unmatched(*records(spark, data_dir)).only_in(SOURCE)


ONLY_IN_SOURCE_SQL = (
    RECORDS.steps()
    + f"SELECT {RECORDS.names} FROM classified WHERE side = 'source' AND NOT changed"
)


def only_in_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return added visits: unmatched target rows with no similar unmatched row in the source."""
    return classify.classify_unmatched(*records(spark, data_dir)).only_in(TARGET)


ONLY_IN_TARGET_SQL = (
    RECORDS.steps()
    + f"SELECT {RECORDS.names} FROM classified WHERE side = 'target' AND NOT changed"
)


def orphan_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of source-only and target-only lab results."""
    return classify.classify_unmatched(*labs(spark, data_dir)).orphans.select(
        "side", "row.*"
    )


ORPHAN_UNION_SQL = (
    LABS.steps() + f"SELECT side, {LABS.names} FROM classified WHERE NOT changed"
)


def changed_rows_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changed lab results from both sides, including duplicates, to show how much data is affected."""
    return (
        classify.classify_unmatched(*labs(spark, data_dir))
        .changed(keep_copies=True)
        .select("side", "row.*")
    )


CHANGED_ROWS_BAG_SQL = (
    LABS.steps() + f"SELECT side, {LABS.names} FROM classified WHERE changed"
)


def changed_rows_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated changed visits from both sides, to show how many changes need review."""
    return (
        classify.classify_unmatched(*records(spark, data_dir))
        .changed()
        .select("side", "row.*")
    )


CHANGED_ROWS_SET_SQL = (
    RECORDS.steps()
    + f"SELECT DISTINCT side, {RECORDS.names} FROM classified WHERE changed"
)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unmatched visits classified as changed or as orphans at each similarity threshold."""
    return classify.threshold_sweep(
        *records(spark, data_dir), percents=range(40, 100, 10)
    )


THRESHOLD_SWEEP_SQL = f"""{RECORDS.steps()}
SELECT p::INTEGER AS threshold_percent,
       count(*) FILTER (side = 'source' AND score >= p / 100) AS changed_source,
       count(*) FILTER (side = 'target' AND score >= p / 100) AS changed_target,
       count(*) FILTER (side = 'source' AND score < p / 100) AS only_in_source,
       count(*) FILTER (side = 'target' AND score < p / 100) AS only_in_target
FROM range(40, 100, 10) r(p) LEFT JOIN classified ON true GROUP BY p
"""


def orphan_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavily edited visits that score just below the threshold and are reported as one missing and one added."""
    return SimilarityGraph.of(*records(spark, data_dir)).near_misses(0.4)


ORPHAN_NEAR_MISSES_SQL = f"""{RECORDS.steps()}
SELECT * FROM scores ANTI JOIN alike a USING (source_identifier) ANTI JOIN alike b USING (target_identifier)
WHERE jaccard >= 0.4
"""


def similarity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster changed lab results into connected components, separating one-to-one matches from ambiguous ones."""
    return SimilarityGraph.of(*labs(spark, data_dir)).clusters()
