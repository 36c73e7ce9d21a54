"""Approximate queries that are cheaper to run than a full comparison."""

from pyspark.sql import DataFrame, SparkSession

from rowtally.operators import sketches
from rowtally.operators.profile import quantiles_by_group
from rowtally.operators.similar import SimilarityGraph
from rowtally.queries.tables import labs, records


def approx_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct lab result count of each table and their overlap, using one sketch per side."""
    return sketches.approx_overlap(*labs(spark, data_dir))


def approx_unmatched_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source visits that a sketch of the target shows to be definitely missing from it."""
    return sketches.screen_unmatched(*records(spark, data_dir))


def sampled_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lab result match rates on a 10% sample that selects the same rows on both sides."""
    return sketches.sampled_match_rate(*labs(spark, data_dir), one_in=10)


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate reading quantiles per test and side, to detect unit errors without matching rows."""
    quantiles = quantiles_by_group(
        *labs(spark, data_dir), group="test_code", measure="reading"
    )
    return quantiles.withColumnsRenamed(
        {"group": "test_code", "count": "reading_count"}
    )


def approx_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all similar pairs of unmatched lab results. Recall increases with similarity."""
    return SimilarityGraph.of(*labs(spark, data_dir)).approximate_pairs(miss_rate=0.02)
