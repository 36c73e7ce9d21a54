"""Low-cost approximate comparisons of two tables, using sketches and samples."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from rowtally.functions.cells import get_cells
from rowtally.functions.identity import row_text
from rowtally.operators.bloom import BloomLayout, might_contain
from rowtally.operators.exact import count_by_digest, with_digest
from rowtally.operators.lookup import lookup_join
from rowtally.operators.schema import align_types
from rowtally.operators.sides import (
    SOURCE,
    TARGET,
    labelled_union,
    pack,
    union_source_and_target,
)
from rowtally.sources.scratch import Staged, stage

# A sketch has 2**16 registers: at most 64 KB, with a standard error of 0.4%.
_SKETCH_BITS = 16
# Per-task sketches are first merged into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256
# Three texts per 64-bit word and eight bits per text give a false positive rate of about 0.1%.
_TEXTS_PER_WORD = 3
_BITS_PER_TEXT = 8


def build_text_sketch(df: DataFrame) -> DataFrame:
    """Return one row with a HyperLogLog `sketch` of the row texts, which can be saved or transferred."""
    merge_group = spark_partition_id() % _MERGE_GROUPS
    hashes = df.select(
        merge_group.alias("group"), xxhash64(row_text(get_cells(df))).alias("hash")
    )
    partial_sketches = hashes.groupBy("group").agg(
        hll_sketch_agg("hash", _SKETCH_BITS).alias("sketch")
    )
    return partial_sketches.agg(hll_union_agg("sketch").alias("sketch"))


def estimate_sketch_overlap(
    source_sketch: DataFrame, target_sketch: DataFrame
) -> DataFrame:
    """Estimate the number of distinct row texts in each table, their union and their intersection."""
    estimates = labelled_union(
        "side", {SOURCE: source_sketch, TARGET: target_sketch}
    ).selectExpr(
        "sum(if(side = 'source', hll_sketch_estimate(sketch), 0)) AS source_texts",
        "sum(if(side = 'target', hll_sketch_estimate(sketch), 0)) AS target_texts",
        "hll_sketch_estimate(hll_union_agg(sketch, true) FILTER (WHERE hll_sketch_estimate(sketch) > 0)) AS all_texts",
    )
    intersection = "greatest(0, least(source_texts, target_texts, source_texts + target_texts - all_texts))"
    return estimates.withColumn("shared_texts", expr(intersection))


def approx_overlap(source: DataFrame, target: DataFrame) -> DataFrame:
    """Build a sketch of each table independently and estimate their overlap."""
    return estimate_sketch_overlap(
        build_text_sketch(source), build_text_sketch(align_types(target, source.schema))
    )


@dataclass(frozen=True)
class TextFilter:
    """A Bloom filter of a table's row texts, a third the size of its digests. It need not fit on one machine."""

    layout: BloomLayout
    words: Staged

    @classmethod
    def of(cls, df: DataFrame) -> "TextFilter":
        rows = pack(df)
        distinct_count = rows.agg(approx_count_distinct("row")).first()[0]
        layout = BloomLayout(distinct_count // _TEXTS_PER_WORD + 1, _BITS_PER_TEXT)
        return cls(layout, stage(layout.build(rows, row_text(get_cells(rows, "row")))))

    def certainly_absent(self, df: DataFrame) -> DataFrame:
        """Return the rows whose text is definitely not in the filter. False positives hide a few absent rows."""
        rows = pack(df)
        probed = lookup_join(
            self.layout.locate(rows, row_text(get_cells(rows, "row"))),
            self.words,
            "word",
            "left",
        )
        return probed.where(~might_contain()).select("row.*")


def screen_unmatched(source: DataFrame, target: DataFrame) -> DataFrame:
    """Find source rows missing from the target using a Bloom filter. May miss a few; never returns matched rows."""
    return TextFilter.of(align_types(target, source.schema)).certainly_absent(source)


def sampled_match_rate(
    source: DataFrame, target: DataFrame, one_in: int = 10
) -> DataFrame:
    """Estimate each side's match rate from 1/`one_in` of the distinct texts, hash-sampled so both sides agree."""
    rows = with_digest(union_source_and_target(source, target))
    counts = count_by_digest(rows.where(xxhash64("digest") % one_in == 0)).selectExpr(
        "count_if(source_copies > 0) AS source_texts",
        "count_if(target_copies > 0) AS target_texts",
        "count_if(source_copies > 0 AND target_copies > 0) AS matched_texts",
    )
    unpivot_expr = "stack(2, 'source', source_texts, 'target', target_texts) AS (side, sampled_texts)"
    side_counts = counts.selectExpr(unpivot_expr, "matched_texts")
    return side_counts.withColumn(
        "match_rate", try_divide("matched_texts", "sampled_texts")
    )
