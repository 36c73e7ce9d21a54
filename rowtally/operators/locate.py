"""Locate the differences between two tables by group and by column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit, struct

from rowtally.functions.cells import get_cells, hash_cells
from rowtally.functions.identity import fingerprint
from rowtally.operators.exact import with_digest
from rowtally.operators.schema import align_types
from rowtally.operators.sides import (
    SIDES,
    SOURCE,
    TARGET,
    counts_by_side,
    labelled_union,
    union_source_and_target,
)
from rowtally.sources.frames import positions


def match_rates(source: DataFrame, target: DataFrame, group: Column) -> DataFrame:
    """Return total and unmatched row counts and the source match rate per `group`. Rows can match across groups."""
    counts = (
        with_digest(_union_with_group(source, target, group))
        .groupBy("digest", "group")
        .agg(*counts_by_side("copies"))
    )
    digest_window = Window.partitionBy("digest")
    flagged = counts.withColumns(
        {
            f"in_{side}": F.max(f"{side}_copies").over(digest_window) > 0
            for side in SIDES
        }
    )
    totals = flagged.groupBy("group").agg(
        F.sum("source_copies").alias("source_rows"),
        F.sum("target_copies").alias("target_rows"),
        expr("sum(if(in_target, 0, source_copies)) AS unmatched_source"),
        expr("sum(if(in_source, 0, target_copies)) AS unmatched_target"),
    )
    return totals.withColumn(
        "match_rate", expr("try_divide(source_rows - unmatched_source, source_rows)")
    )


def group_checksums(source: DataFrame, target: DataFrame, group: Column) -> DataFrame:
    """Return each side's row count and checksum per `group`, and whether the checksums match.

    Checksums are built from sums of row fingerprints. Sums are order-independent, sensitive to duplicates and
    partially aggregated map-side, so each task shuffles only one row per group.
    """
    rows = _union_with_group(source, target, group)
    hash_parts = rows.select(
        "side", "group", fingerprint(get_cells(rows, "row")).alias("hex")
    ).selectExpr(
        "side",
        "group",
        "cast(bigint(conv(left(hex, 15), 16, 10)) AS decimal(28, 0)) AS high",
        "cast(bigint(conv(right(hex, 15), 16, 10)) AS decimal(28, 0)) AS low",
    )
    checksum = """md5(concat_ws(':', count_if(side = '{side}'), sum(high) FILTER (WHERE side = '{side}'),
                  sum(low) FILTER (WHERE side = '{side}'))) AS {side}_checksum"""
    sums = hash_parts.groupBy("group").agg(
        *counts_by_side("rows"), *[expr(checksum.format(side=side)) for side in SIDES]
    )
    return sums.withColumn("agrees", expr("source_checksum = target_checksum"))


def attribute_mismatches(source: DataFrame, target: DataFrame) -> DataFrame:
    """For each column, count the unmatched rows on each side that would match if that column were ignored.

    Each cell is hashed separately. A row's leave-one-out key is the XOR of all its hashes with the excluded
    cell's hash, so all columns are evaluated in a single aggregation, without a join.
    """
    rows = union_source_and_target(source, target)
    hashes = {
        f"h{position}": hash_cells([cell], position)
        for position, cell in enumerate(get_cells(rows, "row"))
    }
    hash_columns = list(hashes)
    counts = (
        rows.withColumns(hashes).groupBy(hash_columns).agg(*counts_by_side("copies"))
    )
    exploded_hashes = counts.selectExpr(
        "source_copies",
        "target_copies",
        " ^ ".join(hash_columns) + " AS high",
        " ^ ".join(f"xxhash64({name})" for name in hash_columns) + " AS low",
        f"array({', '.join(hash_columns)}) AS hashes",
    ).selectExpr("*", "posexplode(hashes) AS (position, hash)")
    groups = exploded_hashes.groupBy(
        "position", expr("high ^ hash"), expr("low ^ xxhash64(hash)")
    ).agg(
        expr(
            "if(max(target_copies) > 0, sum(if(target_copies = 0, source_copies, 0)), 0) AS source_rows"
        ),
        expr(
            "if(max(source_copies) > 0, sum(if(source_copies = 0, target_copies, 0)), 0) AS target_rows"
        ),
    )
    zero_counts = positions(rows.sparkSession, len(hash_columns)).selectExpr(
        "position", "0L", "0L"
    )
    return (
        groups.select("position", "source_rows", "target_rows")
        .union(zero_counts)
        .groupBy(get(lit(source.columns), "position").alias("column_name"))
        .agg(*[F.sum(f"{side}_rows").alias(f"{side}_rows") for side in SIDES])
    )


def _union_with_group(source: DataFrame, target: DataFrame, group: Column) -> DataFrame:
    """Union both sides as (`side`, `group`, `row`), evaluating `group` after casting the target to source types."""
    tables = {SOURCE: source, TARGET: align_types(target, source.schema)}
    return labelled_union(
        "side",
        {
            side: df.select(group.alias("group"), struct("*").alias("row"))
            for side, df in tables.items()
        },
    )
