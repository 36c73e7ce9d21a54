"""Tests for column profiling, checksums and sketch-based estimates."""

import bisect
import math
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, length

from rowtally.operators import locate, profile, sketches
from tests import model
from tests.support import assert_same_rows, bag, comparable, physical_plan, collect_rows

TABLES = model.make_edge_case_tables(seed=14)


@pytest.fixture(scope="module")
def frames(spark):
    return [spark.createDataFrame(rows, model.EDGE_CASE_SCHEMA) for rows in TABLES]


@pytest.fixture(scope="module")
def overlapping(spark):
    """Return a source and target with 300,000 and 250,000 distinct rows, 200,000 of them in common.

    Half of the source rows are duplicates of a single row.
    """
    source = spark.range(-300_000, 300_000).selectExpr("greatest(id, 0) AS id")
    return source, spark.range(100_000, 350_000).selectExpr("string(id) AS id")


def test_column_profiles(frames):
    expected = []
    for col_idx, name in enumerate(frames[0].columns):
        cells = [[row[col_idx] for row in rows] for rows in TABLES]
        values = [[cell for cell in side if cell is not None] for side in cells]
        max_lens = [
            max(len(model.value_text(value)) for value in side) for side in values
        ]
        expected.append(
            (
                name,
                *[side.count(None) for side in cells],
                *[len(bag(side)) for side in values],
                *max_lens,
            )
        )
    assert_same_rows(profile.profile_columns(*frames), expected)


def test_candidate_keys(frames):
    columns, expected = frames[0].columns, []
    for key in [
        *combinations(range(len(columns)), 1),
        *combinations(range(len(columns)), 2),
    ]:
        counts = list(
            bag(
                [row[col_idx] for col_idx in key] for row in model.distinct(TABLES[0])
            ).values()
        )
        expected.append(
            (
                ",".join(columns[col_idx] for col_idx in key),
                len(counts),
                counts.count(1),
                max(counts) == 1,
            )
        )
    assert_same_rows(profile.score_candidate_keys(frames[0]), expected)


@pytest.mark.parametrize("rows", [1_000, 2_000])
def test_key_search_scales_partitions_with_row_count(spark, monkeypatch, rows):
    monkeypatch.setattr(profile, "TASK_VALUES", 200, raising=False)
    keys_df = profile.score_candidate_keys(
        spark.range(-50, rows).selectExpr("greatest(id, 0) AS n", "n % 7 AS code")
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, 3 * rows // 200)
    assert (
        len(
            re.findall(
                rf"Exchange \w+\(.*, {num_partitions}\), REPARTITION_BY_NUM",
                physical_plan(keys_df),
            )
        )
        == 2
    )
    assert_same_rows(
        keys_df,
        [("n", rows, rows, True), ("code", 7, 0, False), ("n,code", rows, rows, True)],
    )


def keys_by_brute_force(columns, rows, max_columns):
    rows = model.distinct(rows)
    for key in (
        key
        for size in range(1, max_columns + 1)
        for key in combinations(range(len(columns)), size)
    ):
        counts = list(bag([row[col_idx] for col_idx in key] for row in rows).values())
        yield ",".join(columns[col_idx] for col_idx in key), len(counts), counts.count(
            1
        ), max(counts) == 1


@pytest.mark.parametrize("max_columns", [1, 2, 3])
def test_key_search_handles_skew_nulls_and_duplicates(spark, monkeypatch, max_columns):
    monkeypatch.setattr(profile, "TASK_VALUES", 10_000)
    df = spark.range(0, 6_000, 1, 3).selectExpr(
        "if(id % 5 = 0, NULL, id DIV 3) AS n",
        "if(id % 4 = 0, 'common', if(id % 101 = 0, NULL, string(id DIV 7))) AS name",
        "if(id % 3 = 0, array(0D, -0D, double('NaN'), NULL)[int(id % 4)], double(id % 900)) AS reading",
        "array(array(), NULL, array(NULL), array('a', NULL), array(NULL, 'a'))[int(id % 5)] AS flags",
        "id % 7 = 0 AS done",
    )
    df = df.union(df.where("done"))
    expected = list(keys_by_brute_force(df.columns, collect_rows(df), max_columns))
    assert_same_rows(profile.score_candidate_keys(df, max_columns), expected)


def collect_shuffle_metrics(df):
    """Execute the query and return (records written, partition sizes in bytes) for each shuffle."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    shuffles = []
    for node in nodes:
        if node.nodeName() == "ShuffleQueryStage":
            partition_sizes = list(node.mapStats().get().bytesByPartitionId())
            shuffles.append(
                (
                    node.plan().metrics().apply("shuffleRecordsWritten").value(),
                    partition_sizes,
                )
            )
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return shuffles


def test_key_search_avoids_shuffling_every_column_combination(spark):
    columns = [
        "id",
        "id DIV 2 AS half",
        *[f"pmod(xxhash64(id, {n}), 3) AS code{n}" for n in range(6)],
    ]
    shuffles = collect_shuffle_metrics(
        profile.score_candidate_keys(spark.range(20_000).selectExpr(*columns))
    )
    assert sum(records_written for records_written, _ in shuffles) < 4 * 20_000


def test_key_search_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(profile, "TASK_VALUES", 2_000)
    df = spark.range(20_000).selectExpr(
        "if(id % 5 = 0, NULL, id) AS n", "xxhash64(id DIV 2) AS other"
    )
    _, partition_sizes = max(collect_shuffle_metrics(profile.score_candidate_keys(df)))
    assert max(partition_sizes) < 2 * sum(partition_sizes) / len(partition_sizes)


def test_key_search_sizes_partitions_to_fit_task_buffer(spark, monkeypatch):
    monkeypatch.setattr(profile, "DEALT_BYTES", 1_000)
    keys_df = profile.score_candidate_keys(
        spark.range(1_000).selectExpr("id", "id DIV 2 AS half")
    )
    assert re.search(
        r"Exchange hashpartitioning\(value0\S*, value1\S*, \d\d\)",
        physical_plan(keys_df),
    )
    assert_same_rows(
        keys_df,
        [
            ("id", 1_000, 1_000, True),
            ("half", 500, 0, False),
            ("id,half", 1_000, 1_000, True),
        ],
    )


def test_attributes_mismatches_to_columns(frames):
    def count_attributed(rows, other_rows, col_idx):
        unmatched = model.unmatched(rows, other_rows, comparable)
        remaining = model.unmatched(
            unmatched,
            other_rows,
            lambda row: comparable(row[:col_idx] + row[col_idx + 1 :]),
        )
        return len(unmatched) - len(remaining)

    expected = [
        (name, count_attributed(*TABLES, i), count_attributed(*TABLES[::-1], i))
        for i, name in enumerate(frames[0].columns)
    ]
    assert_same_rows(locate.attribute_mismatches(*frames), expected)


def test_maps_columns_by_values_in_wide_tables(spark):
    source = spark.range(10).selectExpr(
        "id AS n", "id + 700 AS far", "'only here' AS own", "string(NULL) AS empty"
    )
    target = spark.range(5).selectExpr(
        "string(id) AS z", "id AS y", *[f"id + {10 * k} AS c{k}" for k in range(1, 71)]
    )
    expected = [
        ("n", "y", 0.5),
        ("far", "c70", 0.5),
        ("own", None, 0.0),
        ("empty", None, 0.0),
    ]
    assert_same_rows(profile.map_columns_by_values(source, target), expected)


def test_profiles_and_sketches_handle_empty_tables(spark):
    empty = spark.range(0)
    assert collect_rows(profile.profile_columns(empty, empty)) == [
        ("id", 0, 0, 0, 0, None, None)
    ]
    assert collect_rows(profile.score_candidate_keys(empty)) == [("id", 0, 0, True)]
    assert collect_rows(locate.attribute_mismatches(empty, empty)) == [("id", 0, 0)]
    assert collect_rows(sketches.approx_overlap(empty, empty)) == [(0, 0, 0, 0)]
    assert collect_rows(sketches.approx_overlap(spark.range(7), empty)) == [
        (7, 0, 7, 0)
    ]
    assert_same_rows(
        sketches.sampled_match_rate(empty, empty),
        [("source", 0, 0, None), ("target", 0, 0, None)],
    )
    assert sketches.screen_unmatched(spark.range(7), empty).count() == 7


def test_group_checksums_match_iff_serialized_rows_match(frames):
    def count_serialized_rows(rows, group):
        return Counter(model.text(row) for row in rows if row[0] == group)

    checksums = collect_rows(locate.group_checksums(*frames, col("id")))
    assert {row[0] for row in checksums} == {row[0] for rows in TABLES for row in rows}
    for (
        group,
        source_count,
        target_count,
        source_checksum,
        target_checksum,
        is_match,
    ) in checksums:
        source, target = (count_serialized_rows(rows, group) for rows in TABLES)
        assert (source_count, target_count) == (source.total(), target.total())
        assert is_match == (source == target) == (source_checksum == target_checksum)
    assert_same_rows(
        locate.group_checksums(*(df.repartition(3) for df in frames), col("id")),
        checksums,
    )


def test_duplicate_rows_do_not_cancel_out_in_checksums(spark):
    source, target = (
        spark.createDataFrame([(text,) for text in texts], "text string")
        for texts in ("aabb", "ccdd")
    )
    assert not locate.group_checksums(source, target, length("text")).first().agrees


def test_approx_overlap_is_within_tolerance(overlapping):
    (estimates,) = collect_rows(sketches.approx_overlap(*overlapping))
    assert estimates == pytest.approx((300_000, 250_000, 350_000, 200_000), rel=0.03)


def test_screen_unmatched_has_high_recall_and_no_false_positives(overlapping):
    counts = dict(
        collect_rows(sketches.screen_unmatched(*overlapping).groupBy("id").count())
    )
    assert max(counts) < 100_000 and len(counts) > 99_500
    assert counts[0] == 300_001
    assert sketches.TextFilter.of(overlapping[0]).words.bytes < 300_000 * 16 / 2


def test_match_rate_samples_ten_percent_consistently_across_sides(overlapping):
    stats_by_side = {
        side: stats
        for side, *stats in collect_rows(sketches.sampled_match_rate(*overlapping))
    }
    assert stats_by_side["source"][1] == stats_by_side["target"][1]
    for side, distinct_count in (("source", 300_000), ("target", 250_000)):
        sample_size, _, match_rate = stats_by_side[side]
        assert abs(sample_size - distinct_count / 10) < 1.5 * math.sqrt(distinct_count)
        assert abs(match_rate - 200_000 / distinct_count) < 2 / math.sqrt(sample_size)


def test_quantile_rank_error_is_within_tolerance(spark):
    df = spark.range(90_000).selectExpr(
        "nullif(id % 2, 0) AS code",
        "CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE exp(sin(id) * 5) END AS x",
    )
    rows = collect_rows(df)
    summaries = collect_rows(
        profile.quantiles_by_group(df, df.where("x IS NULL"), "code", "x")
    )
    assert {row[:2] for row in summaries} == {("source", None), ("source", 1)}
    for _, group, count, *quantiles in summaries:
        sorted_values = sorted(
            x
            for code, x in rows
            if code == group and x is not None and not math.isnan(x)
        )
        assert count == len(sorted_values)
        ranks = [bisect.bisect(sorted_values, value) / count for value in quantiles]
        assert ranks == pytest.approx([0.05, 0.5, 0.95], abs=0.002)
