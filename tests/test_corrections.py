"""Tests for repairs, fix logs, and the streaming jobs that process fixes or loads in micro-batches."""

import hashlib
import random
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.dataset
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import upper
from rowtally.plans.incremental import IncrementalComparison
from rowtally.plans.repair import repair_target
from rowtally.sources.replay import replay_as_stream
from rowtally.streaming import corrections, loads
from tests import model
from tests.support import assert_same_rows

FIX_SCHEMA = f"fix_id long, issued_at timestamp_ntz, logged_at timestamp_ntz, fix_kind string, {model.EDGE_CASE_SCHEMA}"
SOURCE, TARGET = model.make_edge_case_tables(seed=10, size=40)


def make_fixes() -> list[tuple]:
    """Generate fixes with tied issue times, late and duplicate deliveries, unknown kinds, and skew to a few rows."""
    rng = random.Random(11)
    rows = model.distinct(
        SOURCE + TARGET + model.make_edge_case_tables(seed=12, size=10)[0]
    )
    fixes = []
    for fix_id, row in enumerate(
        rng.choices(rows, k=70)
        + rng.choices([SOURCE[0], TARGET[-1], (None,) * 7], k=30)
    ):
        issued_at = datetime(2025, 1, 1) + timedelta(hours=12 * rng.randrange(6))
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=1),
                timedelta(hours=1, microseconds=1),
                timedelta(days=3),
            ]
        )
        fixes.append(
            (
                fix_id,
                issued_at,
                issued_at + delay,
                rng.choice(["insert", "delete"] * 5 + ["INSERT"]),
                *row,
            )
        )
    fixes += rng.choices(fixes, k=25)
    rng.shuffle(fixes)
    return fixes


FIXES = make_fixes()
DISTINCT_FIXES = model.distinct(FIXES)


@pytest.fixture(scope="module")
def frames(spark):
    return [
        spark.createDataFrame(rows, model.EDGE_CASE_SCHEMA).coalesce(2)
        for rows in (SOURCE, TARGET)
    ]


@pytest.fixture
def arrivals(spark, tmp_path):
    """Return a factory that replays rows as a stream of three micro-batches."""

    def make_stream(rows, schema=model.EDGE_CASE_SCHEMA, name="arrivals"):
        return replay_as_stream(
            spark.createDataFrame(rows, schema).coalesce(1), str(tmp_path / name)
        )

    return make_stream


def fingerprint(row) -> str:
    return hashlib.md5(model.text(row).encode()).hexdigest()


def run_with_restarts(build_job):
    """Interrupt a job just after it saves batch 1 and just before it saves batch 2, then run it to completion."""
    for fail_at, fail_after_save in ((1, True), (2, False)):
        job = build_job()

        def merge_with_failure(
            batch_id,
            batch_df,
            job=job,
            fail_at=fail_at,
            fail_after_save=fail_after_save,
        ):
            if batch_id < fail_at or fail_after_save:
                job.merge(batch_id, batch_df)
            if batch_id == fail_at:
                raise InterruptedError("stopped by the test")

        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            replace(job, merge=merge_with_failure).catch_up(state_partitions=2)
    job = build_job()
    result_df = job.catch_up()
    assert job.table.has(3)
    return result_df


def test_rows_written_scale_with_batch_size_not_unmatched_rows(
    spark, tmp_path, monkeypatch
):
    source_df = spark.range(0, 3_000, 1, 2).selectExpr(
        *[f"concat('{name}', id) AS {name}" for name in "abcd"]
    )
    target_df = source_df.withColumn("d", upper("d"))
    comparison = IncrementalComparison(source_df, target_df, str(tmp_path))
    fix_df = target_df.where("a = 'a5'").selectExpr(
        "1 AS fix_id", "1 AS issued_at", "'delete' AS fix_kind", "*"
    )

    written_row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        written_row_counts.append(
            pyarrow.dataset.dataset(path.removeprefix("file:")).count_rows()
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    comparison.merge(1, fix_df)
    assert 0 < max(written_row_counts) < 10
    counts_df = comparison.verdicts().groupBy("side", "verdict").count()
    assert_same_rows(
        counts_df,
        [
            ("source", "changed", 2_999),
            ("source", "orphan", 1),
            ("target", "changed", 2_999),
        ],
    )


def make_edited_tables(spark):
    """Build a 60-row source, a target with column d uppercased, and insert fixes with column c uppercased."""
    source_df = spark.range(0, 60, 1, 1).selectExpr(
        *[f"concat('{name}', id) AS {name}" for name in "abcd"]
    )
    metadata_exprs = [
        "bigint(substr(a, 2)) AS fix_id",
        "1 AS issued_at",
        "'insert' AS fix_kind",
    ]
    return (
        source_df,
        source_df.withColumn("d", upper("d")),
        source_df.withColumn("c", upper("c")).selectExpr(*metadata_exprs, "*"),
    )


def test_classifies_arrivals_above_broadcast_threshold(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", "2000")
    source_df, target_df, fixes_df = make_edited_tables(spark)
    job = corrections.classify_arrivals(
        source_df,
        target_df,
        replay_as_stream(fixes_df, str(tmp_path / "arrivals"), 1),
        str(tmp_path),
    )
    assert_same_rows(
        job.catch_up(1), [(fix_id, "changed", 0.6) for fix_id in range(60)]
    )


def test_merges_batch_above_broadcast_threshold(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", "2000")
    source_df, target_df, fixes_df = make_edited_tables(spark)
    comparison = IncrementalComparison(source_df, target_df, str(tmp_path))
    comparison.merge(1, fixes_df)
    variants = [("source", "abcd"), ("target", "abcD"), ("target", "abCd")]
    expected = [
        (side, "_".join(f"{prefix}{n}" for prefix in prefixes))
        for side, prefixes in variants
        for n in range(60)
    ]
    assert_same_rows(comparison.verdicts(), [(*row, "changed", 1) for row in expected])


def test_merge_scans_saved_source_and_target_once(
    spark, configure, tmp_path, written_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", "500")
    configure("spark.sql.maxMetadataStringLength", "2000")
    source_df, target_df, fixes_df = make_edited_tables(spark)
    comparison = IncrementalComparison(source_df, target_df, str(tmp_path))
    written_plans.clear()
    comparison.merge(1, fixes_df)
    scans = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if "FileScan" in line
    ]
    table_paths = ["source/00000000", "target/rows/00000000", "target/fixes/00000001"]
    assert [
        sum(f"{tmp_path}/{path}" in scan for scan in scans) for path in table_paths
    ] == [1, 1, 1]


def test_duplicate_groups_recovers_from_restarts_and_preserves_config(
    spark, arrivals, tmp_path
):
    original_conf = dict(spark.conf.getAll)
    rows = random.Random(13).sample(SOURCE, len(SOURCE))
    result_df = run_with_restarts(
        lambda: loads.duplicate_groups(arrivals(rows), str(tmp_path))
    )
    assert_same_rows(
        result_df, Counter(map(fingerprint, model.duplicates(SOURCE))).items()
    )
    assert dict(spark.conf.getAll) == original_conf


def test_empty_stream_returns_empty_result(arrivals, tmp_path):
    result_df = loads.duplicate_groups(arrivals([]), str(tmp_path)).catch_up(
        state_partitions=1
    )
    assert result_df.isEmpty() and result_df.columns == ["fingerprint", "copies"]


def test_corrected_target_matches_reference_after_restarts(frames, arrivals, tmp_path):
    result_df = run_with_restarts(
        lambda: corrections.corrected_target(
            frames[1], arrivals(FIXES, FIX_SCHEMA), str(tmp_path)
        )
    )
    assert_same_rows(result_df, model.apply_fixes(TARGET, FIXES))
