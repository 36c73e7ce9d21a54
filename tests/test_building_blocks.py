import random
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id
from rowtally.operators.exact import matched_rows
from rowtally.operators.lookup import bloom_prefilter, lookup_join, sparse_lookup_join
from rowtally.operators.ordering import sort_rows
from rowtally.operators.sides import pack
from rowtally.session import map_concurrently
from rowtally.sources.files import Location
from rowtally.sources.scratch import scratch_scope, get_checkpoint_dir, stage
from tests.support import assert_same_rows, physical_plan, collect_rows


def largest_partition_share(df) -> float:
    partition_sizes = Counter(collect_rows(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_lookup_table_is_broadcast_only_within_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "4000")
    df = spark.range(50_000).toDF("k")
    small, large = (stage(spark.range(0, 50_000, step).toDF("k")) for step in (500, 25))
    assert (small.rows, small.bytes, small.fits_broadcast, large.fits_broadcast) == (
        100,
        800,
        True,
        False,
    )
    assert "Broadcast" not in physical_plan(lookup_join(df, large, "k"))

    candidates_df = bloom_prefilter(df, large, "k")
    assert candidates_df.where("k % 25 = 0").count() == 2000
    assert candidates_df.count() < 5000
    plan = physical_plan(sparse_lookup_join(df, large, "k"))
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")


@pytest.mark.parametrize("key", ["k", "word", "hash"])
def test_sparse_lookup_join_avoids_column_name_collisions(spark, configure, key):
    configure("spark.sql.autoBroadcastJoinThreshold", "400")
    df = spark.range(1_000).selectExpr(
        *[f"id AS {name}" for name in "k bits own_bits word hash mixed".split()]
    )
    joined_df = sparse_lookup_join(df, stage(spark.range(0, 1_000, 10).toDF(key)), key)
    assert_same_rows(joined_df, [(n,) * 6 for n in range(0, 1_000, 10)])


def test_stage_writes_to_checkpoint_dir(spark):
    assert (
        get_checkpoint_dir(spark).removeprefix("file:")
        in stage(spark.range(1)).df.inputFiles()[0]
    )


def test_scratch_scope_deletes_only_tables_staged_inside_it(spark):
    outside = stage(spark.range(1))
    with scratch_scope(spark):
        (inside,) = map_concurrently(spark, stage, [spark.range(1)])
    assert [
        Location(spark, table.df.inputFiles()[0]).exists()
        for table in (outside, inside)
    ] == [True, False]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_stage_limits_small_table_file_count_without_aqe_coalescing(spark, configure):
    cores = spark.sparkContext.defaultParallelism
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", str(5 * cores))
    staged = stage(spark.range(3_000).selectExpr("id % 1000 AS k").distinct())
    assert staged.rows == 1_000 and len(staged.df.inputFiles()) <= cores
