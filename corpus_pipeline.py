"""Pipeline from raw documents to shuffled training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents` and `benchmark`
tables. Stages return whole rows and preserve the input columns, regardless of their names. Handling of nulls, empty or
very long texts and duplicate rows is documented per stage. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from rowtally.functions.cells import get_cells
from rowtally.llm.decontamination import BenchmarkIndex, split_at_last_sentence
from rowtally.llm.jaccard_join import JaccardJoin
from rowtally.llm.mixing import assign_cyclic_weights, mix_sources
from rowtally.llm.quality import filter_by_policy
from rowtally.llm.queries import SHARDS, SOURCE_WEIGHTS
from rowtally.llm.sharding import shuffle_into_shards
from rowtally.queries.tables import load
from rowtally.sources.scratch import new_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the default quality policy, including null and empty texts. Duplicates get the same result."""
    return filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) per near-duplicate cluster. Rows with no words are all kept."""
    return JaccardJoin(docs, width=5, threshold=0.8).representatives()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return BenchmarkIndex(
        split_at_last_sentence(load(spark, sf_dir, "benchmark"))
    ).keep_clean(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each row at most three times.

    Null is treated as its own source. Rows with no words are dropped.
    """
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (`shard`, `slot`) to every row, including duplicates, replacing any columns with those names."""
    sharded_df = shuffle_into_shards(docs, SHARDS)
    data_cells = [
        cell
        for cell in get_cells(sharded_df, "row")
        if cell.name.lower() not in ("shard", "slot")
    ]
    return sharded_df.select(
        *[cell.value.alias(cell.name) for cell in data_cells], "shard", "slot"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next to read."""
    docs = load(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        path = new_scratch_path(spark)
        with scratch_scope(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
