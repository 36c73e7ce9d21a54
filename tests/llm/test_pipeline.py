from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    with_clashing_columns,
)
from tests.support import bag, collect_rows

# A synthetic benchmark item.
BENCHMARK_ITEM = f"{generate_text(100, 25)}? {generate_text(101, 6)}."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write the input tables and return their directory.

    Documents 0 to 59 are clean. All others must be dropped by one of the first three stages.
    """
    folder = tmp_path_factory.mktemp("tables")
    clean = [generate_text(seed, 100) for seed in range(60)]
    texts = [
        *clean,
        *EDGE_CASE_TEXTS,
        generate_text(70, 100).upper(),
        clean[0],
        edited(clean[1], 0, 1),
        f"{generate_text(71, 100)} {BENCHMARK_ITEM}",
    ]
    docs = documents(
        spark, texts, source=[("a", "b", None)[n % 3] for n in range(len(texts))]
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_applies_all_stages(spark, tables):
    result = corpus_pipeline.run(spark, tables)
    assert result.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
    ids, sources, shards, slots = zip(
        *collect_rows(result.select("doc_id", "source", "shard", "slot"))
    )
    assert set(range(0, 60, 3)) < set(ids) < set(range(60))
    assert [Counter(sources)[source] for source in ("a", "b", None)] == pytest.approx(
        [37.5, 15, 7.5], abs=0.5
    )
    assert sorted(zip(shards, slots)) == sorted(
        (n % 40, n // 40) for n in range(len(ids))
    )


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_preserves_schema_and_values_on_edge_case_input(
    spark, tables, name, apply
):
    texts = [
        None,
        "",
        generate_text(0, 50),
        generate_text(0, 50),
        generate_text(1, 120_000),
        f"{generate_text(2, 50)} {BENCHMARK_ITEM}",
    ]
    docs = with_clashing_columns(
        documents(spark, texts, [None, 1, 2, 2, None, 3])
    ).withColumn("Shard", lit("own"))
    expected_counts = {
        "quality_rules": [0, 0, 1, 1, 1, 1],
        "near_duplicates": [1, 1, 1, 0, 1, 1],
        "decontamination": [1, 1, 1, 1, 1, 0],
        "source_mixing": [0, 0, 1, 1, 1, 1],
        "sharding": [1, 1, 1, 1, 1, 1],
    }[name]
    result = apply(spark, docs, tables)
    if name == "sharding":
        result, docs = result.drop("shard", "slot"), docs.drop("Shard")
    assert result.dtypes == docs.dtypes
    assert bag(result) == bag(
        row
        for row, count in zip(collect_rows(docs), expected_counts)
        for _ in range(count)
    )
    assert apply(spark, docs.limit(0), tables).count() == 0
