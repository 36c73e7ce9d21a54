import zlib
from collections import Counter
from math import comb

import numpy as np
import pytest

from rowtally.llm import queries
from rowtally.llm.sharding import (
    CommunicationMatrix,
    draw_without_replacement,
    shuffle_into_shards,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, physical_plan, collect_rows


def assert_shard_positions(positions, num_rows, num_shards):
    assert sorted(positions) == sorted(
        (row % num_shards, row // num_shards) for row in range(num_rows)
    )


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([3, 0, 5, 2])
    trials = 6_000
    observed = Counter(
        tuple(draw_without_replacement(rng, population, 4)) for _ in range(trials)
    )
    for sample, count in observed.items():
        expected = (
            trials
            * np.prod([comb(n, k) for n, k in zip(population, sample)])
            / comb(10, 4)
        )
        assert sum(sample) == 4 and abs(count - expected) < 4 * expected**0.5


def test_matrix_marginals_match_block_and_segment_sizes():
    matrix = CommunicationMatrix(
        rows=10**11 + 7, block_rows=3 * 10**9, shards=5, segments_per_shard=3, seed=1
    )
    rows = np.array([matrix.row(block) for block in range(34)])
    assert rows.sum(axis=1).tolist() == [3 * 10**9] * 33 + [10**9 + 7]
    assert rows.sum(axis=0).reshape(5, 3).sum(axis=1).tolist() == [
        2 * 10**10 + n for n in (2, 2, 1, 1, 1)
    ]


def test_shard_assignments_are_uniformly_distributed():
    matrices = [CommunicationMatrix(5, 2, 2, 1, seed) for seed in range(1_500)]
    assignments = Counter(
        tuple(np.concatenate([matrix.deal(block) for block in range(3)]))
        for matrix in matrices
    )
    assert len(assignments) == comb(5, 2) and all(
        110 < count < 190 for count in assignments.values()
    )


def test_edge_case_and_duplicate_rows_get_unique_positions(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000), *["copy"] * 88]
    docs = with_clashing_columns(documents(spark, texts, ids=[None, 1] * 50))
    sharded = shuffle_into_shards(docs, 7, block_rows=9, segment_rows=4)
    assert_same_rows(sharded.select("row.*"), docs)
    assert_shard_positions(collect_rows(sharded.select("shard", "slot")), 100, 7)


@pytest.mark.parametrize("rows", [0, 2])
def test_fewer_rows_than_shards(spark, rows):
    sharded = shuffle_into_shards(documents(spark, ["text"] * rows), 5)
    assert_shard_positions(collect_rows(sharded.select("shard", "slot")), rows, 5)


def test_shuffle_is_deterministic_per_seed_and_uncorrelated_with_input_order(spark):
    docs = documents(spark, [""] * 2_000)

    def get_positions(df, seed):
        sharded = shuffle_into_shards(df, 2, seed, block_rows=100, segment_rows=500)
        return np.array(
            sorted(collect_rows(sharded.select("row.doc_id", "shard", "slot")))
        )

    baseline = get_positions(docs, 0)
    assert (baseline == get_positions(docs.coalesce(1), 0)).all() and (
        baseline != get_positions(docs, 1)
    ).any()
    assert np.abs(np.corrcoef(baseline.T)[0, 1:]).max() < 0.1


def test_query_shuffles_documents_once(spark, folder):
    result = queries.shuffled_shards(spark, folder)
    assert physical_plan(result).count(" Exchange ") == 1
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_parquet_rows(folder, "documents")
    }
    rows = collect_rows(result)
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_shard_positions([row[4:6] for row in rows], len(texts), 40)
