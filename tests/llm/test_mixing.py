from collections import defaultdict
from itertools import cycle

import numpy as np
import pytest

from rowtally.llm import queries
from rowtally.llm.mixing import assign_cyclic_weights, mix_sources, pivotal_round
from tests.llm.samples import (
    documents,
    generate_text,
    read_parquet_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_rows


def expected_targets(sizes, weights, max_epochs=3):
    targets, budget = {}, sum(sizes.values())
    while pending := {
        source: weight for source, weight in weights.items() if source not in targets
    }:
        quotas = {
            source: (budget - sum(targets.values())) * w / sum(pending.values())
            for source, w in pending.items()
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in pending
            if quotas[source] > max_epochs * sizes[source]
        }
        targets |= capped or quotas
    return targets


def assert_meets_targets(rows):
    """Assert that each source is sampled to its target size, given (source, size, source_size, target, copies) rows."""
    by_source = defaultdict(list)
    for source, *rest in rows:
        by_source[source].append(rest)
    sizes = {
        source: sum(row[0] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_targets(sizes, dict(zip(sorted_sources, cycle((5, 2, 1)))))
    for source, source_rows in by_source.items():
        size, source_size, target, copies = np.array(source_rows).T
        assert (source_size == sizes[source]).all() and target == pytest.approx(
            targets[source]
        )
        assert abs(size @ copies - targets[source]) <= size.max()
        assert (
            np.abs(copies - targets[source] / max(sizes[source], 1))[size > 0] < 1
        ).all()


def test_pivotal_round_preserves_sum_and_expected_values():
    rng = np.random.default_rng(0)
    capacity = np.array([10, 1000, 70, 70, 0, 300, 5])
    mass = np.array([3, 100, 69, 0, 0, 300, 2])
    outcomes = np.array([pivotal_round(mass, capacity, rng) for _ in range(4_000)])
    assert (outcomes.sum(axis=1) == mass.sum()).all()
    assert (((outcomes > 0) & (outcomes < capacity)).sum(axis=1) <= 1).all()
    assert (np.abs(outcomes.mean(axis=0) - mass) <= 0.03 * capacity).all()


def test_mix_upsamples_full_rows_and_drops_unweighted_sources(spark):
    texts = [
        generate_text(0, 100_000),
        "twice over",
        "twice over",
        "no id",
        "",
        "unweighted",
        "weight null",
    ]
    sources = ["long", None, None, None, None, "other", "void"]
    docs = with_clashing_columns(
        documents(spark, texts, [0, 1, 1, None, 4, 5, 6], source=sources)
    )
    weights = [("long", 1.0), (None, 0.5), (None, 0.5), ("void", None), ("absent", 9.0)]
    mixed = mix_sources(
        docs,
        spark.createDataFrame(weights, "source string, weight double"),
        share=10,
        max_epochs=2,
    )
    assert mixed.columns == docs.columns
    assert_same_rows(mixed, collect_rows(docs)[:4] * 2)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).isEmpty()


def test_query_meets_source_targets(spark, folder):
    docs = {doc["doc_id"]: doc for doc in read_parquet_rows(folder, "documents")}
    rows = collect_rows(queries.source_mix(spark, folder))
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, len(words_of(doc["text"]))) for doc_id, doc in docs.items()],
    )
    assert_meets_targets(
        (docs[row[0]]["source"], *row[1:4], row[4] / row[1]) for row in rows
    )
