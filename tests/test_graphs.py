import functools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtally.operators import assignment, graph_kernels
from rowtally.operators.similar import SimilarityGraph
from rowtally.sources.scratch import stage
from tests.support import assert_same_rows, collect_rows

EDGE_SCHEMA = "source_id long, target_id long, jaccard double"
SCORES = [1 / 2, 6 / 11, 3 / 5, 2 / 3, 3 / 4, 9 / 11, 1.0]


def reference_components(edges) -> set[frozenset]:
    components = {}
    for left, right in edges:
        merged = components.get(left, frozenset([left])) | components.get(
            right, frozenset([right])
        )
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def reference_greedy_matching(edges) -> list[tuple]:
    matching = []
    for edge in sorted(edges, key=lambda edge: (-edge[2], edge[0], edge[1])):
        if all(edge[0] != other[0] and edge[1] != other[1] for other in matching):
            matching.append(edge)
    return matching


def max_matching_weight(edges) -> float:
    """Compute the maximum matching weight by exhaustive search within each connected component."""

    @functools.cache
    def search(remaining: tuple) -> float:
        if not remaining:
            return 0.0
        (source, target, score), *others = remaining
        return max(
            search(tuple(others)),
            score
            + search(tuple(e for e in others if e[0] != source and e[1] != target)),
        )

    components = reference_components(
        (("s", source), ("t", target)) for source, target, _ in edges
    )
    return sum(
        search(tuple(sorted(edge for edge in edges if ("s", edge[0]) in component)))
        for component in components
    )


def assert_max_weight_matching(matching, edges):
    assert set(matching) <= set(edges)
    assert (
        len({edge[0] for edge in matching})
        == len({edge[1] for edge in matching})
        == len(matching)
    )
    assert sum(edge[2] for edge in matching) == pytest.approx(
        max_matching_weight(edges), rel=1e-10
    )


def make_random_edges(seed: int) -> list[tuple]:
    """Generate dense components, isolated edges, and a path with strictly decreasing weights."""
    rng = random.Random(seed)
    endpoints = {
        (100 * g + rng.randrange(5), 100 * g + 50 + rng.randrange(5))
        for g in range(4)
        for _ in range(13)
    }
    chain = [(1000 + (n + 1) // 2, 1050 + n // 2, 0.9 - n / 100) for n in range(12)]
    return (
        [(*pair, rng.choice(SCORES)) for pair in sorted(endpoints)]
        + chain
        + [(2000, 2001, 0.5), (2002, 2003, 1.0)]
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 6), st.integers(10, 16)),
        st.sampled_from([0.1, *SCORES]),
        min_size=1,
    )
)
def test_kernels_match_brute_force(scores):
    edges = [(*endpoints, score) for endpoints, score in scores.items()]
    table = pa.table(
        list(map(list, zip(*edges, strict=True))),
        names=["source_id", "target_id", "jaccard"],
    )
    assert_same_rows(graph_kernels.greedy(table), reference_greedy_matching(edges))

    weights = [round(score / assignment.WEIGHT_UNIT) for score in scores.values()]
    matching = collect_rows(
        graph_kernels.best_total(table.append_column("weight", [weights]))
    )
    assert_max_weight_matching([edge[:3] for edge in matching], edges)
    duals = {
        node: dual
        for s, t, _, weight, price in matching
        for node, dual in ((s, weight - price), (t, price))
    }
    assert min(duals.values()) >= 0
    assert all(
        duals.get(s, 0) + duals.get(t, 0) >= weight
        for (s, t), weight in zip(scores, weights, strict=True)
    )


@pytest.mark.parametrize(
    "weigh", [lambda s, t: 1000 + t, lambda s, t: s * t, lambda s, t: hash((s, t)) % 99]
)
def test_dual_prices_certify_optimal_matching_on_dense_graph(weigh):
    edges = [(s, t, weigh(s, t)) for s in range(70) for t in range(100, 160)]
    table = pa.table(
        list(map(list, zip(*edges, strict=True))),
        names=["source_id", "target_id", "weight"],
    )
    matching = collect_rows(graph_kernels.best_total(table))
    duals = {
        node: dual
        for s, t, weight, price in matching
        for node, dual in ((s, weight - price), (t, price))
    }
    assert len(duals) == 2 * len(matching) and min(duals.values()) >= 0
    assert all(duals.get(s, 0) + duals.get(t, 0) >= weight for s, t, weight in edges)


def test_dominant_edges_are_selected_per_large_component(spark, monkeypatch):
    monkeypatch.setattr(assignment, "TASK_EDGES", 3)
    chains = [
        (g + (n + 1) // 2, g + 50 + n // 2, 0.9 - g / 1000 - n / 100, g)
        for g in (0, 100)
        for n in range(8)
    ]
    dominant_df = assignment._dominant_edges(
        spark.createDataFrame(chains, f"{EDGE_SCHEMA}, component long")
    )
    assert_same_rows(dominant_df, [chains[n][:3] for n in (0, 2, 8, 10)])


@pytest.mark.parametrize(("task_edges", "core_edges"), [(1000, 3), (9, 1), (4, 5)])
def test_matchings_are_exact_within_and_across_tasks(
    spark, monkeypatch, task_edges, core_edges
):
    monkeypatch.setattr(assignment, "CORE_EDGES_PER_NODE", core_edges)
    monkeypatch.setattr(assignment, "TASK_EDGES", task_edges)
    monkeypatch.setattr(assignment, "PACK_EDGES", 20)
    edges = make_random_edges(seed=5)
    staged = stage(spark.createDataFrame(edges, EDGE_SCHEMA).coalesce(1))
    assert_same_rows(
        assignment.greedy_matching(staged), reference_greedy_matching(edges)
    )
    assert_max_weight_matching(
        collect_rows(assignment.max_weight_matching(staged)), edges
    )


def test_similarity_graph_is_empty_for_identical_tables(spark):
    graph = SimilarityGraph.of(spark.range(3), spark.range(3))
    for result_df in (
        graph.pairs(),
        graph.best_partners(),
        graph.clusters(),
        graph.one_to_one(),
        graph.best_total(),
    ):
        assert result_df.isEmpty()
