"""In-memory graph algorithms that run in a single task on a bounded subset of edges."""

import heapq
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

_UNPAIRED = -1
_UNREACHED = np.iinfo(np.int64).max


def local_roots(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield connected components as (`node`, `root`) for each chunk of about `chunk_size` edges (`left`, `right`)."""
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= chunk_size:
            yield _find_roots(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield _find_roots(pa.Table.from_batches(chunk))


def greedy(edges: pa.Table) -> pa.Table:
    """Match greedily by descending `jaccard`, then ascending ids, skipping edges with an already matched endpoint."""
    ranked = edges.sort_by(
        [
            ("jaccard", "descending"),
            ("source_id", "ascending"),
            ("target_id", "ascending"),
        ]
    )
    matched_nodes, selected_edges = set(), []
    for edge, nodes in enumerate(
        zip(
            ranked["source_id"].to_pylist(),
            ranked["target_id"].to_pylist(),
            strict=True,
        )
    ):
        if matched_nodes.isdisjoint(nodes):
            matched_nodes.update(nodes)
            selected_edges.append(edge)
    return ranked.take(selected_edges)


def best_total(edges: pa.Table) -> pa.Table:
    """Compute a matching with maximum total `weight` using shortest augmenting paths (Kuhn, 1955).

    Each matched edge includes its target's dual variable, `price`. No source can increase its weight minus price
    by switching to another target.
    """
    edges = edges.sort_by([("source_id", "ascending"), ("target_id", "ascending")])
    solver = _AssignmentSolver(edges)
    for source in solver.admit_unrivalled():
        solver.admit(source)
    selected_edges = solver.edge_to[solver.edge_to != _UNPAIRED]
    return edges.take(selected_edges).append_column(
        "price", pa.array(solver.price[solver.target[selected_edges]])
    )


class _AssignmentSolver:
    """Incremental maximum-weight bipartite matching. Nodes are indexed from 0, and edges by sorted row position."""

    def __init__(self, edges: pa.Table):
        _, offsets, self.source = np.unique(
            edges["source_id"].to_numpy(), return_index=True, return_inverse=True
        )
        targets, self.target = np.unique(
            edges["target_id"].to_numpy(), return_inverse=True
        )
        self.first_edge = np.append(offsets, len(edges))
        self.weight = edges["weight"].to_numpy()
        self.edge_from = np.full(len(offsets), _UNPAIRED)
        self.edge_to = np.full(len(targets), _UNPAIRED)
        self.price = np.zeros(len(targets), np.int64)
        # Per-search state: the lowest known path cost to each target, and its predecessor edge.
        self._loss = np.full(len(targets), _UNREACHED)
        self._via = np.zeros(len(targets), np.int64)

    def admit_unrivalled(self) -> np.ndarray:
        """Seed the matching with each source's highest-weight edge, one per target; return the unmatched sources."""
        ranked_edges = np.lexsort(
            (_splitmix64(np.arange(len(self.source))), -self.weight, self.source)
        )
        best_edges = ranked_edges[self.first_edge[:-1]]
        edges = best_edges[np.unique(self.target[best_edges], return_index=True)[1]]
        self.edge_from[self.source[edges]] = self.edge_to[self.target[edges]] = edges
        return np.flatnonzero(self.edge_from == _UNPAIRED)

    def admit(self, new_source: int) -> None:
        """Add a source via the cheapest alternating path that ends at a free target or leaves a source unmatched."""
        heap = []
        reached = []
        settled = []
        sources = np.array([new_source])
        costs = np.array([0])
        # Best path endpoint so far: (path cost, final edge, final source).
        best_end = (0, _UNPAIRED, new_source)
        while len(sources):
            best_end = min(best_end, (costs.min(), _UNPAIRED, sources[costs.argmin()]))
            targets, costs = self._reach_from(sources, costs, best_end[0])
            if len(targets):
                reached.append(targets)
                heapq.heappush(heap, (costs.min(), len(reached), targets, costs))
                if len(free_targets := targets[self.edge_to[targets] == _UNPAIRED]):
                    best_target = free_targets[self._loss[free_targets].argmin()]
                    best_end = (
                        self._loss[best_target],
                        self._via[best_target],
                        self.source[self._via[best_target]],
                    )
            settled.append(targets := self._nearest(heap, best_end[0]))
            matched = self.edge_to[targets]
            sources = self.source[matched]
            costs = self._loss[targets] + self.weight[matched] - self.price[targets]

        path_cost, edge, source = best_end
        settled = np.concatenate(settled)
        self.price[settled] += path_cost - self._loss[settled]
        while (previous_edge := self._move(source, edge)) != _UNPAIRED:
            edge = self._via[self.target[previous_edge]]
            source = self.source[edge]
        for targets in reached:
            self._loss[targets] = _UNREACHED

    def _reach_from(
        self, sources: np.ndarray, costs: np.ndarray, bound: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Relax the edges leaving `sources`; return the targets whose cost improved to below `bound`, with costs."""
        end_offsets = self.first_edge[sources + 1]
        degrees = end_offsets - self.first_edge[sources]
        edges = np.arange(degrees.sum()) + (end_offsets - degrees.cumsum()).repeat(
            degrees
        )
        targets = self.target[edges]
        costs = costs.repeat(degrees) + self.price[targets] - self.weight[edges]
        improved = np.flatnonzero(costs < np.minimum(self._loss[targets], bound))
        # Sort by descending cost so the cheapest edge to each target is written last and overwrites the others.
        improved = improved[np.argsort(-costs[improved])]
        edges = edges[improved]
        targets = targets[improved]
        costs = costs[improved]
        self._loss[targets], self._via[targets] = costs, edges
        is_cheapest = self._via[targets] == edges
        return targets[is_cheapest], costs[is_cheapest]

    def _nearest(self, heap: list[tuple], bound: int) -> np.ndarray:
        """Pop all targets tied for the minimum cost below `bound` from a heap of candidate batches."""
        nearest = [np.empty(0, np.int64)]
        while heap and heap[0][0] < bound:
            min_cost, batch_id, targets, costs = heapq.heappop(heap)
            is_current = self._loss[targets] == costs
            is_min = costs == min_cost
            if len(remaining_costs := costs[remaining := is_current & ~is_min]):
                heapq.heappush(
                    heap,
                    (
                        remaining_costs.min(),
                        batch_id,
                        targets[remaining],
                        remaining_costs,
                    ),
                )
            if len(min_targets := targets[is_current & is_min]):
                nearest.append(min_targets)
                bound = min_cost + 1
        return np.concatenate(nearest)

    def _move(self, source: int, edge: int) -> int:
        """Reassign `source` to `edge`, which may be `_UNPAIRED`, and return its previous edge."""
        previous_edge, self.edge_from[source] = self.edge_from[source], edge
        if edge != _UNPAIRED:
            self.edge_to[self.target[edge]] = edge
        return previous_edge


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    """Find connected components by repeatedly linking each root to its lowest adjacent root and compressing paths."""
    endpoints = np.concatenate([edges["left"].to_numpy(), edges["right"].to_numpy()])
    _, first_indices, node_indices = np.unique(
        _splitmix64(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(first_indices))
    left, right = np.split(node_indices, 2)
    while (roots_differ := left != right).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
