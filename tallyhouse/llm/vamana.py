"""Vamana: a robust-pruned directed graph over one shard's unit vectors (Subramanya et al., 2019).

Nodes are inserted in batches of doubling size (Manohar et al., 2024), so that search and pruning
are vectorized across each batch. Distance is 1 - cosine similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import count_prior_occurrences

NO_NODE = -1
ROWS_PER_CHUNK = 128
# Nodes in a batch cannot discover each other, so cap a batch at 1/BATCHES_PER_PASS of the shard.
BATCHES_PER_PASS = 16


@dataclass(frozen=True)
class GraphSettings:
    """Build parameters: up to `degree` edges per node, from a beam search of width `build_beam`.

    An edge is pruned if an already selected neighbor is `alpha` times closer to its target.
    """

    degree: int = 32
    build_beam: int = 48
    alpha: float = 1.2
    seed: int = 0


def _compute_distances(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the distances from each query to its row of nodes, with infinity for NO_NODE."""
    return np.where(
        nodes == NO_NODE, np.inf, 1 - (vectors[nodes] @ queries[:, :, None])[:, :, 0]
    )


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's neighbors greedily, nearest first, pruning candidates close to one."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = NO_NODE
    candidates[candidates == nodes[:, None]] = NO_NODE
    distances = _compute_distances(vectors, candidates, vectors[nodes])
    candidate_vectors = vectors[candidates]
    cosines = candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    rows = np.arange(len(nodes))
    neighbors = np.empty((len(nodes), degree), np.int32)
    for rank in range(degree):
        nearest = distances.argmin(axis=1)
        neighbors[:, rank] = np.where(
            distances[rows, nearest] < np.inf, candidates[rows, nearest], NO_NODE
        )
        distances[alpha * (1 - cosines[rows, nearest]) < distances] = np.inf
        distances[rows, nearest] = np.inf
    return neighbors


@dataclass(frozen=True)
class Graph:
    """A directed graph whose searches start at the `entries` nodes.

    Row i of `edges` lists the out-neighbors of node i, padded with NO_NODE.
    """

    vectors: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's `beam_width` nearest nodes found, and all the nodes it expanded."""
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        beam = np.full((len(queries), beam_width), NO_NODE)
        distances = np.full(beam.shape, np.inf)
        unexpanded = np.zeros(beam.shape, bool)
        active, expanded = np.arange(len(queries)), []
        candidates = np.tile(self.entries, (len(queries), 1))
        while len(active):
            unseen = np.where(seen[active[:, None], candidates], NO_NODE, candidates)
            seen[active[:, None], candidates] = True
            merged_distances = np.hstack(
                (
                    distances[active],
                    _compute_distances(self.vectors, unseen, queries[active]),
                )
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argsort(merged_distances, axis=1)[:, :beam_width],
            )
            beam[active] = np.hstack((beam[active], unseen))[top_k]
            unexpanded[active] = np.hstack((unexpanded[active], unseen != NO_NODE))[
                top_k
            ]
            distances[active] = merged_distances[top_k]

            active = active[unexpanded[active].any(axis=1)]
            nearest = unexpanded[active].argmax(axis=1)
            unexpanded[active, nearest] = False
            expanded.append(np.full(len(queries), NO_NODE))
            expanded[-1][active] = beam[active, nearest]
            candidates = self.edges[beam[active, nearest]]
        return beam, np.column_stack(expanded)

    def _propose(self, nodes: np.ndarray, beam_width: int, alpha: float) -> np.ndarray:
        _, expanded = self.search(self.vectors[nodes], beam_width)
        candidates = np.hstack((self.edges[nodes], expanded))
        return robust_prune(self.vectors, nodes, candidates, self.edges.shape[1], alpha)

    def insert(self, nodes: np.ndarray, beam_width: int, alpha: float) -> None:
        """Recompute the nodes' out-edges and add reverse edges, pruning to the maximum degree."""
        degree = self.edges.shape[1]
        neighbors = np.vstack(
            [
                self._propose(chunk, beam_width, alpha)
                for chunk in split_into_chunks(nodes)
            ]
        )
        self.edges[nodes] = neighbors

        # Order by rank, so a target with too many reverse edges keeps those that rank it highest.
        ranks, rows = np.nonzero(neighbors.T != NO_NODE)
        targets, target_indices = np.unique(neighbors[rows, ranks], return_inverse=True)
        positions = count_prior_occurrences(target_indices)
        within_degree = positions < degree
        reverse_edges = np.full((len(targets), degree), NO_NODE)
        reverse_edges[target_indices[within_degree], positions[within_degree]] = nodes[
            rows[within_degree]
        ]
        merged_edges = np.sort(np.hstack((self.edges[targets], reverse_edges)), axis=1)
        merged_edges[:, 1:][merged_edges[:, 1:] == merged_edges[:, :-1]] = NO_NODE
        merged_edges = -np.sort(-merged_edges, axis=1)
        edge_counts = (merged_edges != NO_NODE).sum(axis=1)
        self.edges[targets] = merged_edges[:, :degree]
        by_edge_count = np.argsort(edge_counts)
        for chunk in split_into_chunks(
            by_edge_count[edge_counts[by_edge_count] > degree]
        ):
            candidates = merged_edges[chunk, : edge_counts[chunk].max()]
            overfull_nodes = targets[chunk]
            self.edges[overfull_nodes] = robust_prune(
                self.vectors, overfull_nodes, candidates, degree, alpha
            )

    def with_all_reachable(self) -> Graph:
        """Return this graph with entry points added until every node is reachable."""
        reached = np.zeros(len(self.vectors) + 1, bool)
        entries = [self.entries]
        reached[NO_NODE], frontier = True, self.entries
        while len(frontier):
            reached[frontier] = True
            neighbors = self.edges[frontier].ravel()
            frontier = np.unique(neighbors[~reached[neighbors]])
            if not len(frontier):
                frontier = np.flatnonzero(~reached)[:1]
                entries.append(frontier)
        return Graph(self.vectors, self.edges, np.concatenate(entries))


def split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    """Split rows into chunks whose working arrays fit in the CPU cache."""
    return [
        rows[start : start + ROWS_PER_CHUNK]
        for start in range(0, len(rows), ROWS_PER_CHUNK)
    ]


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> Graph:
    """Build the graph in two insertion passes: with strict pruning, then relaxed by `alpha`.

    The medoid is the first entry point. Later searches also start from a few random nodes, so
    they do not get stuck in a dense cluster around the centroid.
    """
    num_nodes = len(vectors)
    order = np.random.default_rng(settings.seed).permutation(num_nodes)
    medoid = (vectors @ vectors.mean(axis=0)).argmax(keepdims=True)
    edges = np.full((num_nodes, settings.degree), NO_NODE, np.int32)
    max_batch_size = math.ceil(num_nodes / BATCHES_PER_PASS)
    num_inserted = 0
    for alpha in (1.0, settings.alpha):
        offset = 0
        while offset < num_nodes:
            batch = order[offset : offset + min(num_inserted + 1, max_batch_size)]
            graph = Graph(
                vectors, edges, np.union1d(medoid, order[: math.isqrt(num_inserted)])
            )
            graph.insert(batch, settings.build_beam, alpha)
            offset += len(batch)
            num_inserted = max(num_inserted, offset)
    return graph.with_all_reachable()
