"""Tests for the graph algorithms against brute-force reference results."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tallyhouse.operators.graph import (
    connected_components,
    page_rank,
    compute_temporal_reachability,
)
from tests.rows import to_multiset, jan

EDGE_SCHEMA = "src bigint, dst bigint"
DATED_EDGE_SCHEMA = f"{EDGE_SCHEMA}, day date"


def brute_force_pagerank(edges, damping, iterations):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(
            rank for node, rank in ranks.items() if not out_degree[node]
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for src, dst in edges:
            contributions[dst] += ranks[src] / out_degree[src]
        ranks = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return ranks


def test_connected_components_handles_long_chain_star_self_loop_and_cycle(frame):
    chain = random.Random(3).sample(range(1000, 5000), 150)
    star = [2**63 - 1, *range(-40, 0)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    components = [chain, star, [7], [8, 9]]
    assert to_multiset(connected_components(frame(EDGE_SCHEMA, *edges))) == to_multiset(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def test_page_rank_handles_dangling_nodes_self_loops_duplicate_edges_and_sharded_hub(
    frame,
):
    rng = random.Random(4)
    edges = [(rng.randrange(20), rng.randrange(5, 30)) for _ in range(80)]
    edges += [(0, node) for node in range(30)] + [(3, 3), (3, 3)]
    rank_rows = page_rank(
        frame(EDGE_SCHEMA, *edges), 0.85, 7, links_per_shard=4
    ).collect()
    assert {row.node: row.rank for row in rank_rows} == pytest.approx(
        brute_force_pagerank(edges, 0.85, 7), rel=1e-12
    )
    assert +Counter({row.node: row.out_links for row in rank_rows}) == Counter(
        src for src, _ in edges
    )
    assert +Counter({row.node: row.in_links for row in rank_rows}) == Counter(
        dst for _, dst in edges
    )


def test_page_rank_without_dangling_nodes_keeps_node_with_zero_in_degree(frame):
    edges = [(1, 2), (2, 3), (3, 2)]
    ranks_df = page_rank(frame(EDGE_SCHEMA, *edges), 0.5, 3).select("node", "rank")
    assert dict(ranks_df.collect()) == pytest.approx(
        brute_force_pagerank(edges, 0.5, 3), rel=1e-12
    )


def test_temporal_reachability_tracks_earliest_and_shortest_paths_separately(frame):
    seed_edges_df = frame(DATED_EDGE_SCHEMA, (0, 1, jan(2)), (0, 3, jan(20)))
    edges_df = frame(
        DATED_EDGE_SCHEMA,
        (1, 2, jan(2)),
        (2, 3, jan(4)),
        (3, 4, jan(10)),
        (4, 1, jan(11)),
        (1, 5, jan(1)),
    )
    assert to_multiset(
        compute_temporal_reachability(edges_df, seed_edges_df)
    ) == to_multiset([(1, jan(2), 1), (2, jan(2), 2), (3, jan(4), 1), (4, jan(10), 4)])


def test_empty_graph_returns_empty_results(frame):
    empty_df = frame(DATED_EDGE_SCHEMA)
    assert connected_components(empty_df).isEmpty()
    assert page_rank(empty_df, 0.85, 1).isEmpty()
    assert compute_temporal_reachability(empty_df, empty_df).isEmpty()
