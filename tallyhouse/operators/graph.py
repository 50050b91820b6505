"""Graph algorithms as iterative joins. A graph is a DataFrame of links (edges) from `src` to `dst`.

Intermediate results are checkpointed to shared storage. This truncates the query plan and limits
recomputation after an executor failure to the iterations since the last checkpoint. Only scalar
metrics are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.skew import join_skewed
from tallyhouse.session import create_summary_df
from tallyhouse.sources.scratch import Snapshot, snapshot

LINKS_PER_SHARD = 500_000
CHECKPOINT_INTERVAL = 5

# Temporal reachability prunes its links after this many hops, and again at each power of it.
FIRST_PRUNING_HOP = 3


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its label, leaving unlabelled nodes unchanged."""
    lookup = labels.selectExpr("node", "label AS _label")
    relabel_expr = f"coalesce(_label, {column}) AS {column}"
    return join_skewed(df, lookup, {"node": column}).selectExpr(
        *(relabel_expr if name == column else name for name in df.columns)
    )


def _to_undirected(links: DataFrame) -> DataFrame:
    return links.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def _compute_contraction_labels(links: Snapshot, seed: int) -> DataFrame:
    """Label each node with its min-hash neighbour (or itself), then pointer-jump once."""
    min_hash_endpoint = f"if(xxhash64({seed}, src) < xxhash64({seed}, dst), src, dst)"
    labels = (
        links.rows.select(
            *named(node="explode(array(src, dst))", candidate=min_hash_endpoint)
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(*named(label=f"min_by(candidate, xxhash64({seed}, candidate))"))
    )
    return _relabel(labels, "label", labels)


def connected_components(
    links: DataFrame,
    label_fn: Callable[[Snapshot, int], DataFrame] = _compute_contraction_labels,
) -> DataFrame:
    """Return each `node` with its `component` (the smallest node in it) and the component `size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes merge into a neighbour
    chosen by hash until no links remain. The graph shrinks by a constant factor per iteration
    regardless of topology, so even a chain of n nodes takes about log n iterations. A custom
    `label_fn` receives the current links and the iteration number, and may choose any connected
    node as each `node`'s `label`.
    """
    remaining_links = snapshot(_to_undirected(links))
    label_history: list[Snapshot] = []
    while remaining_links.row_count or not label_history:
        labels = snapshot(label_fn(remaining_links, len(label_history)))
        relabelled_links = _relabel(
            _relabel(remaining_links.rows, "src", labels.rows), "dst", labels.rows
        )
        contracted_links = snapshot(
            _to_undirected(relabelled_links.filter("src <> dst"))
        )
        remaining_links.discard()
        remaining_links = contracted_links
        label_history.append(labels)

    final_labels = label_history[-1].rows
    for earlier_labels in reversed(label_history[:-1]):
        final_labels = _relabel(earlier_labels.rows, "label", final_labels)
    node_labels = snapshot(final_labels).rows
    for intermediate in (remaining_links, *label_history):
        intermediate.discard()
    components = node_labels.groupBy("label").agg(
        *named(component="min(node)", size="count(*)")
    )
    return join_skewed(node_labels, components, ["label"]).drop("label")


def _build_transition_matrix(
    weighted_links: DataFrame,
    all_nodes: DataFrame,
    damping: float,
    node_count: int,
    virtual_shards: int,
) -> DataFrame:
    """Compute the `share` of its rank that each source sends to each destination per iteration.

    Dangling-node rank is redistributed uniformly through a virtual node with a null key. A node
    that sends rank to a dangling node also sends the virtual node the amount that the dangling
    node will redistribute in the next iteration. This avoids a global aggregation per iteration,
    so several iterations can run as one query.
    """
    src_nodes = all_nodes.select("node", "out_links", "shards")
    dst_nodes = all_nodes.selectExpr("node", "shards AS dst_shards")
    direct_transitions = join_skewed(
        join_skewed(weighted_links, src_nodes, {"node": "src"}),
        dst_nodes,
        {"node": "dst"},
    ).selectExpr(
        "src",
        "shards",
        "dst",
        "dst_shards",
        f"{damping}D * weight / out_links AS share",
    )
    virtual_transitions = dst_nodes.selectExpr(
        f"{virtual_shards} AS shards",
        "node AS dst",
        "dst_shards",
        "if(node IS NULL, 0D, 1D) AS share",
    )
    to_node = "struct(dst, dst_shards, share)"
    dangling_share = f"share * {damping}D / {node_count}"
    to_virtual_node = f"struct(NULL AS dst, {virtual_shards} AS dst_shards, {dangling_share} AS share)"
    return union_all([direct_transitions, virtual_transitions]).selectExpr(
        "src",
        "pmod(hash(dst), shards) AS shard",
        f"inline(if(dst_shards > 0, array({to_node}), array({to_node}, {to_virtual_node})))",
    )


def _compute_degrees(weighted_links: DataFrame, links_per_shard: int) -> DataFrame:
    """Compute each node's in- and out-degree and the `shards` its distinct outgoing links need."""
    endpoints = weighted_links.selectExpr("*", "explode(array(true, false)) AS leaves")
    return endpoints.groupBy(*named(node="if(leaves, src, dst)")).agg(
        *named(
            out_links="sum(if(leaves, weight, 0))",
            in_links="sum(if(leaves, 0, weight))",
            shards=f"CAST(ceil(count_if(leaves) / {links_per_shard}) AS int)",
        )
    )


def _iterate_with_checkpoints(
    state: DataFrame, step_fn: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Apply `step_fn` repeatedly, checkpointing periodically and after the last iteration."""
    latest_checkpoint = None
    for iteration in range(1, iterations + 1):
        state = step_fn(state)
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            previous_checkpoint = latest_checkpoint
            latest_checkpoint = snapshot(state)
            state = latest_checkpoint.rows
            if previous_checkpoint:
                previous_checkpoint.discard()
    return state


def page_rank(
    links: DataFrame,
    damping: float,
    iterations: int,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Run PageRank and return each `node` with its `rank`, `out_links` and `in_links`.

    Duplicate links add weight. Ranks start uniform, and a dangling node (one with no outgoing
    links) redistributes its rank across all nodes. Links are weighted and partitioned once, so
    each iteration shuffles only the ranks. To limit skew, a high-degree node's links are split
    into shards and its rank is replicated to each shard.
    """
    spark = links.sparkSession
    weighted_links = snapshot(
        links.groupBy("src", "dst").agg(*named(weight="count(*)"))
    )
    nodes = snapshot(
        _compute_degrees(weighted_links.rows, links_per_shard),
        {"dead_ends": "count_if(shards = 0)", "hubs": "count_if(shards > 1)"},
    )
    node_count = max(nodes.row_count, 1)
    virtual_shards = math.ceil(node_count / links_per_shard)
    all_nodes = union_all(
        [
            nodes.rows,
            create_summary_df(spark, [{"shards": virtual_shards}], "shards int"),
        ]
    )

    # Wrapping the node in a struct makes the join null-safe for the virtual node's null key.
    join_keys = (
        ["sender", "shard"]
        if nodes.figures["hubs"] or virtual_shards > 1
        else ["sender"]
    )
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        weighted_links.row_count // links_per_shard,
    )
    transitions = (
        _build_transition_matrix(
            weighted_links.rows, all_nodes, damping, node_count, virtual_shards
        )
        .selectExpr(
            "struct(src AS node) AS sender", "shard", "dst", "dst_shards", "share"
        )
        .repartition(
            min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))),
            *join_keys,
        )
        .persist()
    )

    def uniform_rank_expr(rank: float) -> str:
        """Build SQL giving real nodes `rank` and the virtual node the resulting dangling share."""
        dangling_rank = rank * damping * nodes.figures["dead_ends"] / node_count
        return f"if(sender.node IS NULL, {dangling_rank!r}D, {rank!r}D)"

    def propagate_ranks(ranks: DataFrame) -> DataFrame:
        replicated_ranks = ranks.filter("shards > 0").selectExpr(
            "sender", "rank", "explode(sequence(0, shards - 1)) AS shard"
        )
        new_rank_expr = (
            f"{uniform_rank_expr((1 - damping) / node_count)} + sum(rank * share)"
        )
        return (
            transitions.join(replicated_ranks.hint("shuffle_hash"), join_keys)
            .selectExpr("struct(dst AS node) AS sender", "dst_shards", "rank", "share")
            .groupBy("sender")
            .agg(*named(shards="max(dst_shards)", rank=new_rank_expr))
        )

    initial_ranks = all_nodes.selectExpr(
        "struct(node) AS sender",
        "shards",
        f"{uniform_rank_expr(1 / node_count)} AS rank",
    )
    try:
        final_ranks = _iterate_with_checkpoints(
            initial_ranks, propagate_ranks, iterations
        )
    finally:
        transitions.unpersist()
    weighted_links.discard()
    return (
        final_ranks.select("sender.node", "rank")
        .join(nodes.rows, "node")
        .drop("shards")
    )


def _expand_frontier(reached: DataFrame, links: DataFrame, hops: int) -> DataFrame:
    """Expand the frontier by one hop, flagging new or earlier arrivals as `improved`."""
    frontier = reached.filter("improved").select("node", "first_day")
    outgoing_links = join_skewed(
        links, frontier, {"node": "src"}, "inner", where="day >= first_day"
    )
    return (
        union_all([reached, outgoing_links.selectExpr("dst AS node", "day")])
        .groupBy("node")
        .agg(
            *named(
                first_day="least(min(first_day), min(day))",
                hops=f"coalesce(min(hops), {hops})",
                improved="min(hops) IS NULL OR coalesce(min(day) < min(first_day), false)",
            )
        )
    )


def _prune_links(links: DataFrame, reached: DataFrame) -> DataFrame:
    """Keep only the links that could improve their destination's earliest arrival."""
    arrivals = reached.select("node", "first_day")
    return join_skewed(
        links, arrivals, {"node": "dst"}, "left_anti", where="day >= first_day"
    )


def compute_temporal_reachability(
    links: DataFrame, start_links: DataFrame
) -> DataFrame:
    """Find the nodes reachable by time-respecting paths from `start_links` (`dst`, `day`).

    A path may continue over a link with the same or a later `day`. Returns each reachable `node`,
    its earliest arrival (`first_day`) and the minimum `hops` over all paths. An earlier arrival
    never rules out a link, so only each node's earliest known arrival needs expanding. Most nodes
    converge within a few hops, after which their incoming links are pruned.
    """
    metrics = {"to_extend": "count_if(improved)"}
    initial_aggs = named(first_day="min(day)", hops="1", improved="true")
    reached = snapshot(
        start_links.groupBy(*named(node="dst")).agg(*initial_aggs), metrics
    )
    hops = 1
    next_pruning_hop = FIRST_PRUNING_HOP
    pruned_snapshots = []
    while reached.figures["to_extend"]:
        if hops == next_pruning_hop:
            pruned_snapshots.append(snapshot(_prune_links(links, reached.rows)))
            links = pruned_snapshots[-1].rows
            next_pruning_hop = next_pruning_hop * FIRST_PRUNING_HOP
        hops += 1
        previous = reached
        reached = snapshot(_expand_frontier(reached.rows, links, hops), metrics)
        previous.discard()
    for intermediate in pruned_snapshots:
        intermediate.discard()
    return reached.rows.drop("improved")
