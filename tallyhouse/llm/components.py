"""A connected-components contraction step that contracts whole edge partitions at once."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.llm.tasks import Columns, map_groups
from tallyhouse.sources.scratch import Snapshot

LINKS_PER_PART = 1 << 19


def _contract_partition(part: pa.Table) -> Columns:
    """Label each node with the node of lowest hash (`lot`) in its component of this partition."""
    nodes, hashes = (
        np.concatenate(
            [part[endpoint + suffix].to_numpy() for endpoint in ("src", "dst")]
        )
        for suffix in ("", "_lot")
    )
    hashes, first_indices, edges = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = np.arange(len(hashes))
    edges = edges.reshape(2, -1)
    while (edges[0] != edges[1]).any():
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return {
        "node": nodes[first_indices],
        "label": nodes[first_indices[roots]],
        "lot": hashes[roots],
    }


def leaders_by_part(links: Snapshot, seed: int) -> DataFrame:
    """Label each 64-bit node with the lowest-hash node it is connected to within any partition.

    Edges are hashed into partitions of bounded size, so the edges of a high-degree node are spread
    across all partitions.
    """
    num_partitions = max(1, math.ceil(links.row_count / LINKS_PER_PART))
    # xxhash64 is one-to-one on a single 64-bit value, so the hash also identifies its node.
    hash_exprs = {
        f"{endpoint}_lot": f"xxhash64({seed}, {endpoint})"
        for endpoint in ("src", "dst")
    }
    edges_df = links.rows.select(
        "*", *named(part=f"pmod(xxhash64(src, dst), {num_partitions})", **hash_exprs)
    )
    labels_df = map_groups(
        edges_df, ["part"], _contract_partition, "node long, label long, lot long"
    )
    return labels_df.groupBy("node").agg(*named(label="min_by(label, lot)"))
