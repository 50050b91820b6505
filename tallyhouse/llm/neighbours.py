"""Approximate nearest neighbour search by cosine similarity, with one Vamana graph per shard.

Vectors are hash-partitioned by content into shards of bounded size. Each query block is run against
every shard, and the per-shard results are merged into a global top k.

Rows are ignored if the id is null, or if the vector is null, all zeros, or has a null or non-finite
component. Only vectors of the same dimension are compared. Duplicate rows count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    count_prior_occurrences,
    lengths_to_parent_indices,
    concat_ranges,
)
from tallyhouse.llm.tasks import Columns, iter_rows, map_batches, map_groups, store
from tallyhouse.llm.vamana import (
    NO_NODE,
    Graph,
    GraphSettings,
    build_graph,
    split_into_chunks,
)
from tallyhouse.operators.ordering import top_per_group
from tallyhouse.operators.skew import join_skewed

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
SEARCH_BEAM_WIDTH = 128

PARTITION_KEYS = ["dimensions", "part"]
# Identical vectors share a node. `vec_ids` is ordered by node, with `copies[i]` ids for node i.
INDEX_SCHEMA = (
    "dimensions int, part long, vec_ids array<bigint>, copies array<bigint>,"
    " vectors binary, edges binary, entries array<bigint>"
)
QUERY_BLOCKS_SCHEMA = (
    "dimensions int, block long, query_ids array<bigint>, queries binary"
)
RESULTS_SCHEMA = "query_id long, vec_id long, score double"

# Returns one row of candidate graph nodes per query vector.
CandidateFn = Callable[[Graph, np.ndarray], np.ndarray]


def _partition_vectors(size: int, df: DataFrame) -> DataFrame:
    """Hash-partition the valid, distinct vectors of each dimension into parts of about `size` rows."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = (
        df.select(
            *named(
                vec_id="bigint(vec_id)", embedding="CAST(embedding AS array<double>)"
            )
        )
        .filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
        )
        .select("*", *named(dimensions="size(embedding)"))
    )
    partition_counts_df = valid_df.groupBy("dimensions").agg(
        *named(parts=f"ceil(count(*) / {size})")
    )
    joined_df = join_skewed(valid_df.distinct(), partition_counts_df, ["dimensions"])
    return joined_df.select(
        *valid_df.columns, *named(part="pmod(xxhash64(vec_id, embedding), parts)")
    )


def _to_embedding_matrix(part: pa.Table) -> np.ndarray:
    return (
        part["embedding"].combine_chunks().flatten().to_numpy().reshape(len(part), -1)
    )


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled by powers of two to avoid overflow and underflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _build_shard_index(settings: GraphSettings, shard: pa.Table) -> Columns:
    vec_ids = shard["vec_id"].to_numpy()
    vectors, node_indices = np.unique(
        _to_embedding_matrix(shard), axis=0, return_inverse=True
    )
    graph = build_graph(np.divide(*_rescale_vectors(vectors)), settings)
    return {
        **{name: shard[name][:1] for name in ("dimensions", "part")},
        "vec_ids": [vec_ids[np.lexsort((vec_ids, node_indices))]],
        "copies": [np.bincount(node_indices)],
        "vectors": [vectors.tobytes()],
        "edges": [graph.edges.tobytes()],
        "entries": [graph.entries],
    }


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    *,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build and materialize an index of `vec_id` and `embedding`, one INDEX_SCHEMA row per shard."""
    shards_df = _partition_vectors(shard_rows, vectors)
    return store(
        map_groups(
            shards_df,
            PARTITION_KEYS,
            partial(_build_shard_index, settings),
            INDEX_SCHEMA,
        )
    ).rows


def _pack_query_block(block: pa.Table) -> Columns:
    return {
        "dimensions": block["dimensions"][:1],
        "block": block["part"][:1],
        "query_ids": [block["vec_id"].to_numpy()],
        "queries": [_to_embedding_matrix(block).tobytes()],
    }


def _search_shard(k: int, candidate_fn: CandidateFn, row: dict) -> Iterator[Columns]:
    """Yield one shard's top k results for each query in a block, scored on the original vectors."""
    (vectors, norms), (queries, query_norms) = (
        _rescale_vectors(np.frombuffer(row[name]).reshape(-1, row["dimensions"]))
        for name in ("vectors", "queries")
    )
    vec_ids, copies, entry_points, query_ids = (
        np.array(row[name]) for name in ("vec_ids", "copies", "entries", "query_ids")
    )
    edges = np.frombuffer(row["edges"], np.int32).reshape(len(vectors), -1)
    graph = Graph(vectors / norms, edges, entry_points)
    id_offsets = lengths_to_offsets(copies)
    for chunk in split_into_chunks(np.arange(len(queries))):
        candidates = candidate_fn(graph, queries[chunk] / query_norms[chunk])
        query = chunk[np.nonzero(candidates != NO_NODE)[0]]
        node = candidates[candidates != NO_NODE]
        dot_products = (queries[query] * vectors[node]).sum(axis=1)
        scores = dot_products / (query_norms[query, 0] * norms[node, 0])
        # Only a node's k smallest ids can rank; take one extra in case the query's own id is among them.
        id_counts = np.minimum(copies[node], k + 1)
        pair_indices = lengths_to_parent_indices(id_counts)
        query = query_ids[query[pair_indices]]
        score = scores[pair_indices]
        vec_id = vec_ids[concat_ranges(id_offsets[node], id_counts)]
        order = np.lexsort((vec_id, -score, query))
        _, first_indices = np.unique(
            np.column_stack((query, vec_id))[order], axis=0, return_index=True
        )
        order = order[np.sort(first_indices)]
        order = order[vec_id[order] != query[order]]
        top_k = order[count_prior_occurrences(query[order]) < k]
        yield {"query_id": query[top_k], "vec_id": vec_id[top_k], "score": score[top_k]}


def _search(
    index_df: DataFrame, queries: DataFrame, k: int, candidate_fn: CandidateFn
) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in iter_rows(batches):
            yield from _search_shard(k, candidate_fn, row)

    blocks_df = map_groups(
        _partition_vectors(BLOCK_ROWS, queries),
        PARTITION_KEYS,
        _pack_query_block,
        QUERY_BLOCKS_SCHEMA,
    )
    shard_blocks_df = index_df.select(PARTITION_KEYS).join(blocks_df, "dimensions")
    results_df = map_batches(
        shard_blocks_df.join(index_df.hint("merge"), PARTITION_KEYS),
        search_batches,
        RESULTS_SCHEMA,
    )
    deduplicated_df = results_df.groupBy("query_id", "vec_id").agg(
        *named(score="max(score)")
    )
    top_k_df = top_per_group(deduplicated_df, "query_id", "score DESC, vec_id", k)
    return top_k_df.select("query_id", *named(rank="place"), "vec_id", "score")


def search_index(
    index_df: DataFrame, queries: DataFrame, k: int, *, beam: int = SEARCH_BEAM_WIDTH
) -> DataFrame:
    """Return each query's approximate k nearest as 1-based `rank`, `vec_id` and cosine `score`.

    Ties go to the smaller id. A query never matches its own id. A query or candidate id with
    multiple vectors counts once, with its highest score.
    """
    beam_width = max(beam, k + 1)
    return _search(
        index_df,
        queries,
        k,
        lambda graph, query_vectors: graph.search(query_vectors, beam_width)[0],
    )


def measure_recall(
    index_df: DataFrame, queries: DataFrame, k: int, *, beam: int = SEARCH_BEAM_WIDTH
) -> float:
    """Return the recall@k of `search_index`, measured against an exact brute-force search."""

    def brute_force_search(graph: Graph, query_vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-query_vectors @ graph.vectors.T, axis=1)[:, : k + 1]

    exact_by_query = _search(index_df, queries, k, brute_force_search).groupBy(
        "query_id"
    )
    ground_truth_df = exact_by_query.agg(*named(worst="min(score)", wanted="count(*)"))
    results_df = search_index(index_df, queries, k, beam=beam).join(
        ground_truth_df, "query_id"
    )
    hits_df = results_df.groupBy("query_id", "wanted").agg(
        *named(hits="count_if(score >= worst)")
    )
    return hits_df.selectExpr("coalesce(sum(hits) / sum(wanted), 1)").first()[0]
