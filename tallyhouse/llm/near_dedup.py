"""Near-duplicate detection using Order MinHash candidates and banded alignment.

Texts that match on any sketch share a bucket, and two texts in a bucket are linked if their
alignment meets the similarity threshold. The duplicate classes are exactly the connected components
of these links, although most pairs are never generated. Identical texts collapse into one node, and
the buckets are processed in rounds:

1. Prune texts with too few words covered by k-mers that occur in another class. They cannot gain a
   link, and pruning them empties the buckets of texts that only share boilerplate.
2. Align each bucket's pivots with its members from other classes, then remove the pivots.
3. Flag as outliers (`is_stray`) the texts that remain outside a large bucket's largest class and
   cannot link through common k-mers alone. Compare each only with the texts that contain its rare
   k-mers, then remove it too.
4. Merge linked classes. A bucket is resolved once it contains a single class.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_run_offsets,
    mix64,
    segment_sums,
)
from tallyhouse.llm.components import leaders_by_part
from tallyhouse.llm.corpus import Corpus
from tallyhouse.llm.fingerprints import (
    OccurrenceGroups,
    MoreThanRule,
    Occurrences,
    match_fingerprints,
)
from tallyhouse.llm.order_minhash import (
    ROUNDING_TOLERANCE,
    ShingledTexts,
    are_similar,
    compute_sketches,
)
from tallyhouse.llm.packets import PACKETS_SCHEMA, Buckets
from tallyhouse.llm.tasks import Columns, map_chunks, map_groups, store
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.skew import join_skewed
from tallyhouse.sources.scratch import Snapshot

DIGEST_EXPR = "unhex(sha1(coalesce(text, '')))"
# K-mers above this count are assumed to span classes, which is safe because it only reduces pruning.
COMMON_KMER_THRESHOLD = 256
# The number of pivots grows by this factor each round.
PIVOT_GROWTH_FACTOR = 8
TRIAL_ROUNDS = 2
LARGE_BUCKET = 256
RANDOM_KEY_RANGE = 1 << 40
PAIR_CHUNK_BYTES = 1 << 20

# Per text: an upper bound on the words it can match in another class, the range of positions they
# span, and how many of them are covered by common k-mers.
SHARED_WORDS_SCHEMA = (
    "node long, shared long, shared_from long, shared_to long, common long"
)
PARTNER_STRUCT = "struct(node, label, n_words, shared, shared_from, shared_to)"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and Order MinHash parameters for near-duplicate detection.

    For a pair whose k-mers have Jaccard similarity J and appear in the same order, the false
    negative rate is about (1 - J ** minima) ** sketches: by default 1e-14 at 0.8 and 1e-4 at 0.5.
    """

    threshold: float = 0.8
    k: int = 5
    minima: int = 2
    sketches: int = 32
    seed: int = 0

    def enough(self, words: str, length: str) -> str:
        """Return a SQL predicate for whether `words` matches out of `length` meet the threshold."""
        return f"{words} >= {self.threshold!r}D * {length} - {ROUNDING_TOLERANCE!r}D"


def _sketch_chunk(likeness: SimilarityConfig, chunk: pa.RecordBatch) -> Columns:
    texts = ShingledTexts.of(chunk["text"], likeness.k)
    signatures = compute_sketches(
        texts, likeness.sketches, likeness.minima, likeness.seed
    )
    offsets = np.arange(len(chunk) + 1) * likeness.sketches
    return {
        "doc_id": chunk["doc_id"],
        "digest": chunk["digest"],
        "n_words": texts.lengths,
        "buckets": pa.ListArray.from_arrays(offsets, signatures.ravel().view(np.int64)),
    }


def _extract_kmers(k: int, carried: list[str], chunk: pa.RecordBatch) -> Occurrences:
    texts = ShingledTexts.of(chunk["text"], k)
    row_indices = lengths_to_parent_indices(texts.counts)
    starts = texts.positions - texts.bounds[row_indices]
    extra_columns = {
        name: chunk[name].to_numpy(zero_copy_only=False)[row_indices]
        for name in carried
    }
    return Occurrences(
        row_indices, starts, texts.kmers, texts.kmers.astype(np.uint32), extra_columns
    )


def _match_kmers(
    nodes_df: DataFrame,
    texts: DataFrame,
    words: int,
    k: int,
    report: Callable[[np.ndarray, OccurrenceGroups], Columns],
    schema: str,
    **carried: str,
) -> DataFrame:
    """Group the k-mer occurrences in the nodes' texts, passing through the `carried` columns."""
    joined_df = join_skewed(texts, nodes_df.select("node", *carried), ["node"], "inner")
    keyed_df = joined_df.select(*named(id="node", tie="0L"), *carried, "text")
    extract_fn = partial(_extract_kmers, k, list(carried))
    rule = MoreThanRule(COMMON_KMER_THRESHOLD)
    return match_fingerprints(
        keyed_df, extract_fn, words, rule, report, schema, print="u4", **carried
    )


def _in_flagged_rare_group(groups: OccurrenceGroups, flags: np.ndarray) -> np.ndarray:
    """Return a mask of the occurrences whose k-mer is rare and has any flagged occurrence."""
    cumulative_flags = lengths_to_offsets(flags)
    has_flag = (
        cumulative_flags[groups.firsts + groups.sizes] > cumulative_flags[groups.firsts]
    )
    return has_flag & (groups.sizes <= COMMON_KMER_THRESHOLD)


def _is_rare_cross_class(groups: OccurrenceGroups) -> np.ndarray:
    labels = groups.places["label"]
    return _in_flagged_rare_group(groups, labels != labels[groups.firsts])


def _emit_cross_class_kmers(
    by_node: Buckets, common: np.ndarray, groups: OccurrenceGroups
) -> Columns:
    """Emit the k-mers that may also occur in another class, bucketed by node."""
    rare_mask = _is_rare_cross_class(groups)
    nodes, starts = (
        np.append(common[name], groups.places[name][rare_mask])
        for name in ("id", "start")
    )
    kmers = by_node.entries(
        by_node.of(mix64(nodes.view(np.uint64))), node=nodes, start=starts
    )
    kmers["is_common"][: len(common)] = True
    return by_node.pack(kmers)


def _count_covered_words(by_node: Buckets, k: int, packets: pa.Table) -> Columns:
    kmers = by_node.unpack(packets)
    nodes, node_indices = np.unique(kmers["node"], return_inverse=True)
    keys = node_indices << 32 | kmers["start"]
    keys, common_keys = np.sort(keys), np.sort(keys[kmers["is_common"]])
    offsets = find_run_offsets(keys >> 32)
    positions = keys.astype(np.int32)

    def count_covered(sorted_keys: np.ndarray) -> np.ndarray:
        node_offsets = np.searchsorted(sorted_keys, np.arange(len(nodes) + 1) << 32)
        return segment_sums(
            np.minimum(np.diff(sorted_keys, prepend=-k), k), node_offsets
        )

    return {
        "node": nodes,
        "shared": count_covered(keys),
        "shared_from": positions[offsets[:-1]],
        "shared_to": positions[offsets[1:] - 1] + k,
        "common": count_covered(common_keys),
    }


def _filter_linkable_members(
    members: Snapshot, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the members that could still be linked, with the SHARED_WORDS_SCHEMA columns added."""
    nodes_df = members.rows.filter("place = 0")
    total_words = members.figures["words"]
    by_node = Buckets.holding(total_words, node="i8", start="i4", is_common="?")
    emit_fn = partial(_emit_cross_class_kmers, by_node)
    packets_df = _match_kmers(
        nodes_df, texts, total_words, likeness.k, emit_fn, PACKETS_SCHEMA, label="i8"
    )
    count_fn = partial(_count_covered_words, by_node, likeness.k)
    shared_words_df = map_groups(
        by_node.deliver(packets_df), ["bucket"], count_fn, SHARED_WORDS_SCHEMA
    )
    meets_threshold = likeness.enough("shared", "n_words")
    return join_skewed(
        members.rows, shared_words_df, ["node"], "inner", where=meets_threshold
    )


def _filter_unresolved_buckets(members_df: DataFrame) -> Snapshot:
    """Snapshot the members of multi-class buckets, recording their total word count as `words`."""
    unresolved_df = (
        members_df.groupBy("bucket")
        .agg(*named(mixed="min(label) < max(label)"))
        .filter("mixed")
    )
    nodes_df = (
        join_skewed(members_df, unresolved_df.select("bucket"), ["bucket"], "left_semi")
        .groupBy("node", "label", "n_words")
        .agg(*named(buckets="collect_list(bucket)"))
    )
    exploded_df = nodes_df.selectExpr(
        "node", "label", "n_words", "posexplode(buckets) AS (place, bucket)"
    )
    return store(exploded_df, words="coalesce(sum(if(place = 0, n_words, 0)), 0)")


def _choose_pivots(
    members_df: DataFrame, round_index: int, likeness: SimilarityConfig
) -> DataFrame:
    """Flag this round's pivots, the outliers, and the members outside each bucket's largest class.

    Most texts link within their first few comparisons, so the trial rounds use only a few pivots,
    including the bucket's most representative text. Later rounds scale the pivot count inversely
    with the number of members outside the largest class, to yield as many pairs per member.
    """
    keyed_df = members_df.select(
        "*", *named(lot=f"pmod(xxhash64(node), {RANDOM_KEY_RANGE})")
    )
    representative_expr = "max(struct(common / n_words, shared / n_words, lot))"
    class_stats_df = keyed_df.groupBy("bucket", "label").agg(
        *named(size="count(*)", typical=representative_expr)
    )
    bucket_stats_df = class_stats_df.groupBy("bucket").agg(
        *named(
            largest="max(struct(size, label)).label",
            everyone="sum(size)",
            outsiders="sum(size) - max(size)",
            typical="max(typical).lot",
        )
    )
    is_trial = round_index < TRIAL_ROUNDS
    count_col = "everyone" if is_trial else "outsiders"
    is_pivot = f"lot = typical OR lot / {RANDOM_KEY_RANGE} < {PIVOT_GROWTH_FACTOR**round_index - 1} / {count_col}"
    is_minority = "label <> largest"
    needs_rare_kmers = f"NOT {likeness.enough('common', 'n_words')}"
    is_outlier = f"{not is_trial} AND {is_minority} AND everyone > {LARGE_BUCKET} AND {needs_rare_kmers}"
    return join_skewed(
        keyed_df, bucket_stats_df.filter("outsiders > 0"), ["bucket"], "inner"
    ).select(
        *members_df.columns,
        *named(is_outsider=is_minority, is_stray=is_outlier, is_pivot=is_pivot),
    )


def _candidate_pair_condition(likeness: SimilarityConfig) -> str:
    """Return a SQL predicate: a member and `other` differ in class and may share enough words."""
    # Words can only match after both texts' shared ranges start and before either one ends.
    max_length = "greatest(n_words, other.n_words)"
    unmatched_prefix = "greatest(shared_from, other.shared_from)"
    unmatched_suffix = "greatest(n_words - shared_to, other.n_words - other.shared_to)"
    max_matches = f"least(shared, other.shared, {max_length} - {unmatched_prefix} - {unmatched_suffix})"
    return f"label <> other.label AND {likeness.enough(max_matches, max_length)}"


def _select_pair_endpoints(joined_df: DataFrame) -> DataFrame:
    return joined_df.select(
        *named(
            low="least(node, other.node)",
            high="greatest(node, other.node)",
            src="least(label, other.label)",
            dst="greatest(label, other.label)",
        )
    )


def _build_pivot_pairs(members_df: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Pair each pivot with its buckets' members from other classes, pruning by shared word counts.

    Members of the largest class are joined only to members outside it, never to each other.
    """
    minority_df = members_df.filter("is_outsider").select(
        "bucket",
        *named(other=PARTNER_STRUCT),
        *named(meets_pivots="explode(if(is_pivot, array(true, false), array(true)))"),
    )
    join_keys = {"bucket": "bucket", "meets_pivots": "is_pivot"}
    return _select_pair_endpoints(
        join_skewed(
            members_df,
            minority_df,
            join_keys,
            "inner",
            where=_candidate_pair_condition(likeness),
        )
    )


def _collect_rare_kmer_groups(_: np.ndarray, groups: OccurrenceGroups) -> Columns:
    """Collect the nodes containing each rare k-mer that an outlier shares with another class."""
    mask = _is_rare_cross_class(groups) & _in_flagged_rare_group(
        groups, groups.places["is_stray"]
    )
    occurrences = groups.places[mask]
    offsets = find_run_offsets(groups.firsts[mask])
    nodes = occurrences["id"].copy()
    is_outlier = occurrences["is_stray"]
    return {
        "holders": pa.ListArray.from_arrays(offsets, nodes),
        "strays": pa.ListArray.from_arrays(
            lengths_to_offsets(is_outlier)[offsets], nodes[is_outlier]
        ),
    }


def _build_outlier_pairs(
    members_df: DataFrame, texts: DataFrame, words: int, likeness: SimilarityConfig
) -> DataFrame:
    """Pair each outlier with the members of its buckets that contain one of its rare k-mers.

    No other text can link with it, and there are few such members per k-mer regardless of bucket
    size. `words` must be the count used by `_filter_linkable_members`, so that a k-mer that was
    rare there is also rare here.
    """
    nodes_df = members_df.groupBy(
        "node", "label", "n_words", "shared", "shared_from", "shared_to"
    ).agg(*named(buckets="collect_list(bucket)", is_stray="any(is_stray)"))
    schema = "holders array<bigint>, strays array<bigint>"
    carried = dict(label="i8", is_stray="?")
    candidates_df = (
        _match_kmers(
            nodes_df,
            texts,
            words,
            likeness.k,
            _collect_rare_kmer_groups,
            schema,
            **carried,
        )
        .select(
            *named(holders="array_distinct(holders)", strays="array_distinct(strays)")
        )
        .distinct()
        .select("holders", *named(node="explode(strays)"))
        .select("node", *named(holder="explode(holders)"))
        .distinct()
    )
    others_df = nodes_df.select(
        *named(holder="node", other=PARTNER_STRUCT, other_buckets="buckets")
    )
    outliers_df = join_skewed(candidates_df, nodes_df, ["node"], "inner")
    condition = f"arrays_overlap(buckets, other_buckets) AND {_candidate_pair_condition(likeness)}"
    return _select_pair_endpoints(
        join_skewed(outliers_df, others_df, ["holder"], "inner", where=condition)
    )


def _verify_pairs(likeness: SimilarityConfig, pairs: pa.RecordBatch) -> Columns:
    left, right = (
        ShingledTexts.of(pairs[name], likeness.k) for name in ("text", "other_text")
    )
    links = pairs.select(["src", "dst"]).filter(
        are_similar(left, right, likeness.threshold)
    )
    return {"src": links["src"], "dst": links["dst"]}


def _links(pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    with_left_text_df = join_skewed(pairs, texts, {"node": "low"})
    right_texts_df = texts.withColumnRenamed("text", "other_text")
    text_pairs_df = join_skewed(with_left_text_df, right_texts_df, {"node": "high"})
    return map_chunks(
        text_pairs_df,
        partial(_verify_pairs, likeness),
        "src long, dst long",
        PAIR_CHUNK_BYTES,
    )


def _relabel(df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = join_skewed(
        df, components_df.select("node", "component"), {"node": "label"}
    )
    return joined_df.select(
        *df.drop("label").columns, *named(label="coalesce(component, label)")
    )


def _assign_class_labels(
    nodes_df: DataFrame, docs_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Add a class `label` to each distinct text in `nodes_df`."""
    labelled_df = nodes_df.select("*", *named(label="node"))
    members = _filter_unresolved_buckets(
        labelled_df.select("*", *named(bucket="explode(buckets)"))
    )
    candidate_nodes_df = nodes_df.join(
        members.rows.filter("place = 0"), "node", "left_semi"
    )
    candidate_docs_df = join_skewed(
        docs_df, candidate_nodes_df.select("digest", "node"), ["digest"], "inner"
    )
    texts = store(candidate_docs_df.select("node", "text").dropDuplicates(["node"]))
    round_index = 0
    while members.row_count:
        total_words = members.figures["words"]
        linkable = store(_filter_linkable_members(members, texts.rows, likeness))
        members.discard()
        flagged_df = _choose_pivots(linkable.rows, round_index, likeness)
        members = store(flagged_df, strays="count_if(is_stray)")
        linkable.discard()
        if not members.row_count:
            break
        pairs_df = _build_pivot_pairs(members.rows.filter("NOT is_stray"), likeness)
        if members.figures["strays"]:
            pairs_df = pairs_df.unionByName(
                _build_outlier_pairs(members.rows, texts.rows, total_words, likeness)
            )
        links = store(_links(pairs_df.distinct(), texts.rows, likeness))
        remaining_df = members.rows.filter("NOT is_pivot AND NOT is_stray")
        if links.row_count:
            components_df = connected_components(links.rows, leaders_by_part)
            labelled_df = _relabel(labelled_df, components_df)
            remaining_df = _relabel(remaining_df, components_df)
        stale_snapshots = (members, links)
        members = _filter_unresolved_buckets(remaining_df)
        for snapshot in stale_snapshots:
            snapshot.discard()
        round_index += 1
    members.discard()
    texts.discard()
    return labelled_df


def _classify_documents(corpus: Corpus, likeness: SimilarityConfig) -> DataFrame:
    docs_df = corpus.rows.select("*", *named(digest=DIGEST_EXPR))
    sketches_df = map_chunks(
        docs_df.drop("others"),
        partial(_sketch_chunk, likeness),
        "doc_id long, digest binary, n_words long, buckets array<bigint>",
    )
    distinct_df = sketches_df.groupBy("digest", "n_words", "buckets").agg(
        *named(first_id="min(doc_id)", copies="count(*)")
    )
    nodes = store(distinct_df.select("*", *named(node="monotonically_increasing_id()")))
    labelled = store(
        _assign_class_labels(nodes.rows, docs_df, likeness).drop("buckets")
    )
    nodes.discard()
    classes_df = labelled.rows.groupBy("label").agg(
        *named(
            class_id="min(first_id)",
            class_size="sum(copies)",
            first_digest="min(struct(first_id IS NULL, first_id, digest)).digest",
        )
    )
    class_lookup_df = join_skewed(
        labelled.rows.select("digest", "label"), classes_df, ["label"]
    )
    is_first = "doc_id <=> class_id AND digest = first_digest"
    return join_skewed(docs_df, class_lookup_df, ["digest"]).select(
        "*", *named(is_first=is_first)
    )


def find_near_duplicate_classes(
    docs_df: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id` (the smallest doc_id in the row's near-duplicate class) and `class_size`.

    Two texts are linked if 1 - word edit distance / longer word count meets the threshold. ASCII
    letters are compared case-insensitively, and words outside shared k-mers count as edits.

    Texts shorter than k words are linked only if their words are identical, so all null and empty
    texts form one class. Rows with a null or duplicate id are classified by text like any other;
    a class whose ids are all null has a null `class_id`.
    """
    corpus = Corpus(docs_df)
    return corpus.restore(
        _classify_documents(corpus, likeness), ["class_id", "class_size"]
    )


def drop_near_duplicates(
    docs_df: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per class: the one with the smallest id, breaking ties by lowest digest."""
    corpus = Corpus(docs_df)
    canonical_df = _classify_documents(corpus, likeness).filter("is_first")
    return corpus.restore(
        (
            canonical_df
            if corpus.has_unique_ids
            else canonical_df.dropDuplicates(["label"])
        ),
        [],
    )
