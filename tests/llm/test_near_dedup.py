"""Tests for MinHash sketches, edit distance alignment and near-duplicate clustering."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import components, near_dedup
from tallyhouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from tallyhouse.llm.order_minhash import (
    ShingledTexts,
    compute_sketches,
    within_edit_distance,
)
from tallyhouse.llm.tasks import store
from tallyhouse.operators.graph import connected_components
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    apply_random_edits,
    generate_text,
    split_words,
)
from tests.rows import to_multiset


def make_shingles(texts, k=5):
    return ShingledTexts.of(pa.array(texts, pa.string()), k)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@given(
    st.lists(
        st.tuples(*[st.text("abc", min_size=1, max_size=12)] * 2, st.integers(0, 9))
    )
)
def test_banded_edit_distance_matches_full_computation(cases):
    left, right = (
        make_shingles([" ".join(case[side]) for case in cases], k=1) for side in (0, 1)
    )
    is_within_limit = within_edit_distance(
        left, right, np.array([max_edits for _, _, max_edits in cases], np.int64)
    )
    assert is_within_limit.tolist() == [
        edit_distance(a, b) <= max_edits for a, b, max_edits in cases
    ]


def test_sketches_are_sensitive_to_order_and_repetition():
    first = generate_text(1, 400)
    second = generate_text(2, 400)
    texts = [f"{first} {second}", f"{second} {first}", f"{first} {second} " * 2]
    original, swapped, doubled = compute_sketches(make_shingles(texts), 2000, 2, seed=0)
    assert abs((original == swapped).mean() - 1 / 2) < 0.05
    assert abs((original == doubled).mean() - 1 / 4) < 0.05


def test_connected_components_merges_chains_across_partitions(frame, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_PART", 60)
    edges_df = frame("src long, dst long", *((node, node + 3) for node in range(200)))
    components_df = connected_components(edges_df, components.leaders_by_part)
    assert to_multiset(components_df, "node", "component") == to_multiset(
        (node, node % 3) for node in range(203)
    )


def is_near_duplicate(left, right):
    def mask_unshared_words(words, other_words, sentinel):
        other_shingles = {
            tuple(other_words[pos : pos + 5]) for pos in range(len(other_words) - 4)
        }
        starts = [
            pos
            for pos in range(len(words) - 4)
            if tuple(words[pos : pos + 5]) in other_shingles
        ]
        covered = {pos + offset for pos in starts for offset in range(5)}
        return [word if pos in covered else sentinel for pos, word in enumerate(words)]

    masked_left = mask_unshared_words(left, right, 1)
    masked_right = mask_unshared_words(right, left, 2)
    max_edits = max(len(left), len(right)) // 5
    return (
        masked_left.count(1) <= max_edits
        and edit_distance(masked_left, masked_right) <= max_edits
    )


def test_classes_match_brute_force_connected_components(documents):
    chain = [generate_text(0, 50)]
    while len(chain) < 12:
        chain.append(apply_random_edits(chain[-1], len(chain), 3))
    borderline = [
        apply_random_edits(generate_text(1, 50), seed, 4) for seed in range(40)
    ]
    reordered = [
        f"{generate_text(2, 25)} {generate_text(3, 25)}",
        f"{generate_text(3, 25)} {generate_text(2, 25)}",
    ]
    padded = [
        f"{generate_text(10 + n, n)} {generate_text(4, 45)} {generate_text(30 + n, 9 - n)}"
        for n in (0, 2, 5, 8, 9)
    ]
    texts = [*borderline, *chain, *reordered, *padded, chain[3]]

    class_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if class_ids[a] != class_ids[b] and is_near_duplicate(
            split_words(texts[a]), split_words(texts[b])
        ):
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    classes_df = find_near_duplicate_classes(
        documents(enumerate(texts)), SimilarityConfig(sketches=128)
    )
    assert to_multiset(classes_df, "doc_id", "class_id", "class_size") == to_multiset(
        (doc_id, class_id, class_ids.count(class_id))
        for doc_id, class_id in enumerate(class_ids)
    )


def test_boilerplate_and_large_classes_avoid_all_pairs_comparison(
    documents, monkeypatch
):
    pair_counts = []
    original_links = near_dedup._links

    def spy_links(pairs, *args):
        pair_counts.append(pairs.count())
        return original_links(pairs, *args)

    monkeypatch.setattr(near_dedup, "_links", spy_links)
    boilerplate = [
        (n, f"{generate_text(0, 70)} {generate_text(n, 30)}") for n in range(1, 301)
    ]
    near_duplicates = [
        (n, apply_random_edits(generate_text(-1000, 100), n, 2))
        for n in range(301, 601)
    ]
    class_sizes = to_multiset(
        find_near_duplicate_classes(documents(boilerplate + near_duplicates)),
        "class_id",
    )
    assert class_sizes == {**{(n,): 1 for n in range(1, 301)}, (301,): 300}
    assert sum(pair_counts) < 10 * len(near_duplicates)


def test_near_misses_are_compared_only_with_class_members_sharing_rare_words(
    documents, monkeypatch
):
    pair_counts = []
    original_links = near_dedup._links

    def spy_links(pairs, *args):
        materialised = store(pairs)
        pair_counts.append(materialised.row_count)
        return original_links(materialised.rows, *args)

    def make_variant(seed, *changed_segments):
        segments = (
            generate_text(3 * seed + i if i in changed_segments else i, 12)
            for i in range(3)
        )
        return " ".join([generate_text(1000, 64), *segments])

    monkeypatch.setattr(near_dedup, "_links", spy_links)
    near_duplicates = [f"{make_variant(0)} own{n}" for n in range(400)]
    near_duplicates += [
        make_variant(seed, i) for seed in range(1, 31) for i in range(3)
    ]
    near_duplicates += [make_variant(31, 0), make_variant(31, 0, 1)]
    near_misses = [make_variant(seed, 0, 1, 2) for seed in range(1, 31)]
    class_sizes = to_multiset(
        find_near_duplicate_classes(
            documents(enumerate(near_misses + near_duplicates))
        ),
        "class_id",
    )
    assert class_sizes == {**{(n,): 1 for n in range(30)}, (30,): len(near_duplicates)}
    assert sum(pair_counts) < len(near_misses) * len(near_duplicates) / 2


def test_large_bucket_outliers_stay_connected(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "TRIAL_ROUNDS", 0)
    monkeypatch.setattr(near_dedup, "LARGE_BUCKET", 1)
    words = split_words(generate_text(0, 160))
    chain = [" ".join(words[start : start + 100]) for start in range(0, 60, 6)]
    classes_df = find_near_duplicate_classes(
        documents(enumerate([*chain, generate_text(1, 100)]))
    )
    assert to_multiset(classes_df, "class_id") == {(0,): 10, (10,): 1}


def test_keeps_exactly_one_row_per_class(documents):
    rows = [*EDGE_CASE_ROWS, (8, LONG_TEXT), (7, apply_random_edits(LONG_TEXT, 0, 200))]
    rows += [(9, "WORD\n"), (10, "word 2")]
    docs = documents(rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df, "doc_id") == to_multiset(
        (n,) for n in (None, -(2**63), 0, 1, 4, 5, 6, 7, 10)
    )
