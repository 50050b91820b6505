"""Synthetic documents for the tests."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "id tie others group label digest node size copies start shard kept score SCORE_2 n_words runs"
).split() + ["odd.name"]


def split_words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate `num_words` random words, some containing non-ASCII characters."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(f"{'wéж語'[word_id % 4]}{word_id}" for word_id in word_ids)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply `num_edits` random word substitutions, deletions or insertions to the text."""
    rng = random.Random(seed)
    words = split_words(text)
    for edit_index in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = f"new{seed}x{edit_index}"
        words[pos : pos + 1] = rng.choice([[new_word], [], [new_word, words[pos]]])
    return " ".join(words)


def generate_overlapping_documents(seed: int, num_docs: int) -> list[tuple[int, str]]:
    """Generate documents that mix random words with overlapping excerpts of shared passages."""
    rng = random.Random(seed)
    passages = [split_words(generate_text(-n, 40)) for n in range(1, 4)] + [
        ["la"] * 40,
        ["a", "b", "c"] * 13,
    ]

    def generate_segment() -> list[str]:
        if rng.random() < 0.3:
            return split_words(
                generate_text(rng.random(), rng.randrange(6), vocabulary=3)
            )
        start = rng.randrange(25)
        return rng.choice(passages)[start : start + rng.randrange(4, 30)]

    def generate_document() -> str:
        words = [
            word for _ in range(rng.randrange(1, 5)) for word in generate_segment()
        ]
        return "".join(word + rng.choice("         \n") for word in words)

    return [
        (doc_id, generate_document())
        for doc_id in rng.sample(range(100, 10_000), num_docs)
    ]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "word"),
    (5, "no\xa0break or\x1cseparator \x00 😀 İstanbul\r\n\n\n#*$%&|<>"),
    (None, None),
    (None, generate_text(1, 70)),
    (None, generate_text(2, 70)),
    (0, generate_text(2, 70)),
    (6, generate_text(3, 70)),
    (6, generate_text(3, 70)),
    (6, generate_text(4, 70)),
    (-(2**63), generate_text(4, 70)),
    (2**63 - 1, f"{generate_text(3, 70)} {'x' * 3000}"),
]
LONG_TEXT = generate_text(5, 60_000)
