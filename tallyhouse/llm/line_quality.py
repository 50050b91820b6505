"""Document quality scoring with a conditional random field that labels each line good or bad.

Labels are given per document and inherited by its lines. Some training sequences are spliced from
excerpts of two documents so that the model also learns quality transitions within a text.
"""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64

from tallyhouse.functions import named
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    hash_pairs,
    lengths_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from tallyhouse.llm.corpus import Corpus
from tallyhouse.llm.crf import LinearChainCRF, fit_crf
from tallyhouse.llm.tasks import Columns, map_chunks
from tallyhouse.llm.texts import Texts

MAX_EXAMPLES = 10_000
LINES_PER_EXCERPT = 16
SPLICE_EVERY = 3
L2_PENALTY = 0.3
SCORING_BYTES = 1 << 20

# Byte classes whose proportions are used as line features. The first matching class applies.
BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": string.whitespace.encode(),
    "stop": b".",
    "exclamation": b"!?",
    "pause": b",;:'\"()-",
    "symbol": bytes(range(0x80)),
    "continuation": bytes(range(0x80, 0xC0)),
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}
BYTE_CLASS_NAMES = list(BYTE_CLASSES)
BYTE_TO_CLASS = np.array(
    [
        next(i for i, name in enumerate(BYTE_CLASS_NAMES) if byte in BYTE_CLASSES[name])
        for byte in range(256)
    ]
)


def _is_duplicate_in_scope(hashes: np.ndarray, scopes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their scope."""
    codes = (
        pa.array(hash_pairs(scopes.astype(np.uint64), hashes))
        .dictionary_encode()
        .indices
    )
    return (np.bincount(codes) > 1)[codes]


def extract_line_features(
    column: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and character count of each line, and each text's line offsets."""
    lines, bounds = Texts.of(column).lines()
    sizes = np.diff(lines.bounds)
    text_ids = lengths_to_parent_indices(np.diff(bounds))
    classes = BYTE_TO_CLASS[lines.data]
    class_counts = np.bincount(
        lengths_to_parent_indices(sizes) * len(BYTE_CLASS_NAMES) + classes,
        minlength=len(lines) * len(BYTE_CLASS_NAMES),
    )
    class_counts = class_counts.reshape(len(lines), len(BYTE_CLASS_NAMES))
    classes = np.append(classes, -1)
    first_class = np.where(sizes > 0, classes[lines.bounds[:-1]], -1)
    last_class = np.where(sizes > 0, classes[lines.bounds[1:] - 1], -1)

    words = lines.words
    hashes = lines.words.hashes()
    word_line_ids = lines.words.owners
    word_text_ids = text_ids[word_line_ids]
    text_word_counts = segment_sums(words.counts, bounds)[text_ids]
    positions = np.arange(len(words)) - words.bounds[bounds[word_text_ids]]
    previous, second_previous = (
        np.roll(hashes, lag) * (positions >= lag) for lag in (1, 2)
    )
    trigrams = hash_pairs(hash_pairs(second_previous, previous), hashes)
    word_flags = (
        words.ends - words.starts <= 3,
        hashes == previous,
        _is_duplicate_in_scope(hashes, word_line_ids),
        _is_duplicate_in_scope(trigrams, word_text_ids),
    )
    features = np.column_stack(
        (
            np.ones(len(lines)),
            np.sqrt(class_counts / np.maximum(sizes, 1)[:, None]),
            first_class == BYTE_CLASS_NAMES.index("upper"),
            last_class == BYTE_CLASS_NAMES.index("stop"),
            _is_duplicate_in_scope(lines.codes().astype(np.uint64), text_ids)
            & (words.counts > 0),
            *(
                segment_sums(flag, words.bounds) / np.maximum(words.counts, 1)
                for flag in word_flags
            ),
            np.log1p(sizes / np.maximum(words.counts, 1)) / 2,
            *(1 / np.sqrt(1 + count) for count in (words.counts, text_word_counts)),
        )
    )
    return (
        features,
        sizes - class_counts[:, BYTE_CLASS_NAMES.index("continuation")],
        bounds,
    )


def _extract_excerpt_features(chunk: pa.RecordBatch) -> Columns:
    """Split documents into excerpts of up to LINES_PER_EXCERPT lines and return their features.

    `number` is the index of the excerpt within its document.
    """
    features, _, bounds = extract_line_features(chunk["text"])
    excerpt_counts = -(-np.diff(bounds) // LINES_PER_EXCERPT)
    rows = lengths_to_parent_indices(excerpt_counts)
    excerpt_indices = concat_ranges(np.zeros_like(excerpt_counts), excerpt_counts)
    offsets = (
        np.append(bounds[rows] + excerpt_indices * LINES_PER_EXCERPT, bounds[-1])
        * features.shape[1]
    )
    return {
        **{name: chunk[name].take(rows) for name in ("lot", "label")},
        "number": excerpt_indices,
        "features": pa.ListArray.from_arrays(offsets, features.ravel()),
    }


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> LinearChainCRF:
    """Fit a line quality model to `labels`, which map `doc_id` to a `quality` of 0 or 1.

    Training uses a seeded sample of at most `max_examples` labelled ids, and at most `max_examples`
    excerpts of LINES_PER_EXCERPT lines from their texts, preferring earlier excerpts. This bounds
    the data that is broadcast and collected. Labels that are null, not 0 or 1, conflicting or
    missing an id are ignored. With no training examples, every line scores 0.5.
    """
    docs_df = Corpus(docs).rows
    sample_df = (
        labels.select(
            *named(doc_id="CAST(doc_id AS long)", label="CAST(quality AS long)")
        )
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named(label="min(label)", agreed="min(label) = max(label)"))
        .filter("agreed")
        .join(docs_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(seed), "doc_id"))
        .limit(max_examples)
    )
    labelled_df = docs_df.join(broadcast(sample_df), "doc_id").select(
        "text", "label", *named(lot=f"xxhash64({seed}, doc_id, text)")
    )
    schema = "lot long, label long, number long, features array<double>"
    excerpts_df = (
        map_chunks(labelled_df, _extract_excerpt_features, schema)
        .orderBy("number", "lot")
        .limit(max_examples)
    )
    excerpts = excerpts_df.toArrow()

    num_features = extract_line_features(pa.array([""]))[0].shape[1]
    feature_lists = excerpts["features"].combine_chunks()
    lengths = feature_lists.value_lengths().to_numpy() // num_features
    sequence_bounds = np.delete(lengths_to_offsets(lengths), slice(1, -1, SPLICE_EVERY))
    features = feature_lists.flatten().to_numpy().reshape(-1, num_features)
    return fit_crf(
        features,
        sequence_bounds,
        np.repeat(excerpts["label"].to_numpy(), lengths),
        L2_PENALTY,
    )


def _score_chunk(model: LinearChainCRF, chunk: pa.RecordBatch) -> Columns:
    features, char_counts, bounds = extract_line_features(chunk["text"])
    marginals = model.marginals(features, bounds)
    text_ids = lengths_to_parent_indices(np.diff(bounds))
    weights = np.where(segment_sums(char_counts, bounds)[text_ids] > 0, char_counts, 1)
    return {
        "score": np.bincount(text_ids, weights * marginals)
        / np.bincount(text_ids, weights),
        "line_scores": pa.ListArray.from_arrays(bounds, marginals),
    }


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add `line_scores`, each line's probability of being good, and their length-weighted `score`.

    `score` is a weighted mean that depends only on the text, and no shuffle is needed. A null or
    empty text is treated as one empty line. If all lines are empty, they are weighted equally.
    """
    schema = "score double, line_scores array<double>"
    return Corpus(docs).annotate(
        partial(_score_chunk, model), schema, chunk_bytes=SCORING_BYTES
    )
