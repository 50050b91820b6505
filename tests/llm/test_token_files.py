"""Tests for tokenization, entropy coding and token files. All file corruption is simulated."""

from __future__ import annotations

import json
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tallyhouse.llm import rans, tokenizer
from tallyhouse.llm.token_files import read_tokens, write_tokens
from tallyhouse.llm.tokenizer import Tokenizer
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_overlapping_documents,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'<aZ1é語Σ́\xa0\x85 　\x1c",
    "'s",
    "  ",
    "\n\n",
    "<|endoftext|>",
]


@cache
def plain(definition):
    return tokenizers.Tokenizer.from_str(definition)


def encode_with_reference_tokenizer(coder, text):
    return [
        *plain(coder.definition).encode(text or "", add_special_tokens=False).ids,
        coder.end_id,
    ]


def assert_matches_reference_tokenizer(coder, texts):
    ids, offsets = coder.encode(pa.array(texts, pa.string()))
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        encode_with_reference_tokenizer(coder, text) for text in texts
    ]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def coder(request):
    return Tokenizer.load(request.param, end_id=2)


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=8,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(coder, texts):
    assert_matches_reference_tokenizer(coder, texts)


def test_word_cache_eviction_preserves_token_ids(coder, monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_BYTES", 2000)
    for seed in range(5):
        assert_matches_reference_tokenizer(
            coder, [generate_text(seed, 300, vocabulary=500)]
        )


def test_tokenizer_with_cross_word_merges_encodes_whole_texts():
    definition = json.loads(Tokenizer.load("byte_bpe_50k.json", 0).definition)
    definition["pre_tokenizer"].update(use_regex=False, add_prefix_space=True)
    assert_matches_reference_tokenizer(
        Tokenizer(json.dumps(definition), 0), ["a\n\nb, c.", "", "d"]
    )


@pytest.mark.parametrize("count", [0, 1, 513, 1_200_001])
def test_rans_round_trips_and_compresses_close_to_entropy(count):
    ids = np.random.default_rng(count).zipf(1.3, count) % 70_000
    counts = np.bincount(ids, minlength=1)
    table = rans.FrequencyTable.from_counts(counts)
    stream = rans.encode(ids, table)
    assert np.array_equal(rans.decode(stream, table), ids)
    assert len(stream) < 1.03 * -np.log2(counts[ids] / count).sum() / 8 + 64


def test_corrupt_segment_is_detected_and_other_segments_still_decode():
    ids = np.random.default_rng(0).integers(0, 50, 600_000)
    table = rans.FrequencyTable.from_counts(np.bincount(ids))
    stream = bytearray(rans.encode(ids, table))
    stream[len(stream) // 3] ^= 1
    with pytest.raises(rans.CorruptDataError):
        rans.decode(bytes(stream), table)
    assert np.array_equal(
        rans.decode(bytes(stream), table, 550_000, 550_010), ids[550_000:550_010]
    )


def test_rans_rejects_token_with_zero_frequency():
    with pytest.raises(ValueError, match="missing"):
        rans.encode(np.array([1]), rans.FrequencyTable.from_counts(np.array([5, 0, 5])))


def test_token_files_round_trip_in_order_and_detect_corruption(
    spark, documents, tmp_path
):
    coder = Tokenizer.load("word_bpe_49k.json", end_id=2)
    output_dir = str(tmp_path / "tokens")
    rows = [*EDGE_CASE_ROWS, *generate_overlapping_documents(2, 60), (7, LONG_TEXT)]
    write_tokens(
        documents(rows), output_dir, coder, file_bytes=100_000, block_bytes=1500
    )
    (tmp_path / "tokens" / "part-0000000-lost-attempt.rans").write_bytes(
        b"half a block"
    )

    stored_rows = sorted(
        read_tokens(spark, output_dir).collect(), key=lambda row: row.start
    )
    actual = [
        (row.doc_id, np.frombuffer(row.tokens, "<u4").tolist()) for row in stored_rows
    ]
    expected = [
        (doc_id, encode_with_reference_tokenizer(coder, text)) for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert actual == sorted(actual, key=lambda row: (row[0] is None, row[0]))
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    filtered_rows = sorted(
        read_tokens(spark, output_dir, (4, 5000)).collect(), key=lambda row: row.start
    )
    assert filtered_rows == [
        row for row in stored_rows if 4 <= (row.doc_id or 0) <= 5000
    ]

    corrupt_file = max((tmp_path / "tokens").glob("*.rans"))
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-3] + b"bad")
    with pytest.raises(PythonException, match="checksum"):
        read_tokens(spark, output_dir).collect()
