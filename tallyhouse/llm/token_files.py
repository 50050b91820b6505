"""Store a corpus as entropy-coded token ids, in files that are written and read in parallel.

    frequencies.bin   frequency table shared by all blocks, computed over the whole corpus
    part-*.rans       blocks, sorted by doc_id within and across the numbered files
    index/            Parquet: each block's file, byte range, doc_id range and token count

A block consists of a header (magic bytes, document count, CRC-32 of the body), each document's id
and length, and one `rans` stream. Every task attempt writes to a unique file name, and readers only
open files listed in the index, which Spark commits. Failed or retried tasks are therefore safe.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import named
from tallyhouse.llm import rans
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.corpus import Corpus
from tallyhouse.llm.rans import CorruptDataError, FrequencyTable
from tallyhouse.llm.tasks import (
    Columns,
    iter_rows,
    resolve_file_system,
    map_batches,
    iter_text_chunks,
)
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.tokenizer import ENCODE_BATCH_BYTES, ID_DTYPE, Tokenizer
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.scratch import checkpoint

FREQUENCY_TABLE_FILE = "frequencies.bin"
INDEX_FOLDER = "index"
FILE_BYTES = 24 << 20
BLOCKS_PER_TASK = 8

BLOCK_MAGIC = b"rANS"
BLOCK_HEADER = struct.Struct("<4sII")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "<u4"), ("n_tokens", "<u4")])

RAW_BLOCKS_SCHEMA = "part int, documents binary, id_type string, ids binary"
INDEX_SCHEMA = (
    "part int, file string, position long, size long,"
    " first_doc_id long, last_doc_id long, n_tokens long"
)
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, tokens binary"


def _tokenize_partition(
    tokenizer: Tokenizer, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Tokenize a partition into RAW_BLOCKS_SCHEMA rows, using the smallest dtype that fits."""
    for chunk in iter_text_chunks(batches, block_bytes):
        ids, offsets = tokenizer.encode(chunk["text"])
        documents = np.empty(len(chunk), DOCUMENT_DTYPE)
        documents["doc_id"] = chunk["doc_id"].fill_null(0)
        documents["has_id"], documents["n_tokens"] = chunk[
            "doc_id"
        ].is_valid(), np.diff(offsets)
        downcast_ids = ids.astype(np.min_scalar_type(ids.max()))
        yield {
            "part": [TaskContext.get().partitionId()],
            "documents": [documents.tobytes()],
            "id_type": [downcast_ids.dtype.str],
            "ids": [downcast_ids.tobytes()],
        }


def _count_ids(blocks_df: DataFrame) -> np.ndarray:
    """Count occurrences of each token id. The collected result is bounded by vocabulary size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(0, np.int64)
        for block in iter_rows(batches):
            ids = np.frombuffer(block["ids"], block["id_type"])
            counts = np.bincount(ids, minlength=len(total))
            counts[: len(total)] += total
            total = counts
        yield {"id": np.flatnonzero(total), "n": total[total > 0]}

    totals = dict(
        map_batches(blocks_df, count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .collect()
    )
    return np.array(
        [totals.get(token, 0) for token in range(max(totals, default=0) + 1)]
    )


def _encode_block(
    documents: np.ndarray, ids: np.ndarray, table: FrequencyTable
) -> bytes:
    body = documents.tobytes() + rans.encode(ids, table)
    return BLOCK_HEADER.pack(BLOCK_MAGIC, len(documents), zlib.crc32(body)) + body


def _parse_block(block: bytes) -> tuple[np.ndarray, bytes]:
    """Validate a block and return its document metadata and rANS stream."""
    magic, doc_count, checksum = BLOCK_HEADER.unpack_from(block)
    body = block[BLOCK_HEADER.size :]
    if magic != BLOCK_MAGIC or zlib.crc32(body) != checksum:
        raise CorruptDataError("a block does not match its checksum")
    return (
        np.frombuffer(body, DOCUMENT_DTYPE, doc_count),
        body[doc_count * DOCUMENT_DTYPE.itemsize :],
    )


def _write_partition(
    folder: str, table: FrequencyTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Write a partition's file and yield an index entry for each block."""
    fs, path = resolve_file_system(folder)
    for part, blocks in groupby(iter_rows(batches), itemgetter("part")):
        file_name = f"part-{part:07d}-{uuid4().hex}.rans"
        with fs.open_output_stream(f"{path}/{file_name}") as file:
            for block in blocks:
                documents, position = (
                    np.frombuffer(block["documents"], DOCUMENT_DTYPE),
                    file.tell(),
                )
                ids = np.frombuffer(block["ids"], block["id_type"])
                file.write(_encode_block(documents, ids, table))
                block_doc_ids = documents["doc_id"][
                    documents["has_id"] > 0
                ].tolist() or [None]
                yield {
                    "part": [part],
                    "file": [file_name],
                    "position": [position],
                    "size": [file.tell() - position],
                    "first_doc_id": block_doc_ids[:1],
                    "last_doc_id": block_doc_ids[-1:],
                    "n_tokens": [len(ids)],
                }


def write_tokens(
    docs_df: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    *,
    file_bytes: int = FILE_BYTES,
    block_bytes: int = ENCODE_BATCH_BYTES,
) -> None:
    """Write the token ids of all documents to a new `folder`, which all executors must access.

    Files and blocks contain whole documents, covering about `file_bytes` and `block_bytes` of text
    respectively. A null or empty text is encoded as just the end id. Every row is written: null
    doc_ids sort last, and ties on doc_id are broken by a hash of the text.
    """
    corpus = Corpus(docs_df)
    texts_df = corpus.rows.select("doc_id", "text", *named(tie="xxhash64(text)"))
    sort_keys = [texts_df.doc_id.asc_nulls_last(), texts_df.tie]
    num_files = max(1, math.ceil(corpus.n_bytes / file_bytes))
    sorted_df = texts_df.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    tokenize = partial(_tokenize_partition, tokenizer, block_bytes)
    blocks_df = checkpoint(map_batches(sorted_df, tokenize, RAW_BLOCKS_SCHEMA))

    table = FrequencyTable.from_counts(_count_ids(blocks_df))
    HadoopFileSystem(corpus.spark, folder).create_bytes(
        f"{folder}/{FREQUENCY_TABLE_FILE}", table.to_bytes()
    )
    index_df = map_batches(
        blocks_df, partial(_write_partition, folder, table), INDEX_SCHEMA
    )
    index_df.write.parquet(f"{folder}/{INDEX_FOLDER}")


def _add_start_offsets(index_df: DataFrame) -> DataFrame:
    """Add each block's global token offset. The unpartitioned window sees only one row per file."""
    prefix_sum = "sum(n_tokens) OVER ({}) - n_tokens"
    part_totals_df = index_df.groupBy("part").agg(*named(n_tokens="sum(n_tokens)"))
    part_starts_df = part_totals_df.select(
        "part", *named(part_start=prefix_sum.format("ORDER BY part"))
    )
    start_expr = "part_start + " + prefix_sum.format(
        "PARTITION BY part ORDER BY position"
    )
    return index_df.join(part_starts_df, "part").select("*", *named(start=start_expr))


def _read_blocks(
    folder: str,
    table: FrequencyTable,
    doc_ids: tuple[int, int] | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    fs, path = resolve_file_system(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            documents, stream = _parse_block(
                file.read_at(entry["size"], entry["position"])
            )
        offsets = lengths_to_offsets(documents["n_tokens"])
        if doc_ids:
            block_doc_ids = documents["doc_id"][documents["has_id"] > 0]
            start = block_doc_ids.searchsorted(doc_ids[0])
            end = block_doc_ids.searchsorted(doc_ids[1], "right")
            documents = documents[start:end]
            offsets = offsets[start : max(start, end) + 1]
        ids = rans.decode(stream, table, int(offsets[0]), int(offsets[-1]))
        tokens = Texts(ids.view(np.uint8), (offsets - offsets[0]) * ID_DTYPE.itemsize)
        yield {
            "doc_id": pa.array(documents["doc_id"], mask=documents["has_id"] == 0),
            "start": entry["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "tokens": tokens.to_arrow(),
        }


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read a folder as DOCUMENTS_SCHEMA rows, optionally limited to the inclusive `doc_ids` range.

    `tokens` holds a document's token ids as little-endian unsigned 32-bit integers, and `start` is
    the number of tokens in all preceding documents. A corrupt block fails with CorruptDataError.
    """
    table = FrequencyTable.from_bytes(
        HadoopFileSystem(spark, folder).read_bytes(f"{folder}/{FREQUENCY_TABLE_FILE}")
    )
    index_df = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/{INDEX_FOLDER}")
    predicate = (
        "last_doc_id >= {} AND first_doc_id <= {}".format(*doc_ids)
        if doc_ids
        else "true"
    )
    num_blocks = max(index_df.filter(predicate).count(), 1)
    num_tasks = max(
        min(num_blocks, spark.sparkContext.defaultParallelism),
        num_blocks // BLOCKS_PER_TASK,
    )
    blocks_df = _add_start_offsets(index_df).filter(predicate).repartition(num_tasks)
    return map_batches(
        blocks_df, partial(_read_blocks, folder, table, doc_ids), DOCUMENTS_SCHEMA
    )
