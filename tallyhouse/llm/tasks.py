"""Helpers for running this package's functions in Spark tasks on size-bounded Arrow data."""

from __future__ import annotations

import ctypes
import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_run_offsets,
)
from tallyhouse.session import using_settings
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.scratch import Snapshot, new_scratch_path, snapshot

Columns = Mapping[str, Any]

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 18
STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: an executor holds several off-heap copies of each one.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_shipped_contexts: WeakSet = WeakSet()
_ship_lock = threading.Lock()
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        HadoopFileSystem(spark, path).create_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a shared directory given as a URI or mount path."""
    return FileSystem.from_uri(
        folder if ":/" in folder else Path(folder).absolute().as_uri()
    )


def store(df: DataFrame, **metrics: str) -> Snapshot:
    """Materialize `df` as a snapshot and eagerly clean up its shuffle files."""
    with using_settings(df.sparkSession, STORE_SETTINGS):
        return snapshot(df, metrics)


def release_memory() -> None:
    """Return unused allocator memory to the operating system.

    Arrow and NumPy both retain freed memory, and Spark reuses its Python workers. Without this, a
    worker would hold on to each library's peak allocation from all earlier stages.
    """
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(ctypes.c_size_t(0))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `size` bytes of `text`, exceeding it by at most one row."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(find_run_offsets(offsets // size)):
            yield batch.slice(start, end - start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield rows as dicts, one at a time. Intended for a few large rows that hold blocks."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def unnest(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into (parent row indices, elements). Null lists count as empty."""
    return (
        lengths_to_parent_indices(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def concat_rows(*parts: Columns) -> Columns:
    """Union `parts` by column name, filling missing columns with nulls."""
    table = pa.concat_tables(map(pa.table, parts), promote_options="permissive")
    return dict(zip(table.column_names, table.columns))


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def as_arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema to an Arrow schema."""
    return to_arrow_schema(_to_struct_type(schema))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings from column name to values."""
    ship_library(df.sparkSession)
    arrow_schema = as_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, arrow_schema).to_batches()
        release_memory()

    return df.mapInArrow(process_partition, _to_struct_type(schema))


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each size-bounded chunk of `df`, which must have a `text` column."""
    return map_batches(
        df, lambda batches: map(func, iter_text_chunks(batches, size)), schema
    )


def _apply_to_groups(
    func: Callable[..., Columns], schema: pa.Schema, *groups: pa.Table
) -> pa.Table:
    table = pa.table(func(*groups), schema)
    release_memory()
    return table


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `keys` and apply `func` to each group. Callers must ensure groups fit in memory."""
    ship_library(df.sparkSession)
    arrow_schema = as_arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: _apply_to_groups(func, arrow_schema, group), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Cogroup `left` and `right` by `key` and apply `func` to each pair, as in `map_groups`."""
    ship_library(left.sparkSession)
    arrow_schema = as_arrow_schema(schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: _apply_to_groups(func, arrow_schema, lhs, rhs), schema
    )
