"""Checkpoints and snapshots of intermediate results that survive executor loss.

Data is written to the shared directory configured by `spark.checkpoint.dir`.
"""

from __future__ import annotations

import tempfile
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache, cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import BooleanType, StructField, StructType

from tallyhouse.functions import named
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.repeats import (
    RepeatedColumnMap,
    get_repeat_flag_columns,
    decode_repeated_values,
    encode_repeated_values,
)

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
WRITE = "write"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback shared directory for local mode, which is removed on process exit."""
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage, preserving partitioning and row order within each partition."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame materialized as Parquet by this run, with metrics observed during the write."""

    spark: SparkSession
    folder: str
    schema: StructType
    figures: Mapping[str, Any]
    repeats: RepeatedColumnMap = field(default_factory=dict)

    @cached_property
    def rows(self) -> DataFrame:
        """The written data. Unlike a checkpoint, it gives the planner accurate size statistics."""
        flag_fields = [
            StructField(name, BooleanType())
            for name in get_repeat_flag_columns(self.repeats)
        ]
        stored_df = self.spark.read.schema(
            StructType([*self.schema, *flag_fields])
        ).parquet(self.folder)
        if stored_df.columns == self.schema.names:
            return stored_df
        columns = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        return decode_repeated_values(stored_df, columns, self.repeats)

    @property
    def row_count(self) -> int:
        """The number of rows written."""
        return self.figures["row_count"]

    def discard(self) -> None:
        """Delete the snapshot's files. Call this only when nothing will read them again."""
        HadoopFileSystem(self.spark, self.folder).remove_own(self.folder)


def snapshot(
    df: DataFrame,
    metrics: Mapping[str, str] | None = None,
    *,
    under: str | None = None,
    sliced_by: str | None = None,
    options: Mapping[str, str] | None = None,
    repeats: RepeatedColumnMap | None = None,
) -> Snapshot:
    """Write `df` to a new subdirectory of `under`, which defaults to the shared directory.

    `metrics` maps names to SQL aggregates. The write tasks compute them, so they need no second
    pass and describe exactly the rows written. `options` are passed to the Parquet writer, and
    `repeats` specifies the columns to store only where they differ from their source column.
    """
    spark, repeats = df.sparkSession, repeats or {}
    output_dir = f"{under or get_shared_dir(spark)}/{WRITE}={uuid4().hex}"
    observation = Observation()
    observed_df = df.observe(
        observation, *named(row_count="count(*)", **(metrics or {}))
    )
    writer = encode_repeated_values(observed_df, repeats).write.options(
        **(options or {})
    )
    writer.parquet(output_dir, partitionBy=sliced_by)
    return Snapshot(spark, output_dir, df.schema, observation.get, repeats)
