"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place deletes the old data before the new data exists. Instead,
each change is written to a new directory and committed with a small, numbered JSON manifest that
lists the table's directories. A job that fails before the commit leaves the table unchanged, and
existing DataFrames keep reading their original version. Concurrent writers to the same table are
not supported.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from math import ceil
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.merge import conform_to_schema, union_all, upsert
from tallyhouse.schemas import TEXT, TableSpec, to_ddl
from tallyhouse.session import create_summary_df
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.repeats import (
    RepeatedColumnMap,
    get_repeat_flag_columns,
    decode_repeated_values,
)
from tallyhouse.sources.scratch import WRITE, Snapshot, snapshot

CommitMetadata = Mapping[str, Any]

# Spark's partition directory name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Up to this many partitions, writing one file per task and partition is cheaper than a shuffle.
SMALL_PARTITION_COUNT = 8
# The threshold for bulk writes, where each task has many rows per partition. Sized to cover a
# quarter of daily partitions.
BULK_PARTITION_COUNT = 100
# With one open writer per partition, tasks skip a sort that could spill all their rows to disk.
MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Partitions of at least this size are worth a separate scan, with about TASK_BYTES per task.
OWN_SCAN_BYTES = 1 << 20
TASK_BYTES = 48 << 20

PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "6",
    # Pages are compressed independently, so larger pages compress better.
    "parquet.page.row.count.limit": "100000",
    # Limit memory usage per open file.
    "parquet.dictionary.page.size": str(128 << 10),
}


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version. `marks` holds job metadata committed with the data."""

    number: int
    columns: Mapping[str, str]
    sliced_by: str | None
    folders: list[str] = field(default_factory=list)
    marks: CommitMetadata = field(default_factory=dict)
    repeats: RepeatedColumnMap = field(default_factory=dict)


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


class Table:
    """A versioned table. Writes accept a DataFrame or a previously staged and validated snapshot."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self._files = HadoopFileSystem(spark, folder)
        self._data = f"{folder}/data"
        self._versions = f"{folder}/versions"
        self._seen = TableVersion(0, dict(spec.columns), spec.sliced_by)

    def current(self) -> TableVersion:
        """Return the latest version, or version 0 if the table does not exist."""
        # Version numbers are contiguous, so exponential search finds the latest without a listing.
        number, step = self._seen.number, 1
        while step:
            if self._files.exists(self._version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._seen.number:
            self._seen = TableVersion(
                **json.loads(self._files.read_text(self._version_file(number)))
            )
        return self._seen

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self.current().number > 0

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a commit metadata value, such as the last delivery or batch applied."""
        return self.current().marks.get(name, default)

    def set_marks(self, metadata: CommitMetadata) -> None:
        """Commit metadata without changing the data."""
        self._publish(self.current().folders, metadata)

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions."""
        version = self.current()
        folders = self._within(version.folders, partitions)
        if not folders:
            return create_summary_df(self.spark, [], to_ddl(version.columns))
        paths = [f"{self._data}/{folder}" for folder in folders]
        reader = self.spark.read
        columns = {**version.columns, **get_repeat_flag_columns(version.repeats)}
        if version.sliced_by:
            # Partition discovery treats each write's directory as an extra partition level.
            reader = reader.option("basePath", self._data)
            columns = {**columns, WRITE: TEXT}
        stored_df = reader.schema(to_ddl(columns)).parquet(*paths)
        return decode_repeated_values(stored_df, version.columns, version.repeats)

    def read_apart(self, partitions: Iterable[Any]) -> DataFrame:
        """Like `read`, but scan each large partition separately, in as few tasks as its size allows.

        Spark assigns files to tasks by size, so each task would otherwise read part of every
        partition. Partial aggregation by partition and key would then combine few rows, and most of
        the input would be shuffled.
        """
        folders = self.current().folders

        def get_partition_size(value: Any) -> int:
            partition_folders = self._within(folders, [value])
            return sum(
                self._files.size(f"{self._data}/{folder}")
                for folder in partition_folders
            )

        sizes = {
            value: size_bytes
            for value in partitions
            if (size_bytes := get_partition_size(value))
        }
        # Always read the smallest normally: Spark runs a union of single-task scans as one task.
        candidates = sorted(sizes, key=sizes.get, reverse=True)[:-1][
            :BULK_PARTITION_COUNT
        ]
        large_partitions = [
            value for value in candidates if sizes[value] >= OWN_SCAN_BYTES
        ]
        scans = [
            self.read([value]).coalesce(ceil(sizes[value] / TASK_BYTES))
            for value in large_partitions
        ]
        remaining_partitions = [
            value for value in sizes if value not in large_partitions
        ]
        return union_all([*scans, self.read(remaining_partitions)])

    def slices_of(self, df: DataFrame) -> list[Any]:
        """Collect the distinct partition values in `df`.

        Partitions are days or buckets, so the list stays small at any data volume.
        """
        return [row[0] for row in df.select(self.spec.sliced_by).distinct().collect()]

    def unused_folders(self) -> list[str]:
        """List directories of superseded or uncommitted writes, for an external retention job."""
        referenced = set(self.current().folders)
        partitioned_writes = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        candidates = []
        for write_dir in self._files.entries(self._data):
            if write_dir.name in partitioned_writes:
                partition_dirs = self._files.entries(f"{self._data}/{write_dir.name}")
                candidates += [
                    f"{write_dir.name}/{entry.name}" for entry in partition_dirs
                ]
            else:
                candidates.append(write_dir.name)
        return [
            f"{self._data}/{folder}"
            for folder in candidates
            if folder not in referenced
        ]

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish([], None)

    def draft(
        self,
        df: DataFrame,
        metrics: Mapping[str, str] | None = None,
        *,
        slice_count: int | None = None,
        bulk: bool = False,
    ) -> Snapshot:
        """Stage `df` in the table's layout without making it visible to readers.

        The data is rebalanced by the partition column unless `slice_count` shows that it spans only
        a few partitions. This produces few files per partition while still splitting very large
        partitions across tasks. A `bulk` write, such as a whole month, skips the shuffle for up to
        BULK_PARTITION_COUNT partitions and sets MAX_WRITERS_CONFIG_KEY on the session if unset.
        """
        conformed_df = conform_to_schema(df, self.spec.columns)
        partition_column = self.spec.sliced_by
        rebalance_threshold = BULK_PARTITION_COUNT if bulk else SMALL_PARTITION_COUNT
        if partition_column and (
            slice_count is None or slice_count > rebalance_threshold
        ):
            conformed_df = conformed_df.hint("rebalance", partition_column)
        if bulk and self.spark.conf.get(MAX_WRITERS_CONFIG_KEY, None) is None:
            # Never reset this setting: a concurrent write planned without a sort would fail.
            self.spark.conf.set(MAX_WRITERS_CONFIG_KEY, BULK_PARTITION_COUNT + 1)
        return snapshot(
            conformed_df,
            metrics,
            under=self._data,
            sliced_by=partition_column,
            options=PARQUET_OPTIONS,
            repeats=self.spec.repeats,
        )

    def replace(
        self,
        data: DataFrame | Snapshot,
        metadata: CommitMetadata | None = None,
        *,
        only: Iterable[Any] | None = None,
    ) -> Snapshot:
        """Overwrite the whole table with `data`, or with just its partitions listed in `only`."""
        staged, folders = self._write(data)
        self._publish(self._within(folders, only), metadata)
        return staged

    def append(
        self, data: DataFrame | Snapshot, metadata: CommitMetadata | None = None
    ) -> Snapshot:
        """Append `data` without deduplicating."""
        staged, folders = self._write(data)
        self._publish(self.current().folders + folders, metadata)
        return staged

    def replace_slices(
        self,
        data: DataFrame | Snapshot,
        partitions: Iterable[Any],
        metadata: CommitMetadata | None = None,
    ) -> Snapshot:
        """Overwrite exactly the given partitions, emptying any that have no rows in `data`."""
        target_partitions = self._slice_names(partitions)
        staged, folders = self._write(data, len(target_partitions))
        if unexpected_partitions := sorted(
            set(map(_parse_partition, folders)) - target_partitions
        ):
            raise ValueError(
                f"{self.spec} got rows outside the slices to replace: {unexpected_partitions}"
            )
        retained_folders = [
            folder
            for folder in self.current().folders
            if _parse_partition(folder) not in target_partitions
        ]
        self._publish(retained_folders + folders, metadata)
        return staged

    def upsert(self, df: DataFrame, metadata: CommitMetadata | None = None) -> Snapshot:
        """Upsert by key, rewriting only affected partitions if the key has the partition column."""
        if not self.current().folders:
            return self.replace(df, metadata)
        if self.spec.sliced_by not in self.spec.key:
            return self.replace(upsert(self.read(), df, self.spec.key), metadata)
        affected_partitions = self.slices_of(df)
        return self.replace_slices(
            upsert(self.read(affected_partitions), df, self.spec.key),
            affected_partitions,
            metadata,
        )

    def truncate(self) -> None:
        """Remove all rows and commit metadata, preserving the schema."""
        latest = self.current()
        self._store(TableVersion(latest.number + 1, latest.columns, latest.sliced_by))

    def _write(
        self, data: DataFrame | Snapshot, slice_count: int | None = None
    ) -> tuple[Snapshot, list[str]]:
        staged = (
            data
            if isinstance(data, Snapshot)
            else self.draft(data, slice_count=slice_count)
        )
        parent, _, name = staged.folder.rpartition("/")
        if parent != self._data:
            raise ValueError(f"{staged.folder} is not a draft of {self.spec}")
        if not self.spec.sliced_by:
            return staged, [name] if staged.row_count else []
        return staged, [
            f"{name}/{entry.name}" for entry in self._files.entries(staged.folder)
        ]

    def _publish(self, folders: list[str], metadata: CommitMetadata | None) -> None:
        latest, spec = self.current(), self.spec
        merged_metadata = {**latest.marks, **(metadata or {})}
        # Retained directories may have been written with a different `repeats` spec.
        inherited_repeats = (
            {} if set(folders).isdisjoint(latest.folders) else latest.repeats
        )
        columns = dict(spec.columns)
        repeats = {**inherited_repeats, **spec.repeats}
        self._store(
            TableVersion(
                latest.number + 1,
                columns,
                spec.sliced_by,
                folders,
                merged_metadata,
                repeats,
            )
        )

    def _store(self, version: TableVersion) -> None:
        self._files.create_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        self._seen = version

    def _version_file(self, number: int) -> str:
        return f"{self._versions}/{number:010d}.json"

    def _within(
        self, folders: list[str], partitions: Iterable[Any] | None
    ) -> list[str]:
        if partitions is None:
            return folders
        partition_names = self._slice_names(partitions)
        return [
            folder for folder in folders if _parse_partition(folder) in partition_names
        ]

    def _slice_names(self, partitions: Iterable[Any]) -> set[str]:
        if not self.spec.sliced_by:
            raise ValueError(f"{self.spec} is not sliced")
        column = self.spec.sliced_by
        return {
            f"{column}={NULL_PARTITION if value is None else value}"
            for value in partitions
        }
