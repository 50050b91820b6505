"""Merge-on-read keyed tables whose update cost scales with batch size rather than table size.

Each micro-batch appends its changes, reduced to one row per key, and readers merge them with the
earlier rows. The stream periodically compacts the table by storing the merged result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.operators.merge import conform_to_schema
from tallyhouse.schemas import TEXT, TableSpec
from tallyhouse.sources.scratch import Snapshot
from tallyhouse.sources.tables import CommitMetadata, Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import MicroBatch

# The base and delta partitions. Each name is also the metadata key for that partition's row count.
SETTLED, RECENT = "settled", "recent"
MAX_PARTS = 32


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table backed by the change records described by `changes`.

    `combine` reduces any set of changes to one row per key, and `present` transforms the merged
    rows into the result that readers see.
    """

    changes: TableSpec
    combine: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame] = lambda df: df

    def stored(self, warehouse: Warehouse) -> Table:
        """Return the underlying warehouse table of change records."""
        columns = {**self.changes.columns, "age": TEXT}
        return warehouse.table(replace(self.changes, columns=columns, sliced_by="age"))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the merged table as of the last committed batch."""
        return self.present(self._combined(self.stored(warehouse).read()))

    def open(
        self, warehouse: Warehouse, df: DataFrame, metadata: CommitMetadata
    ) -> None:
        """Initialize the table from the changes in `df`."""
        self._settle(self.stored(warehouse), df, metadata)

    def add(self, warehouse: Warehouse, batch: MicroBatch, df: DataFrame) -> None:
        """Idempotently append a batch's changes, compacting when needed.

        The delta partition is compacted every MAX_PARTS batches. The whole table is rewritten only
        once the delta has at least as many rows as the base partition.
        """
        table = self.stored(warehouse)
        if not batch.is_in(table):
            staged = self._draft(table, df, RECENT)
            recent_row_count = table.mark(RECENT, 0) + staged.row_count
            table.append(staged, {**batch.marks, RECENT: recent_row_count})
        if len(table.current().folders) <= MAX_PARTS:
            return
        if table.mark(RECENT) >= table.mark(SETTLED, 0):
            self._settle(table, table.read(), {})
        else:
            compacted = self._draft(table, table.read([RECENT]), RECENT)
            table.replace_slices(compacted, [RECENT], {RECENT: compacted.row_count})

    def _combined(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(
            self.combine(conform_to_schema(df, self.changes.columns)),
            self.changes.columns,
        )

    def _draft(self, table: Table, df: DataFrame, age: str) -> Snapshot:
        return table.draft(
            self._combined(df).select("*", *named(age=f"'{age}'")), slice_count=1
        )

    def _settle(self, table: Table, df: DataFrame, metadata: CommitMetadata) -> None:
        staged = self._draft(table, df, SETTLED)
        table.replace(staged, {**metadata, SETTLED: staged.row_count, RECENT: 0})
