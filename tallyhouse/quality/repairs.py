"""Staged repairs of warehouse tables, which can be inspected before commit or discard."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.marts.conversion import ACCOUNT_VERSIONS
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.merge import count_changes
from tallyhouse.operators.validity import flatten_history
from tallyhouse.quality.continuity import repair_openings
from tallyhouse.schemas import KEY, TableSpec
from tallyhouse.sources.scratch import Snapshot
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

UNREPAIRABLE_SUMS = replace(schemas.DAILY_SUMS, layer="quarantine")
ACCOUNT_HISTORY = TableSpec(
    "dm", "account_history", {"account_rk": KEY, **schemas.ACCOUNTS.columns}
)


@dataclass
class StagedRepair:
    """A table's repaired rows, written to storage but not yet visible to readers."""

    warehouse: Warehouse
    table: Table
    based_on: int
    before: DataFrame
    draft: Snapshot
    settled: bool = False

    @property
    def after(self) -> DataFrame:
        """The rows the table will contain if the repair is committed, plus any flag columns."""
        return self.draft.rows

    def changes(self) -> DataFrame:
        """Return the row counts before and after the repair, and the numbers added and removed."""
        return count_changes(self.before, self.after.select(*self.before.columns))

    def keep(self) -> DataFrame:
        """Commit the repaired rows and return them. The table's schema is unchanged."""
        started_at = self.warehouse.now()
        if self.table.current().number != self.based_on and not self.settled:
            raise RuntimeError(
                f"{self.table.spec} has changed since this repair was proposed"
            )
        self._settle()
        self.table.replace(self.draft)
        event = f"repair_{self.table.spec}"
        self.warehouse.log.record(started_at, event, rows_written=self.draft.row_count)
        return self.after

    def discard(self) -> None:
        """Discard the staged rows and leave the table unchanged."""
        self._settle()
        self.draft.discard()

    def _settle(self) -> None:
        if self.settled:
            raise RuntimeError(
                f"this repair of {self.table.spec} was kept or discarded already"
            )
        self.settled = True


def propose_repair(
    warehouse: Warehouse, spec: TableSpec, transform: Callable[[DataFrame], DataFrame]
) -> StagedRepair:
    """Stage the result of `transform` without modifying the table. It may add flag columns."""
    table = warehouse.table(spec)
    base_version = table.current().number
    before = table.read()
    repaired = transform(before)
    staging_table = warehouse.table(
        replace(spec, columns={**dict(repaired.dtypes), **spec.columns})
    )
    return StagedRepair(
        warehouse, table, base_version, before, staging_table.draft(repaired)
    )


def propose_client_dedupe(warehouse: Warehouse) -> StagedRepair:
    """Stage a dedupe that keeps each client version's first row, even if its duplicates differ."""
    spec = schemas.CLIENTS
    return propose_repair(
        warehouse, spec, lambda df: keep_first(df, spec.key, ["row_no"])
    )


def propose_opening_repair(
    warehouse: Warehouse, *, strict: bool = False
) -> StagedRepair:
    """Stage corrected opening balances and quarantine unrepairable rows in `UNREPAIRABLE_SUMS`.

    If `strict`, an unrepairable row raises an error instead, and no table is modified.
    """
    repair = propose_repair(
        warehouse, schemas.DAILY_SUMS, partial(repair_openings, strict=strict)
    )
    warehouse.table(UNREPAIRABLE_SUMS).replace(repair.after.filter("disputed"))
    return repair


def rebuild_account_history(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Write the account versions to `ACCOUNT_HISTORY` as a non-overlapping history."""
    started_at = warehouse.now()
    snapshot = warehouse.table(ACCOUNT_HISTORY).replace(
        flatten_history(accounts, ACCOUNT_VERSIONS)
    )
    warehouse.log.record(
        started_at, f"rebuild_{ACCOUNT_HISTORY}", rows_written=snapshot.row_count
    )
    return snapshot.rows
