"""Track the computed days of each daily mart and look up a period's opening balances.

A day with no rows either had no activity or was never computed. Each mart records its computed
days in commit metadata, so jobs and reports never treat missing data as zeros.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.schemas import TableSpec
from tallyhouse.sources.tables import CommitMetadata, Table
from tallyhouse.sources.warehouse import Warehouse

COMPUTED_DAYS_KEY = "computed_days"
LEGACY_SUFFIX = "_legacy"


class BalancesNotComputedError(LookupError):
    """Raised when a job needs balances for a day that was never computed or seeded."""

    def __init__(self, day: date) -> None:
        super().__init__(f"the balances of {day} were never computed or seeded")


def get_legacy_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of the table that stores a mart's output under the legacy rules."""
    return replace(spec, name=f"{spec.name}{LEGACY_SUFFIX}")


def computed_days(mart: Table) -> set[date]:
    """Return the days computed for the mart, including those with no rows."""
    return set(map(date.fromisoformat, mart.mark(COMPUTED_DAYS_KEY, [])))


def computed_days_metadata(days: Iterable[date]) -> CommitMetadata:
    """Build commit metadata that records exactly these days as computed."""
    return {COMPUTED_DAYS_KEY: sorted(map(str, days))}


def read_opening_balances(
    warehouse: Warehouse, day: date, *, legacy: bool = False
) -> DataFrame | None:
    """Read the balances for `day`, which open the next day, or return None if not computed.

    Balances reconciled against a snapshot take precedence over computed ones. With `legacy`, the
    legacy mart is checked first, falling back to the standard balances, such as the seed.
    """
    legacy_specs = [get_legacy_spec(schemas.BALANCE_MART)] if legacy else []
    for mart in map(
        warehouse.table,
        (*legacy_specs, schemas.RECONCILED_BALANCES, schemas.BALANCE_MART),
    ):
        if day in computed_days(mart):
            return mart.read([day]).selectExpr(*schemas.BALANCE_MART.columns)
    return None
