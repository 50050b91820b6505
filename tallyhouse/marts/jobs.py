"""Jobs that store the ledger marts. Each replaces only its own days, so it is safe to repeat.

With `legacy`, a job follows the legacy rules and writes to the mart's `legacy_twin`, so that both
results can be compared and the legacy one never feeds the real marts. Legacy balances and reports
read the ordinary turnover, and open as `stored_opening` says.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.books import Books
from tallyhouse.functions.dates import ONE_DAY, Period, literal
from tallyhouse.marts.balances import (
    active_balances,
    find_multi_version_accounts,
    carried_balances,
)
from tallyhouse.marts.form101 import form_101, legacy_form_101
from tallyhouse.marts.stored import (
    LEGACY_SUFFIX,
    computed_days,
    get_legacy_spec,
    computed_days_metadata,
    read_opening_balances,
)
from tallyhouse.marts.turnover import legacy_turnover, turnover_by_day
from tallyhouse.operators.sizing import scale_shuffle_partitions
from tallyhouse.schemas import COUNT, DATE, KEY, TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import CommitMetadata, Table
from tallyhouse.sources.warehouse import Warehouse

# The name under which a report run is logged, followed by its run date.
FORM_101_EVENT = "fill_f101_round_f"

# The balance mart's marks: a run that has not reached its last day, and the day last seeded.
IN_PROGRESS_KEY = "unfinished"
SEEDED_KEY = "seeded"
DAYS_PER_STEP = 31

REJECTED_ACCOUNTS = TableSpec(
    "quarantine",
    "multi_version_accounts",
    {"oper_date": DATE, "account_rk": KEY, "version_count": COUNT},
    sliced_by="oper_date",
)


def _get_mart_table(warehouse: Warehouse, spec: TableSpec, legacy: bool) -> Table:
    return warehouse.table(get_legacy_spec(spec) if legacy else spec)


def _get_opening_balances(
    warehouse: Warehouse, books: Books, period: Period, legacy: bool
) -> DataFrame:
    stored = read_opening_balances(warehouse, period.eve, legacy=legacy)
    return books.opening(period) if stored is None else stored


def invalidate_reconciliations(warehouse: Warehouse, days: Collection[date]) -> None:
    """Withdraw the reconciliations of days whose balances are about to change."""
    settled = warehouse.table(schemas.RECONCILED_BALANCES)
    if stale := computed_days(settled).intersection(days):
        settled.replace_slices(
            settled.read([]),
            stale,
            computed_days_metadata(computed_days(settled) - stale),
        )


def _overwrite_days(
    warehouse: Warehouse,
    mart: Table,
    rows: DataFrame,
    days: Collection[date],
    marks: CommitMetadata | None = None,
) -> None:
    """Replace the days and then log each of them, even one without rows."""
    started = warehouse.now()
    # With room for every day this sketch is exact, and it costs one update a row, not one a day.
    tally = {"days": f"approx_top_k(oper_date, {len(days)}, {2 * len(days)})"}
    marks = {**computed_days_metadata(computed_days(mart).union(days)), **(marks or {})}
    with scale_shuffle_partitions(rows):
        draft = mart.draft(rows, tally, slice_count=len(days), bulk=True)
    written = mart.replace_slices(draft, days, marks)
    counts = dict(written.figures["days"])
    warehouse.log.record_all(
        started,
        (
            {
                "event_name": f"log_{mart.spec.name} {day}",
                "rows_written": counts.get(day, 0),
            }
            for day in days
        ),
    )


def fill_turnover(
    warehouse: Warehouse, books: Books, days: Collection[date], *, legacy: bool = False
) -> DataFrame:
    """Replace these days, a `Period` or any others, in the turnover mart, and return them."""
    mart = _get_mart_table(warehouse, schemas.TURNOVER_MART, legacy)
    compute = legacy_turnover if legacy else turnover_by_day
    in_order = sorted(set(days))
    for start in range(0, len(in_order), DAYS_PER_STEP):
        step = in_order[start : start + DAYS_PER_STEP]
        rows = compute(books.postings_on(step), books.accounts, books.rates, step)
        _overwrite_days(warehouse, mart, rows, step)
    return mart.read(days)


def seed_balances(warehouse: Warehouse, books: Books, day: date) -> DataFrame:
    """Replace `day` in the balance mart with that day's delivered snapshot, and return it."""
    mart = warehouse.table(schemas.BALANCE_MART)
    invalidate_reconciliations(warehouse, [day])
    marks = {
        **computed_days_metadata(computed_days(mart) | {day}),
        SEEDED_KEY: str(day),
    }
    return mart.replace_slices(books.delivered_balances(day), [day], marks).rows


def fill_balances(
    warehouse: Warehouse,
    books: Books,
    period: Period,
    *,
    legacy: bool = False,
    resume: bool = True,
    days_per_step: int = DAYS_PER_STEP,
) -> DataFrame:
    """Roll the balance mart from its stored day before `period` through it, and return its days.

    The days are stored in steps, and a run that stopped goes on from its last stored day. Turn
    `resume` off if the inputs have changed since. Under the `legacy` rules, the accounts left out
    for having several versions are listed in `REJECTED_ACCOUNTS`.
    """
    mart = _get_mart_table(warehouse, schemas.BALANCE_MART, legacy)
    roll = carried_balances if legacy else active_balances
    run = f"{roll.__name__} {period}"
    next_day = mart.mark(IN_PROGRESS_KEY, {}).get(run) if resume else None
    remaining = (
        Period(date.fromisoformat(next_day), period.last) if next_day else period
    )
    accounts = books.accounts

    def store_steps() -> None:
        for step in remaining.split(days_per_step):
            opening = _get_opening_balances(warehouse, books, step, legacy)
            rows = roll(opening, books.turnover(step), accounts, step)
            progress = (
                {run: str(step.last + ONE_DAY)} if step.last < period.last else {}
            )
            seeded = (
                None
                if mart.mark(SEEDED_KEY) in map(str, step)
                else mart.mark(SEEDED_KEY)
            )
            _overwrite_days(
                warehouse,
                mart,
                rows,
                step,
                {IN_PROGRESS_KEY: progress, SEEDED_KEY: seeded},
            )

    def list_rejected() -> None:
        rejected = find_multi_version_accounts(
            _get_opening_balances(warehouse, books, period, legacy), accounts
        )
        dated = rejected.selectExpr("*", f"{literal(period.first)} AS oper_date")
        warehouse.table(REJECTED_ACCOUNTS).replace_slices(dated, [period.first])

    if legacy:
        run_concurrently(warehouse.spark, store_steps, list_rejected)
    else:
        invalidate_reconciliations(warehouse, remaining)
        store_steps()
    return mart.read(period)


def fill_daily_marts(warehouse: Warehouse, books: Books, period: Period) -> None:
    """Store a period's turnover, its opening snapshot and the balances that follow from them."""
    run_concurrently(
        warehouse.spark,
        lambda: fill_turnover(warehouse, books, period),
        lambda: seed_balances(warehouse, books, period.eve),
    )
    fill_balances(warehouse, books, period, resume=False)


def fill_form_101(
    warehouse: Warehouse, books: Books, run_date: date, *, legacy: bool = False
) -> DataFrame:
    """Replace the report for the month before `run_date`, and return it as stored."""
    started = warehouse.now()
    period = Period.reported_on(run_date)
    build = legacy_form_101 if legacy else form_101
    opening = _get_opening_balances(warehouse, books, period, legacy)
    rows = build(opening, books.turnover(period), books.accounts, books.chart, period)
    with scale_shuffle_partitions(rows):
        written = _get_mart_table(warehouse, schemas.FORM_101, legacy).replace_slices(
            rows, [period.last]
        )
    event = FORM_101_EVENT + LEGACY_SUFFIX if legacy else FORM_101_EVENT
    warehouse.log.record(started, f"{event} {run_date}", rows_written=written.row_count)
    return written.rows
