"""Month-end close pipeline, from loading the CSV feeds to exporting and re-importing Form 101."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.books import WarehouseLedger
from tallyhouse.functions import named
from tallyhouse.functions.dates import Period
from tallyhouse.loads.feeds import BANK_FEEDS, Feed
from tallyhouse.marts.exchange import export_form_101, export_path, import_form_101
from tallyhouse.marts.jobs import (
    SEEDED_KEY,
    fill_balances,
    fill_form_101,
    fill_turnover,
    seed_balances,
    invalidate_reconciliations,
)
from tallyhouse.marts.stored import BalancesNotComputedError, computed_days
from tallyhouse.operators.merge import union_all
from tallyhouse.plans.daily_load import run_daily_load
from tallyhouse.plans.reconciliation import reconcile_day
from tallyhouse.sources.csv import WESTERN
from tallyhouse.sources.warehouse import Warehouse

# The column of each table that is summed as its control total.
CONTROL_COLUMNS = {
    schemas.POSTINGS: "debet_amount",
    schemas.TURNOVER_MART: "reduced_cource_debet",
    schemas.BALANCE_MART: "balance_out_rub",
    schemas.FORM_101: "balance_out_total",
    schemas.FORM_101_COPY: "balance_out_total",
}


def close_month(
    warehouse: Warehouse,
    inbox: str,
    run_date: date,
    fallback: str = WESTERN,
    feeds: Sequence[Feed] = BANK_FEEDS,
    *,
    use_snapshot: bool = True,
) -> DataFrame:
    """Close the month before `run_date` and return the stored tables' control totals.

    The first month takes its opening balances from the snapshot of the day before it starts. Later
    months carry forward the previous month's closing balances. With `use_snapshot`, a delivered
    balance overrides the computed one for that account.

    The event log serves as a checkpoint. If the last run for this date was interrupted, this run
    resumes at the first incomplete stage. Otherwise it starts over and loads any new deliveries.
    """
    period = Period.reported_on(run_date)
    path = export_path(warehouse)
    stages: dict[str, Callable[[], object]] = {
        "load": lambda: _require_postings(
            run_daily_load(warehouse, inbox, fallback, feeds)
        ),
        "opening": lambda: _open_month(warehouse, period, use_snapshot),
        "turnover": lambda: fill_turnover(
            warehouse, WarehouseLedger(warehouse), period
        ),
        "balances": lambda: fill_balances(
            warehouse, WarehouseLedger(warehouse), period
        ),
        "report": lambda: fill_form_101(
            warehouse, WarehouseLedger(warehouse), run_date
        ),
        "export": lambda: export_form_101(warehouse, path),
        "import": lambda: import_form_101(warehouse, path),
    }
    event_prefix = f"month_end {run_date}"
    events_df = warehouse.log.read().filter(f"startswith(event_name, '{event_prefix}')")
    event_counts = dict(events_df.groupBy("event_name").count().collect())
    completion_counts = {
        stage: event_counts.get(f"{event_prefix} {stage} end", 0) for stage in stages
    }
    completed_runs = min(completion_counts.values())
    for stage, run_stage in stages.items():
        if completion_counts[stage] == completed_runs:
            started_at = warehouse.now()
            warehouse.log.record(started_at, f"{event_prefix} {stage} start")
            run_stage()
            warehouse.log.record(started_at, f"{event_prefix} {stage} end")
    return compute_control_totals(warehouse)


def _require_postings(load_counts_df: DataFrame) -> None:
    """Raise if all postings were rejected, since the month would be reported without turnover."""
    all_rejected = f"table_name = '{schemas.POSTINGS.name}' AND rows_rejected > 0 AND rows_stored = 0"
    if not load_counts_df.filter(all_rejected).isEmpty():
        raise ValueError(
            "every delivered posting was rejected; is the date mask right?"
        )


def _open_month(warehouse: Warehouse, period: Period, use_snapshot: bool) -> None:
    """Prepare the opening balances, dated the day before `period` starts.

    The first month is seeded. Balances that were rolled forward are only reconciled, into a
    separate table, so the mart is left unchanged.
    """
    ledger = WarehouseLedger(warehouse)
    prior_day = period.eve
    mart = warehouse.table(schemas.BALANCE_MART)
    stored_days = computed_days(mart)
    has_snapshot = not warehouse.table(schemas.BALANCES).read([prior_day]).isEmpty()
    is_first_month = mart.mark(SEEDED_KEY) == str(prior_day) or all(
        day > prior_day for day in stored_days
    )
    is_new_bank = not stored_days and ledger.snapshots.isEmpty()
    if (is_first_month and has_snapshot) or is_new_bank:
        seed_balances(warehouse, ledger, prior_day)
    elif prior_day not in stored_days:
        raise BalancesNotComputedError(prior_day)
    elif has_snapshot and use_snapshot:
        reconcile_day(warehouse, ledger, prior_day)
    else:
        invalidate_reconciliations(warehouse, [prior_day])


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and exact control total of each table in `CONTROL_COLUMNS`."""
    return union_all(
        warehouse.table(spec)
        .read()
        .agg(
            *named(
                table_name=f"'{spec.name}'",
                row_count="count(*)",
                control_total=f"CAST(coalesce(sum({column}), 0) AS decimal(38,10))",
            )
        )
        for spec, column in CONTROL_COLUMNS.items()
    )


def summarize_events(warehouse: Warehouse) -> DataFrame:
    """Return each event's number of log entries and the rows written by its latest run."""
    return (
        warehouse.log.read()
        .groupBy("event_name")
        .agg(
            *named(
                entries="count(*)", rows_written="max_by(rows_written, event_datetime)"
            )
        )
    )
