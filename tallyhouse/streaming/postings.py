"""Streaming jobs that apply postings to the detail table, the turnover mart and live balances."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import schemas
from tallyhouse.functions import named
from tallyhouse.functions.accounts import is_active, signed_amount
from tallyhouse.functions.dates import literal
from tallyhouse.functions.money import TOTAL_TYPE, as_total, net_debit_amount, sum_total
from tallyhouse.loads.feeds import POSTINGS
from tallyhouse.loads.screening import (
    IS_VALID_ROW,
    compute_loaded_rows,
    get_rejected_rows,
    validate_rows,
    get_valid_rows,
)
from tallyhouse.marts.turnover import compute_account_turnover, explode_posting_legs
from tallyhouse.schemas import COUNT, DATE, FLAG, INT, KEY, TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import MicroBatch, start_stream
from tallyhouse.streaming.live import IncrementalTable

# Postings normally arrive the day after they are booked.
EXPECTED_DELAY_DAYS = 1

INGEST_COUNTERS = (
    "rows_read",
    "rows_dropped",
    "rows_rejected",
    "rows_stored",
    "rows_late",
)
INGEST_COUNTS = TableSpec(
    "log",
    "posting_ingest",
    {"load_date": DATE, **dict.fromkeys(INGEST_COUNTERS, COUNT), "max_delay_days": INT},
    key=("load_date",),
)

OPENED_ON_KEY = "opened_on"


def _compute_ingest_counts(validated_df: DataFrame) -> DataFrame:
    delay_expr = f"if({IS_VALID_ROW}, datediff(load_date, oper_date), NULL)"
    return (
        validated_df.select("*", *named(delay=delay_expr))
        .groupBy("load_date")
        .agg(
            *named(
                rows_read="count(*)",
                rows_dropped="count_if(dropped)",
                rows_rejected="count(reason)",
                rows_stored="count(delay)",
                rows_late=f"count_if(delay > {EXPECTED_DELAY_DAYS})",
                max_delay_days="max(delay)",
            )
        )
    )


def _aggregate_ingest_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = {name: f"sum({name})" for name in INGEST_COUNTERS}
    return counts.groupBy("load_date").agg(
        *named(**sum_exprs, max_delay_days="max(max_delay_days)")
    )


def ingest_postings(
    warehouse: Warehouse, delivered: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append valid postings to the detail table, quarantine rejects, and update `INGEST_COUNTS`."""
    detail_table, quarantine_table, counts_table = map(
        warehouse.table, (POSTINGS.table, POSTINGS.quarantine_table, INGEST_COUNTS)
    )

    def process_batch(batch: MicroBatch) -> None:
        validated_df = validate_rows(batch.rows, POSTINGS)
        run_concurrently(
            warehouse.spark,
            lambda: batch.append(detail_table, get_valid_rows(validated_df, POSTINGS)),
            lambda: batch.append(
                quarantine_table, get_rejected_rows(validated_df, POSTINGS)
            ),
            lambda: batch.fold(
                counts_table,
                _compute_ingest_counts(validated_df),
                _aggregate_ingest_counts,
            ),
        )

    return start_stream(warehouse, "posting_ingest", delivered, process_batch, every)


def _aggregate_turnover(turnover: DataFrame) -> DataFrame:
    key = schemas.TURNOVER_MART.key
    sum_exprs = {name: f"sum({name})" for name in turnover.columns if name not in key}
    return turnover.groupBy(*key).agg(*named(**sum_exprs))


LIVE_TURNOVER = IncrementalTable(
    replace(schemas.TURNOVER_MART, name="live_turnover"), _aggregate_turnover
)


def maintain_turnover(
    warehouse: Warehouse,
    delivered: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally aggregate turnover into `LIVE_TURNOVER` by booking date.

    Each account has one exchange rate per day, so per-batch sums are exactly additive, including
    rouble amounts. Every batch reads `accounts` and `rates`, so both should be materialized tables.
    """

    def process_batch(batch: MicroBatch) -> None:
        postings = compute_loaded_rows(batch.rows, POSTINGS)
        days = [day for (day,) in postings.select("oper_date").distinct().collect()]
        LIVE_TURNOVER.add(
            warehouse, batch, compute_account_turnover(postings, accounts, rates, days)
        )

    return start_stream(warehouse, "turnover", delivered, process_batch, every)


def _build_opening_balances(
    accounts: DataFrame, snapshots: DataFrame, day: date
) -> DataFrame:
    latest_type_expr = "max_by(char_type, data_actual_date)"
    opening_df = snapshots.filter(f"on_date = {literal(day)}").select(
        "account_rk", "balance_out"
    )
    return (
        accounts.groupBy("account_rk")
        .agg(*named(is_active=is_active(latest_type_expr)))
        .join(opening_df, "account_rk", "left")
        .select("account_rk", "is_active", *named(opening="coalesce(balance_out, 0)"))
    )


def _aggregate_movements(rows: DataFrame) -> DataFrame:
    return rows.groupBy("account_rk").agg(
        *named(
            is_active="any(is_active)",
            opening="max(opening)",
            net_debit=sum_total("net_debit"),
            leg_count="coalesce(sum(leg_count), 0)",
            last_oper_date="max(last_oper_date)",
        )
    )


def _get_known_account_balances(moved: DataFrame) -> DataFrame:
    """Compute current balances, excluding unknown accounts (those without an opening row)."""
    balance_expr = as_total(f"opening + {signed_amount('net_debit', 'is_active')}")
    return moved.filter("is_active IS NOT NULL").select(
        "account_rk", *named(balance_out=balance_expr), "leg_count", "last_oper_date"
    )


LIVE_BALANCES = IncrementalTable(
    TableSpec(
        "dm",
        "live_account_balance",
        {
            "account_rk": KEY,
            "is_active": FLAG,
            "opening": TOTAL_TYPE,
            "net_debit": TOTAL_TYPE,
            "leg_count": COUNT,
            "last_oper_date": DATE,
        },
    ),
    _aggregate_movements,
    _get_known_account_balances,
)


def maintain_live_balances(
    warehouse: Warehouse,
    delivered: DataFrame,
    accounts: DataFrame,
    snapshots: DataFrame,
    opening_day: date,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a running balance for each known account, starting from the `opening_day` snapshot.

    The account type in the latest version determines the sign of its movements. Validity periods
    are otherwise ignored.
    """
    table = LIVE_BALANCES.stored(warehouse)
    if table.mark(OPENED_ON_KEY) is None:
        opening_df = _build_opening_balances(accounts, snapshots, opening_day)
        LIVE_BALANCES.open(warehouse, opening_df, {OPENED_ON_KEY: str(opening_day)})
    elif table.mark(OPENED_ON_KEY) != str(opening_day):
        raise ValueError(
            f"{table.spec} was opened on {table.mark(OPENED_ON_KEY)}, not {opening_day}"
        )

    def process_batch(batch: MicroBatch) -> None:
        postings = compute_loaded_rows(batch.rows, POSTINGS).filter(
            f"oper_date > {literal(opening_day)}"
        )
        movement_columns = named(
            net_debit=net_debit_amount("debet_amount", "credit_amount"),
            leg_count="1",
            last_oper_date="oper_date",
        )
        LIVE_BALANCES.add(
            warehouse,
            batch,
            explode_posting_legs(postings).select("account_rk", *movement_columns),
        )

    return start_stream(warehouse, "live_balances", delivered, process_batch, every)
