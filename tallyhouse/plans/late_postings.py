"""Incremental refresh of stored marts for late-arriving, backdated postings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.books import Books
from tallyhouse.functions.dates import Period
from tallyhouse.marts.jobs import fill_balances, fill_turnover
from tallyhouse.sources.warehouse import Warehouse


def find_changed_balances(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the dates and accounts whose balance differs between two balance mart versions."""

    def select_balances(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            *schemas.BALANCE_MART.key,
            f"balance_out AS {prefix}_balance_out",
            f"balance_out_rub AS {prefix}_balance_out_rub",
        )

    return (
        select_balances(old_df, "old")
        .join(select_balances(new_df, "new"), list(schemas.BALANCE_MART.key))
        .filter(
            "old_balance_out <> new_balance_out OR old_balance_out_rub <> new_balance_out_rub"
        )
        .selectExpr(
            *schemas.BALANCE_MART.key,
            "old_balance_out",
            "new_balance_out",
            "old_balance_out_rub",
            "new_balance_out_rub",
        )
    )


def apply_late_postings(
    warehouse: Warehouse, ledger: Books, late_postings_df: DataFrame, period: Period
) -> DataFrame:
    """Recompute the marts affected by late postings within `period` and return changed balances.

    `ledger` must already include the late postings. Turnover is overwritten for their dates only,
    and balances from the earliest of those dates onward.
    """
    balance_mart = warehouse.table(schemas.BALANCE_MART)
    affected_days = sorted(
        balance_mart.slices_of(late_postings_df.filter(period.holds("oper_date")))
    )
    if not affected_days:
        return find_changed_balances(balance_mart.read([]), balance_mart.read([]))
    stale_period = Period(affected_days[0], period.last)
    old_df = balance_mart.read(stale_period)
    fill_turnover(warehouse, ledger, affected_days)
    return find_changed_balances(
        old_df, fill_balances(warehouse, ledger, stale_period, resume=False)
    )
