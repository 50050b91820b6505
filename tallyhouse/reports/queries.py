"""Reports that run on a directory of Parquet extracts.

Queries that read all their input through `open_ledger` also run on a loaded warehouse directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.books import ExtractLedger, open_ledger
from tallyhouse.defaults import (
    BUSINESS_DAY,
    HISTORY_PERIOD,
    MONTH,
    NEXT_RUN_DATE,
    NEXT_SUFFIX,
    PORTFOLIO_DAY,
    RUN_DATE,
)
from tallyhouse.functions.dates import Period
from tallyhouse.loads.feeds import ACCOUNTS, BALANCES, BANK_FEEDS
from tallyhouse.loads.screening import compute_loaded_rows
from tallyhouse.marts.balance_turnover import BalanceSources
from tallyhouse.marts.loan_holidays import LoanSources
from tallyhouse.reports import accounts, daily_sums, loans, positions, trial_balance
from tallyhouse.sources.extracts import read_extract


def f101_rollup(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Compute Form 101 subtotals by first-order ledger account, chapter and balance sheet side."""
    return trial_balance.compute_subtotals(
        open_ledger(spark, data_dir).form_101(period)
    )


def f101_restatement(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Show how late-arriving data changed the Form 101 filed on `run_date`."""
    period = Period.reported_on(run_date)
    filed_form = ExtractLedger(
        spark, data_dir, dict.fromkeys(BANK_FEEDS, run_date)
    ).form_101(period)
    return trial_balance.find_restated_figures(
        filed_form, ExtractLedger(spark, data_dir).form_101(period)
    )


def f101_carryover_check(
    spark: SparkSession,
    data_dir: str,
    run_date: date = NEXT_RUN_DATE,
    suffix: str = NEXT_SUFFIX,
) -> DataFrame:
    """Reconcile Form 101 opening balances with the previous month's closing balances."""
    period = Period.reported_on(run_date)
    previous_totals = ExtractLedger(spark, data_dir).account_totals(
        Period.reported_on(period.first)
    )
    base_extract, next_extract = (
        read_extract(spark, data_dir, ACCOUNTS.table, sfx) for sfx in ("", suffix)
    )
    current_accounts = compute_loaded_rows(
        base_extract.unionByName(next_extract), ACCOUNTS
    )
    return trial_balance.reconcile_carry_over(previous_totals, current_accounts, period)


def f101_balance_check(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Find the accounts that put Form 101 out of balance."""
    return trial_balance.find_unbalanced_accounts(
        open_ledger(spark, data_dir).account_totals(period)
    )


def f101_legacy_omissions(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Find accounts included in Form 101 but omitted from its legacy version, with the reason."""
    ledger = open_ledger(spark, data_dir)
    opening_balances = ledger.opening(period)
    return trial_balance.find_legacy_omissions(
        opening_balances, ledger.accounts, ledger.chart, period
    )


def top_accounts_by_ledger(
    spark: SparkSession, data_dir: str, period: Period = MONTH, count: int = 10
) -> DataFrame:
    """Return the top accounts by rouble turnover within each ledger account."""
    ledger = open_ledger(spark, data_dir)
    return trial_balance.get_top_accounts_by_turnover(
        ledger.turnover(period), ledger.accounts, period, count
    )


def ledger_correspondence(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Aggregate posting volume for each pair of debit and credit ledger accounts."""
    ledger = open_ledger(spark, data_dir)
    postings = ledger.postings_on(period)
    return trial_balance.build_correspondence_sheet(
        postings, ledger.accounts, ledger.rates, period
    )


def fx_revaluation(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Revalue foreign-currency accounts at the period-end exchange rate."""
    ledger = open_ledger(spark, data_dir)
    totals = ledger.account_totals(period)
    return positions.revalue_balances(
        totals, ledger.accounts, ledger.rates, period.last
    )


def currency_position_daily(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Compute the bank's daily position per currency."""
    return positions.compute_currency_positions(
        open_ledger(spark, data_dir).daily_balances(period)
    )


def average_daily_balance(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Compute each account's average, minimum and maximum daily rouble balance."""
    return positions.compute_average_balances(
        open_ledger(spark, data_dir).daily_balances(period)
    )


def negative_balance_spells(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Find periods of consecutive days on which an account's balance was negative."""
    return positions.find_negative_balance_periods(
        open_ledger(spark, data_dir).daily_balances(period)
    )


def accounts_valid_on_day(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Return the accounts valid on `day`, with their ledger account, currency and rate."""
    ledger = open_ledger(spark, data_dir)
    return accounts.build_account_register(
        ledger.accounts, ledger.chart, ledger.currencies, ledger.rates, day
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return open accounts with no postings in the period, with their balances."""
    ledger = open_ledger(spark, data_dir)
    snapshot = ledger.facts_on(BALANCES, [period.eve])
    return accounts.find_inactive_accounts(
        ledger.accounts, ledger.postings_on(period), snapshot, period
    )


def loan_portfolio_as_of(
    spark: SparkSession, data_dir: str, day: date = PORTFOLIO_DAY
) -> DataFrame:
    """Return the loan portfolio as of `day`."""
    clients = read_extract(spark, data_dir, schemas.CLIENTS)
    return loans.build_portfolio(
        LoanSources.from_extracts(spark, data_dir), clients, day
    )


def loan_holiday_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deals and principal with a repayment holiday by date, department and deal type."""
    deals = read_extract(spark, data_dir, schemas.DEALS)
    return loans.compute_holiday_uptake(
        deals, read_extract(spark, data_dir, schemas.HOLIDAYS)
    )


def loan_holiday_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each deal's repayment holiday days and any overrun past the last allowed date."""
    return loans.count_holiday_days(read_extract(spark, data_dir, schemas.HOLIDAYS))


def balance_gap_fill(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Return the daily balance history with closing balances forward-filled over missing days."""
    return daily_sums.forward_fill_closings(
        read_extract(spark, data_dir, schemas.DAILY_SUMS), period
    )


def department_balance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the balance-turnover mart by month, department and currency."""
    return daily_sums.compute_monthly_department_sums(
        BalanceSources.from_extracts(spark, data_dir)
    )
