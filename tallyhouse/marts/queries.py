"""Entry points that run mart jobs on Parquet extracts, each writing to a scratch warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.books import ExtractLedger
from tallyhouse.defaults import BUSINESS_DAY, MONTH, RUN_DATE
from tallyhouse.functions.dates import Period
from tallyhouse.marts.balance_turnover import (
    BalanceSources,
    build_balance_turnover_rows,
    rebuild_balance_turnover_mart,
)
from tallyhouse.marts.exchange import export_form_101, export_path, export_statement
from tallyhouse.marts.jobs import (
    fill_balances,
    fill_form_101,
    fill_turnover,
    seed_balances,
)
from tallyhouse.marts.loan_holidays import LoanSources, rebuild_loan_holiday_mart
from tallyhouse.sources.csv import read_report_records
from tallyhouse.sources.extracts import read_extract
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.warehouse import Warehouse

REPORT_COLUMNS = (*schemas.FORM_101_LABELS, *schemas.FORM_101_FIGURES)


def turnover_day(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Compute one day's debit and credit turnover per account, in account currency and roubles."""
    return turnover_period(spark, data_dir, Period.of_day(day))


def turnover_period(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Build the turnover mart for every day of a period."""
    return fill_turnover(
        Warehouse.scratch(spark), ExtractLedger(spark, data_dir), period
    )


def turnover_as_written(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Build the turnover mart under the legacy rules, including the extra rows they produce."""
    ledger = ExtractLedger(spark, data_dir)
    return fill_turnover(Warehouse.scratch(spark), ledger, period, legacy=True)


def balance_seed(
    spark: SparkSession, data_dir: str, day: date = MONTH.eve
) -> DataFrame:
    """Seed the balance mart's opening day from the source snapshot."""
    return seed_balances(Warehouse.scratch(spark), ExtractLedger(spark, data_dir), day)


def _seed_and_roll_forward(
    spark: SparkSession, data_dir: str, period: Period, legacy: bool
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    ledger = ExtractLedger(spark, data_dir)
    seed_balances(warehouse, ledger, period.eve)
    return fill_balances(warehouse, ledger, period, legacy=legacy)


def balance_day(
    spark: SparkSession, data_dir: str, day: date = MONTH.first
) -> DataFrame:
    """Roll the previous day's snapshot forward to `day` under the legacy rules."""
    return _seed_and_roll_forward(spark, data_dir, Period.of_day(day), legacy=True)


def balance_period(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Roll the opening balances forward through every day of a period under the legacy rules."""
    return _seed_and_roll_forward(spark, data_dir, period, legacy=True)


def balance_active_accounts(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Compute daily balances for the accounts valid on each day; new accounts start from zero."""
    return _seed_and_roll_forward(spark, data_dir, period, legacy=False)


def f101_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build Form 101 for the month before `run_date`."""
    report_df = fill_form_101(
        Warehouse.scratch(spark), ExtractLedger(spark, data_dir), run_date
    )
    return report_df.selectExpr(*REPORT_COLUMNS)


def f101_as_written(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build legacy Form 101: rouble accounts only, with balances repeated per day with turnover."""
    ledger = ExtractLedger(spark, data_dir)
    report_df = fill_form_101(Warehouse.scratch(spark), ledger, run_date, legacy=True)
    return report_df.selectExpr(*REPORT_COLUMNS)


def f101_export(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build and export Form 101, then return the records read back from the exported file."""
    warehouse = Warehouse.scratch(spark)
    fill_form_101(warehouse, ExtractLedger(spark, data_dir), run_date)
    path = export_path(warehouse)
    export_form_101(warehouse, path)
    return read_report_records(spark, path)


def loan_holiday_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal version with its repayment holidays and product name."""
    sources = LoanSources.from_extracts(spark, data_dir)
    mart_df = rebuild_loan_holiday_mart(Warehouse.scratch(spark), sources)
    return mart_df.selectExpr(*schemas.LOAN_HOLIDAY_COLUMNS)


def balance_turnover_prototype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with their currency name and uncorrected daily balances."""
    return build_balance_turnover_rows(
        BalanceSources.from_extracts(spark, data_dir), corrected=False
    )


def balance_turnover_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with daily balances, correcting each opening to the prior day's closing."""
    sources = BalanceSources.from_extracts(spark, data_dir)
    return rebuild_balance_turnover_mart(Warehouse.scratch(spark), sources)


def sort_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all daily balances as one statement with row numbers, ordered by account and date."""
    daily_sums = read_extract(spark, data_dir, schemas.DAILY_SUMS)
    return export_statement(daily_sums, new_scratch_path(spark, "statement"))
