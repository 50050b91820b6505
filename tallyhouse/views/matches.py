"""Views that join two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.books import open_ledger
from tallyhouse.defaults import MONTH
from tallyhouse.functions import named
from tallyhouse.functions.accounts import is_rouble, ledger_account
from tallyhouse.functions.dates import Period, literal
from tallyhouse.functions.money import as_total
from tallyhouse.marts.balance_turnover import BalanceSources, join_currency_names
from tallyhouse.marts.conversion import with_day_rate
from tallyhouse.marts.loan_holidays import PRODUCT_VERSION_KEY, LoanSources
from tallyhouse.operators.skew import join_skewed
from tallyhouse.operators.validity import collect_distinct_months
from tallyhouse.quality.continuity import (
    ACCOUNT_DAY_KEY,
    shift_closings_to_next_day,
    known_closings,
    with_previous_closing,
)
from tallyhouse.sources.extracts import read_extract
from tallyhouse.views.totals import first_client_rows


def opening_balances_in_chart(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Join each opening balance to every version of its account and of its ledger account."""
    ledger = open_ledger(spark, data_dir)
    account_versions = ledger.accounts.selectExpr(
        *schemas.ACCOUNTS.key, f"CAST({ledger_account()} AS int) AS ledger_account"
    )
    opening_balances = ledger.snapshots.filter(f"on_date = {literal(period.eve)}")
    balances = account_versions.join(
        opening_balances.select("account_rk", "balance_out"), "account_rk"
    )
    chapters = ledger.chart.select("ledger_account", "start_date", "chapter")
    return join_skewed(balances, chapters, ["ledger_account"], "inner")


def accounts_with_currency_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance-turnover mart's account rows, before the daily sums are joined."""
    sources = BalanceSources.from_extracts(spark, data_dir)
    return join_currency_names(sources.accounts, sources.currency_names)


def debits_beside_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time debit and credit totals per account; a side with no postings is null."""
    postings = open_ledger(spark, data_dir).postings
    debits, credits = (
        postings.groupBy(*named(account_rk=f"{side}_account_rk")).agg(
            *named(**{f"{side}_amount": as_total(f"sum({side}_amount)")})
        )
        for side in ("debet", "credit")
    )
    return debits.join(credits, "account_rk", "full")


def deals_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct deal row to its product's names with the same effective date."""
    sources = LoanSources.from_extracts(spark, data_dir)
    deals = sources.distinct_deals().select("deal_rk", *PRODUCT_VERSION_KEY)
    product_names = sources.products.select(*PRODUCT_VERSION_KEY, "product_name")
    return join_skewed(deals, product_names, PRODUCT_VERSION_KEY)


def postings_with_debit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the debit account's currency and daily exchange rate to postings, null if unknown."""
    ledger = open_ledger(spark, data_dir)
    months = collect_distinct_months(ledger.postings, "oper_date")
    return with_day_rate(
        ledger.postings, ledger.accounts, ledger.rates, months, side="debet"
    )


def _get_previous_closing_balances(daily_sums: DataFrame) -> DataFrame:
    return shift_closings_to_next_day(known_closings(daily_sums))


def closing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each closing balance to the previous day's, keeping rows where both are known."""
    daily_sums = read_extract(spark, data_dir, schemas.DAILY_SUMS)
    return known_closings(daily_sums).join(
        _get_previous_closing_balances(daily_sums), ACCOUNT_DAY_KEY
    )


def sums_with_previous_closing(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Add the previous day's closing balance; if ambiguous, use null, or raise when `strict`."""
    daily_sums = read_extract(spark, data_dir, schemas.DAILY_SUMS)
    return with_previous_closing(daily_sums, strict=strict).drop("disputed")


def openings_to_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows that the opening balance repair would update, with current values."""
    daily_sums = read_extract(spark, data_dir, schemas.DAILY_SUMS)
    is_mismatch = "account_in_sum <> previous_out_sum"
    return join_skewed(
        daily_sums,
        _get_previous_closing_balances(daily_sums),
        ACCOUNT_DAY_KEY,
        "left_semi",
        where=is_mismatch,
    )


def client_rows_to_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client rows that deduplication would delete."""
    clients = read_extract(spark, data_dir, schemas.CLIENTS)
    return clients.join(first_client_rows(spark, data_dir), "row_no", "left_anti")


def balances_flagged_rouble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw balances whose account was ever in roubles; a null account key gives null."""
    accounts = open_ledger(spark, data_dir).accounts
    rouble_accounts = (
        accounts.filter(is_rouble())
        .selectExpr("account_rk", "true AS member")
        .distinct()
    )
    raw_balances = read_extract(spark, data_dir, schemas.BALANCES)
    return join_skewed(raw_balances, rouble_accounts, ["account_rk"]).selectExpr(
        *raw_balances.columns,
        "if(account_rk IS NULL, NULL, member IS NOT NULL) AS in_roubles",
    )
