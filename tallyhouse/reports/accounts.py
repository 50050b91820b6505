"""Account register and inactive account reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.functions.accounts import first_order_account, ledger_account
from tallyhouse.functions.dates import Period, literal
from tallyhouse.functions.money import rate_or_one
from tallyhouse.marts.conversion import (
    ACCOUNT_VERSIONS,
    CURRENCY_VERSIONS,
    LEDGER_VERSIONS,
    RATE_VERSIONS,
)
from tallyhouse.marts.turnover import explode_posting_legs
from tallyhouse.operators.skew import join_skewed
from tallyhouse.operators.validity import get_versions_as_of


def build_account_register(
    accounts: DataFrame,
    chart: DataFrame,
    currencies: DataFrame,
    rates: DataFrame,
    day: date,
) -> DataFrame:
    """Return accounts valid on `day`, enriched with chart of accounts, currency and rate data."""
    register = get_versions_as_of(accounts, ACCOUNT_VERSIONS, day).selectExpr(
        "account_rk",
        "account_number",
        "char_type",
        "currency_rk",
        f"CAST({first_order_account()} AS int) AS ledger1_account",
        f"CAST({ledger_account()} AS int) AS ledger_account",
        "CAST(account_number AS decimal(21,0)) AS account_numeric",
    )
    lookups = (
        (chart, LEDGER_VERSIONS, ["chapter", "ledger_account_name"]),
        (currencies, CURRENCY_VERSIONS, ["code_iso_char"]),
        (rates, RATE_VERSIONS, ["reduced_cource AS rate"]),
    )
    for versions, validity, attributes in lookups:
        lookup_df = get_versions_as_of(versions, validity, day).selectExpr(
            validity.key, *attributes
        )
        register = join_skewed(register, lookup_df, [validity.key])
    return register.select("*", *named(reduced_cource=rate_or_one("rate"))).drop("rate")


def find_inactive_accounts(
    accounts: DataFrame, postings: DataFrame, snapshots: DataFrame, period: Period
) -> DataFrame:
    """Return accounts open at period end with no postings in `period`, with opening balances."""
    first_valid_date = "min(data_actual_date) OVER (PARTITION BY account_rk)"
    account_versions = accounts.select("*", *named(first_valid_date=first_valid_date))
    posted_accounts = (
        explode_posting_legs(postings.filter(period.holds("oper_date")))
        .select("account_rk")
        .distinct()
    )
    opening_balances = snapshots.filter(f"on_date = {literal(period.eve)}")
    return (
        get_versions_as_of(account_versions, ACCOUNT_VERSIONS, period.last)
        .join(posted_accounts, "account_rk", "left_anti")
        .join(
            opening_balances.select("account_rk", "balance_out"), "account_rk", "left"
        )
        .select(
            "account_rk",
            "account_number",
            "currency_code",
            "first_valid_date",
            "balance_out",
        )
    )
