"""Daily debit and credit turnover per account, in account currency and in roubles."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.functions.dates import in_dates, date_array, get_month_starts
from tallyhouse.functions.money import compact_sum, convert_to_roubles
from tallyhouse.marts.conversion import (
    get_account_conversion_rates,
    totals_with_day_rate,
)
from tallyhouse.operators.skew import join_many_to_many


def explode_posting_legs(postings: DataFrame) -> DataFrame:
    """Explode each posting into a debit and a credit leg, with the opposite side's amount null.

    Each leg carries its own side's `account_rk`. This scans the postings once, whereas aggregating
    each side separately and joining would scan them twice.
    """
    return postings.selectExpr(
        "*", "explode(array(true, false)) AS is_debit"
    ).selectExpr(
        "oper_date",
        "is_debit",
        "if(is_debit, debet_account_rk, credit_account_rk) AS account_rk",
        "if(is_debit, credit_account_rk, debet_account_rk) AS counterparty_rk",
        "if(is_debit, debet_amount, NULL) AS debet_amount",
        "if(is_debit, NULL, credit_amount) AS credit_amount",
    )


def compute_daily_totals(
    postings: DataFrame, days: Collection[date] | None = None
) -> DataFrame:
    """Sum debits and credits per account and day, optionally filtered to `days`.

    A side with no amounts has a null total.
    """
    return (
        explode_posting_legs(
            postings if days is None else postings.filter(in_dates("oper_date", days))
        )
        .groupBy("oper_date", "account_rk")
        .agg(
            *named(
                debet_amount=compact_sum("debet_amount"),
                credit_amount=compact_sum("credit_amount"),
            )
        )
    )


def _with_rouble_amounts(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "oper_date",
        "account_rk",
        "debet_amount",
        f"{convert_to_roubles('debet_amount')} AS reduced_cource_debet",
        "credit_amount",
        f"{convert_to_roubles('credit_amount')} AS reduced_cource_credit",
    )


def compute_account_turnover(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, days: Collection[date]
) -> DataFrame:
    """Return one row per day and account with postings, converted at that day's exchange rate.

    Despite their names, the `reduced_cource_` columns are rouble amounts. Unmatched accounts are
    kept, and a missing rate defaults to 1. Postings are aggregated before the joins, which
    therefore see one row per account and day regardless of posting volume.
    """
    totals = compute_daily_totals(postings, days)
    return _with_rouble_amounts(
        totals_with_day_rate(totals, accounts, rates, get_month_starts(days))
    )


def turnover_by_day(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, days: Collection[date]
) -> DataFrame:
    """Return the same rows as `compute_account_turnover`, without partitioning them by account.

    Rates are joined on the aggregation keys, which avoids shuffling the totals a second time.
    """
    daily_rates = get_account_conversion_rates(accounts, rates, days)
    totals = compute_daily_totals(postings, days)
    return _with_rouble_amounts(
        totals.join(daily_rates, ["oper_date", "account_rk"], "left")
    )


def legacy_turnover(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, days: Collection[date]
) -> DataFrame:
    """Compute turnover under the legacy rules, for reconciliation with legacy marts.

    These rules do not select a single version, so the joins fan out: a row is duplicated for every
    version of its account, regardless of validity dates, and for every rate version valid that day.
    """
    account_versions = accounts.select("account_rk", "currency_rk")
    valid_rates = (
        rates.select("*", *named(oper_date=f"explode({date_array(days)})"))
        .filter("oper_date BETWEEN data_actual_date AND data_actual_end_date")
        .select("currency_rk", "oper_date", "reduced_cource")
    )
    totals_per_version = join_many_to_many(
        compute_daily_totals(postings, days), account_versions, ["account_rk"]
    )
    return _with_rouble_amounts(
        join_many_to_many(totals_per_version, valid_rates, ["currency_rk", "oper_date"])
    )
