"""Form 101: the monthly trial balance per second-order ledger account, in whole roubles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.functions.accounts import (
    is_active,
    is_rouble,
    ledger_account,
    signed_amount,
)
from tallyhouse.functions.dates import Period, literal
from tallyhouse.functions.money import as_roubles, net_debit_amount, round_for_report
from tallyhouse.marts.balances import account_totals, with_version_count
from tallyhouse.marts.conversion import LEDGER_VERSIONS
from tallyhouse.operators.skew import join_skewed
from tallyhouse.operators.validity import get_latest_versions_in_period
from tallyhouse.schemas import FORM_101_FIGURES, FORM_101_MEASURES

# The join key needs a cast: `ledger_account` is text in the report and numeric in the chart.
CHART_KEY = {"ledger_account": "CAST(ledger_account AS int)"}


def _select_report_columns(report_df: DataFrame, period: Period) -> DataFrame:
    return report_df.selectExpr(
        f"{literal(period.first)} AS from_date",
        f"{literal(period.last)} AS to_date",
        "chapter",
        "ledger_account",
        "characteristic",
        *FORM_101_FIGURES,
    )


def form_101(
    opening: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    period: Period,
    scale: int = 0,
) -> DataFrame:
    """Build Form 101, with one row per ledger account and account type across all currencies.

    Each account's balance is counted once, under its latest version in the period. Every figure is
    summed exactly and rounded once, to `scale` decimal places.
    """
    currency_filters = {
        "rub": is_rouble(),
        "val": f"NOT {is_rouble()}",
        "total": "true",
    }
    figure_exprs = {
        f"{measure}_{suffix}": round_for_report(
            f"sum(if({condition}, {measure}, 0))", scale
        )
        for measure in FORM_101_MEASURES
        for suffix, condition in currency_filters.items()
    }
    report_df = (
        account_totals(opening, turnover, accounts, period)
        .groupBy(*named(ledger_account=ledger_account(), characteristic="char_type"))
        .agg(*named(**figure_exprs))
    )
    chapters = get_latest_versions_in_period(chart, LEDGER_VERSIONS, period).select(
        "ledger_account", "chapter"
    )
    return _select_report_columns(join_skewed(report_df, chapters, CHART_KEY), period)


def _multiply_roubles(amount: str, multiplier: str) -> str:
    """Multiply a rouble amount by a count, with casts that preserve all ten decimal places."""
    return f"CAST({amount} AS decimal(30,10)) * CAST({multiplier} AS decimal(7,0))"


def legacy_form_101(
    opening: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    period: Period,
    scale: int = 0,
) -> DataFrame:
    """Build Form 101 under the legacy rules, to reconcile with reports filed under them.

    The rules cover only rouble accounts with an opening row and a single version that starts in the
    period. Each balance is counted once per day with turnover, and every figure once per version of
    the ledger account. This fan-out is reproduced with multipliers instead of duplicate rows.
    """
    eligible_accounts = with_version_count(accounts).filter(
        f"version_count = 1 AND {period.holds('data_actual_date')} AND {is_rouble()}"
    )
    turnover_totals = (
        turnover.filter(period.holds("oper_date"))
        .groupBy("account_rk")
        .agg(
            *named(
                busy_days="count(*)",
                debits=as_roubles("sum(reduced_cource_debet)"),
                credits=as_roubles("sum(reduced_cource_credit)"),
            )
        )
    )
    closing_balance = f"coalesce(balance_out_rub, 0) + {signed_amount(net_debit_amount('debits', 'credits'), is_active())}"
    multiplier = "coalesce(busy_days, 1)"
    account_exprs = {
        "balance_in_rub": _multiply_roubles("balance_out_rub", multiplier),
        "balance_in_total": _multiply_roubles("balance_out_rub", multiplier),
        "turn_deb_rub": "if(busy_days IS NULL, 0, debits)",
        "turn_deb_total": "debits",
        "turn_cre_rub": "if(busy_days IS NULL, 0, credits)",
        "turn_cre_total": "credits",
        "balance_out_rub": _multiply_roubles(closing_balance, multiplier),
        "balance_out_total": _multiply_roubles(closing_balance, multiplier),
    }
    ledger_totals = (
        eligible_accounts.join(
            opening.select("account_rk", "balance_out_rub"), "account_rk"
        )
        .join(turnover_totals, "account_rk", "left")
        .groupBy(*named(ledger_account=ledger_account(), characteristic="char_type"))
        .agg(*named(**{name: f"sum({value})" for name, value in account_exprs.items()}))
    )
    chapters = chart.groupBy("ledger_account", "chapter").agg(
        *named(versions="count(*)")
    )
    figure_exprs = {
        name: round_for_report(
            _multiply_roubles(name, "versions") if name in account_exprs else "0", scale
        )
        for name in FORM_101_FIGURES
    }
    report_df = join_skewed(ledger_totals, chapters, CHART_KEY, "inner").select(
        "chapter", "ledger_account", "characteristic", *named(**figure_exprs)
    )
    return _select_report_columns(report_df, period)
