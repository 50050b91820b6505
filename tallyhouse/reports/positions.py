"""Reports on the ledger's daily balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.functions.accounts import is_rouble, signed_amount
from tallyhouse.functions.money import (
    as_roubles,
    as_total,
    convert_to_roubles,
    rate_or_one,
    sum_roubles,
    sum_total,
)
from tallyhouse.marts.conversion import ACCOUNT_VERSIONS, RATE_VERSIONS
from tallyhouse.operators.intervals import merge_intervals
from tallyhouse.operators.skew import join_skewed
from tallyhouse.operators.validity import get_versions_as_of


def revalue_balances(
    account_totals: DataFrame, accounts: DataFrame, rates: DataFrame, day: date
) -> DataFrame:
    """Revalue foreign-currency closing balances as of `day` and compare with rouble book value."""
    fx_accounts = get_versions_as_of(accounts, ACCOUNT_VERSIONS, day).filter(
        f"NOT {is_rouble()}"
    )
    closing_balances = account_totals.selectExpr(
        "account_rk", "closing_amount AS balance_out", "balance_out AS booked_rub"
    )
    fx_balances = fx_accounts.select("account_rk", "currency_rk").join(
        closing_balances, "account_rk"
    )
    day_rates = get_versions_as_of(rates, RATE_VERSIONS, day).select(
        "currency_rk", "reduced_cource"
    )
    return join_skewed(fx_balances, day_rates, ["currency_rk"]).select(
        *fx_balances.columns,
        *named(
            reduced_cource=rate_or_one("reduced_cource"),
            revalued_rub=convert_to_roubles("balance_out"),
            difference_rub=as_roubles(
                f"{convert_to_roubles('balance_out')} - booked_rub"
            ),
        ),
    )


def compute_currency_positions(daily_balances: DataFrame) -> DataFrame:
    """Compute each currency's daily net position (active minus passive) and day-over-day change."""
    currency_window = "OVER (PARTITION BY currency_rk ORDER BY oper_date)"
    is_consecutive = f"datediff(oper_date, lag(oper_date) {currency_window}) = 1"
    day_change = f"if({is_consecutive}, net_position - lag(net_position) {currency_window}, NULL)"
    return (
        daily_balances.groupBy("oper_date", "currency_rk")
        .agg(
            *named(
                account_count="count(*)",
                active_balance=sum_total("if(is_active, balance_out, NULL)"),
                passive_balance=sum_total("if(is_active, NULL, balance_out)"),
                net_position=sum_total(signed_amount("balance_out", "is_active")),
                net_position_rub=sum_roubles(
                    signed_amount("balance_out_rub", "is_active")
                ),
            )
        )
        .select("*", *named(day_change=as_total(day_change)))
    )


def compute_average_balances(daily_balances: DataFrame) -> DataFrame:
    """Compute each account's average, minimum and maximum rouble balance and first peak date."""
    peak = "max(balance_out_rub) OVER (PARTITION BY account_rk)"
    # Casting the sum to a lower precision gives the quotient a scale of 18, enough to avoid
    # double rounding when it is rounded to cents.
    average = "CAST(sum(balance_out_rub) AS decimal(30,10)) / CAST(count(*) AS int)"
    return (
        daily_balances.select("*", *named(peak=peak))
        .groupBy("account_rk")
        .agg(
            *named(
                day_count="CAST(count(*) AS int)",
                average_rub=as_total(average),
                min_rub="min(balance_out_rub)",
                max_rub="max(balance_out_rub)",
                peak_date="min(if(balance_out_rub = peak, oper_date, NULL))",
            )
        )
    )


def find_negative_balance_periods(daily_balances: DataFrame) -> DataFrame:
    """Return each account's periods of consecutive negative-balance days, with their minimums."""
    negative_periods = merge_intervals(
        daily_balances.filter("balance_out < 0"),
        ["account_rk"],
        "oper_date",
        "oper_date",
        lowest="min(struct(balance_out, oper_date))",
    )
    return negative_periods.select(
        "account_rk",
        *named(
            from_date="run_start",
            to_date="run_end",
            day_count="datediff(run_end, run_start) + 1",
            lowest_balance="lowest.balance_out",
            lowest_date="lowest.oper_date",
        ),
    )
