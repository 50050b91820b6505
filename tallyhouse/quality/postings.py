"""Data quality checks on postings: duplicates, reversals, unbalanced entries and missing rates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.functions import named
from tallyhouse.functions.accounts import is_rouble
from tallyhouse.functions.dates import Period, get_month_starts
from tallyhouse.functions.money import (
    as_roubles,
    as_total,
    convert_to_roubles,
    sum_roubles,
    sum_total,
)
from tallyhouse.marts.conversion import (
    ACCOUNT_VERSIONS,
    get_daily_rates,
    with_debit_and_credit_rates,
)
from tallyhouse.marts.turnover import compute_daily_totals
from tallyhouse.operators.skew import join_skewed, repeat_rows
from tallyhouse.operators.validity import join_as_of, collect_distinct_months

# Maximum debit/credit difference, in roubles, before a posting counts as unbalanced.
TOLERANCE = Decimal(1)


def find_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Return groups of identical postings with their load date range and excess debit amount."""
    return (
        postings.groupBy(*schemas.POSTINGS.columns)
        .agg(
            *named(
                copy_count="count(*)",
                first_load_date="min(load_date)",
                last_load_date="max(load_date)",
            )
        )
        .filter("copy_count > 1")
        .select(
            "*", *named(excess_debet_amount=as_total("debet_amount * (copy_count - 1)"))
        )
    )


def match_reversals(postings: DataFrame) -> DataFrame:
    """Match the n-th posting per key, by date, with the n-th posting in the opposite direction.

    The match key is two accounts and two positive amounts; a reversal swaps both. Postings are not
    given row numbers, since one key may have millions of rows. Each direction is counted per day
    instead, and the cumulative counts split the sequence 1, 2, 3... into ranges within which both
    dates are constant.
    """
    match_key = ["low_rk", "high_rk", "low_amount", "high_amount"]
    key_window = f"PARTITION BY {', '.join(match_key)}"
    daily_counts = (
        postings.filter("debet_account_rk <> credit_account_rk")
        .filter("debet_amount > 0 AND credit_amount > 0")
        .select("*", *named(upward="debet_account_rk < credit_account_rk"))
        .groupBy(
            *named(
                low_rk="least(debet_account_rk, credit_account_rk)",
                high_rk="greatest(debet_account_rk, credit_account_rk)",
                low_amount="if(upward, debet_amount, credit_amount)",
                high_amount="if(upward, credit_amount, debet_amount)",
            ),
            "upward",
            "oper_date",
        )
        .agg(*named(postings="count(*)"))
    )
    bidirectional_counts = daily_counts.select(
        "*",
        *named(
            mirrored=f"min(upward) OVER ({key_window}) < max(upward) OVER ({key_window})"
        ),
    ).filter("mirrored")

    running_count = f"sum(postings) OVER ({key_window}, upward ORDER BY oper_date ROWS UNBOUNDED PRECEDING)"
    desc_window = f"{key_window} ORDER BY last_number DESC"
    matched_ranges = (
        bidirectional_counts.select("*", *named(last_number=running_count))
        .select(
            *match_key,
            *named(
                up_date=f"min(if(upward, oper_date, NULL)) OVER ({desc_window})",
                down_date=f"min(if(upward, NULL, oper_date)) OVER ({desc_window})",
                pairs=f"last_number - lead(last_number, 1, 0) OVER ({desc_window})",
            ),
        )
        .filter("up_date IS NOT NULL AND down_date IS NOT NULL")
    )
    is_upward_first = "up_date <= down_date"
    originals = matched_ranges.select(
        *named(
            oper_date="least(up_date, down_date)",
            debet_account_rk=f"if({is_upward_first}, low_rk, high_rk)",
            credit_account_rk=f"if({is_upward_first}, high_rk, low_rk)",
            debet_amount=f"if({is_upward_first}, low_amount, high_amount)",
            credit_amount=f"if({is_upward_first}, high_amount, low_amount)",
            reversal_date="greatest(up_date, down_date)",
            days_between="abs(datediff(up_date, down_date))",
        ),
        "pairs",
    )
    return repeat_rows(originals, "pairs")


def compute_daily_imbalance(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Compare daily debits and credits in roubles, and count incomplete and unbalanced postings."""
    months = collect_distinct_months(postings, "oper_date")
    rouble_amounts = with_debit_and_credit_rates(
        postings, accounts, rates, months
    ).select(
        "oper_date",
        *named(
            debit=convert_to_roubles("debet_amount", "debet_reduced_cource"),
            credit=convert_to_roubles("credit_amount", "credit_reduced_cource"),
        ),
    )
    return (
        rouble_amounts.groupBy("oper_date")
        .agg(
            *named(
                posting_count="count(*)",
                incomplete_count="count_if(debit IS NULL OR credit IS NULL)",
                unbalanced_count=f"count_if(abs(debit - credit) > {tolerance:f}BD)",
                debet_rub=sum_roubles("debit"),
                credit_rub=sum_roubles("credit"),
            )
        )
        .select("*", *named(difference_rub=as_roubles("debet_rub - credit_rub")))
    )


def find_unconverted_turnover(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """Return turnover that defaulted to rate 1, per day and foreign currency, with the reason."""
    months = get_month_starts(period)
    versions = ACCOUNT_VERSIONS.narrow(accounts, "currency_rk", "currency_code")
    fx_turnover = join_as_of(
        compute_daily_totals(postings, period),
        versions,
        ACCOUNT_VERSIONS,
        "oper_date",
        months,
    ).filter(f"NOT {is_rouble()}")
    currency_totals = fx_turnover.groupBy("oper_date", "currency_rk").agg(
        *named(
            account_count="count(*)",
            debet_amount=sum_total("debet_amount"),
            credit_amount=sum_total("credit_amount"),
        )
    )
    daily_rates = get_daily_rates(rates, months).select("*", *named(has_version="true"))
    return (
        join_skewed(currency_totals, daily_rates, ["currency_rk", "oper_date"])
        .filter("reduced_cource IS NULL")
        .selectExpr(
            "oper_date",
            "currency_rk",
            "if(has_version, 'null_rate', 'no_version') AS reason",
            "account_count",
            "debet_amount",
            "credit_amount",
        )
    )


def find_turnover_outside_validity(
    postings: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Return turnover of known accounts on days with no valid version, which balances exclude."""
    lifetimes = accounts.groupBy("account_rk").agg(
        *named(opened="min(data_actual_date)", closed="max(data_actual_end_date)")
    )
    versions = ACCOUNT_VERSIONS.narrow(accounts, "true AS is_valid")
    unmatched_turnover = join_as_of(
        compute_daily_totals(postings, period),
        versions,
        ACCOUNT_VERSIONS,
        "oper_date",
        get_month_starts(period),
    ).filter("is_valid IS NULL")
    timing = """CASE
        WHEN oper_date < opened THEN 'before_opening'
        WHEN oper_date > closed THEN 'after_closing'
        ELSE 'in_gap'
    END"""
    return unmatched_turnover.join(lifetimes, "account_rk").select(
        "oper_date",
        "account_rk",
        *named(timing=timing),
        "debet_amount",
        "credit_amount",
    )
