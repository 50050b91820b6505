"""Reports on the daily opening and closing account balances supplied by the source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.functions.dates import Period
from tallyhouse.functions.money import sum_total
from tallyhouse.marts.balance_turnover import BalanceSources, join_currency_names
from tallyhouse.operators.skew import join_skewed
from tallyhouse.quality.continuity import ACCOUNT_DAY_KEY, known_closings

ACCOUNT_DATE_WINDOW = "OVER (PARTITION BY account_rk ORDER BY effective_date)"


def forward_fill_closings(daily_sums: DataFrame, period: Period) -> DataFrame:
    """Forward-fill each account's daily closing balance from its first known day through its last.

    A missing or ambiguous day takes the balance of the previous known day, given in `source_date`.
    """
    fill_end_date = f"coalesce(date_sub(lead(effective_date) {ACCOUNT_DATE_WINDOW}, 1), effective_date)"
    return (
        known_closings(daily_sums.filter(period.holds("effective_date")))
        .select(
            "account_rk",
            "account_out_sum",
            *named(source_date="effective_date", until=fill_end_date),
        )
        .selectExpr(
            "account_rk",
            "explode(sequence(source_date, until)) AS effective_date",
            "account_out_sum",
            "source_date",
        )
        .select("*", *named(is_filled="source_date < effective_date"))
    )


def _get_top_mart_rows(daily_sums: DataFrame) -> DataFrame:
    """Return the corrected mart's top row per account and day, ranked by closing, then opening.

    The mart joins each day's rows to all rows of the previous day. The top row can be derived
    from each day's maxima, which avoids that many-to-many join.
    """
    has_both_balances = "account_in_sum IS NOT NULL AND account_out_sum IS NOT NULL"
    daily_maxima = (
        daily_sums.dropna(subset=ACCOUNT_DAY_KEY)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            *named(
                best=f"max(struct(account_out_sum, account_in_sum)) FILTER (WHERE {has_both_balances})",
                top_closing="max(account_out_sum)",
                all_closed="every(account_out_sum IS NOT NULL)",
            )
        )
    )
    opening = """CASE
        WHEN NOT datediff(effective_date, earlier.effective_date) <=> 1 THEN best.account_in_sum
        WHEN earlier.all_closed THEN earlier.top_closing
        ELSE greatest(earlier.top_closing, best.account_in_sum)
    END"""
    previous_row = (
        f"lag(struct(effective_date, top_closing, all_closed)) {ACCOUNT_DATE_WINDOW}"
    )
    return (
        daily_maxima.select("*", *named(earlier=previous_row))
        .filter("best IS NOT NULL")
        .select(
            *ACCOUNT_DAY_KEY, *named(opening=opening, closing="best.account_out_sum")
        )
    )


def compute_monthly_department_sums(sources: BalanceSources) -> DataFrame:
    """Aggregate inflow, outflow and closing balance by month, department and currency."""
    monthly_totals = (
        _get_top_mart_rows(sources.daily_sums)
        .groupBy("account_rk", *named(month_start="trunc(effective_date, 'month')"))
        .agg(
            *named(
                money_in=sum_total("greatest(closing - opening, 0)"),
                money_out=sum_total("greatest(opening - closing, 0)"),
                last_closing="max_by(closing, effective_date)",
            )
        )
    )
    currency_names = sources.currency_names.select(
        "currency_cd", "currency_name"
    ).distinct()
    accounts = join_currency_names(sources.accounts, currency_names).distinct()
    return (
        join_skewed(accounts, monthly_totals, ["account_rk"], "inner")
        .groupBy("month_start", "department_rk", "currency_name")
        .agg(
            *named(
                account_count="count(*)",
                inflow=sum_total("money_in"),
                outflow=sum_total("money_out"),
                closing_sum=sum_total("last_closing"),
            )
        )
    )
