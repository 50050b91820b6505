"""Form 101 reports: subtotals, restatements, reconciliations and drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.functions.accounts import (
    first_order_account,
    is_active,
    is_rouble,
    ledger_account,
    signed_amount,
)
from tallyhouse.functions.dates import Period, get_month_starts
from tallyhouse.functions.money import (
    as_roubles,
    convert_to_roubles,
    round_for_report,
    sum_roubles,
)
from tallyhouse.marts.balances import with_version_count
from tallyhouse.marts.conversion import ACCOUNT_VERSIONS, with_debit_and_credit_rates
from tallyhouse.marts.form101 import CHART_KEY
from tallyhouse.operators.ordering import top_per_group
from tallyhouse.operators.skew import join_skewed
from tallyhouse.operators.validity import get_latest_versions_in_period
from tallyhouse.schemas import FORM_101_FIGURES, FORM_101_MEASURES

REPORT_KEY = ["ledger_account", "characteristic"]


def compute_subtotals(report_df: DataFrame) -> DataFrame:
    """Roll up the report totals by first-order ledger account, chapter and balance sheet side."""
    levels = ["characteristic", "chapter", "ledger1_account"]
    totals = {
        f"{name}_total": round_for_report(f"sum({name}_total)")
        for name in FORM_101_MEASURES
    }
    level_name = (
        "CASE grouping_id() WHEN 0 THEN 'ledger1' WHEN 1 THEN 'chapter' ELSE 'side' END"
    )
    return (
        report_df.select(
            "*", *named(ledger1_account=first_order_account("ledger_account"))
        )
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(*named(level_name=level_name, report_rows="count(*)", **totals))
        .select("level_name", *levels, "report_rows", *totals)
    )


def find_restated_figures(filed_df: DataFrame, restated_df: DataFrame) -> DataFrame:
    """Return the figures that differ between two reports, treating missing lines as zero."""

    def unpivot_figures(report_df: DataFrame, value_col: str) -> DataFrame:
        return report_df.unpivot(
            REPORT_KEY, list(FORM_101_FIGURES), "measure_name", value_col
        )

    value_cols = ("filed_value", "restated_value")
    return (
        unpivot_figures(filed_df, "filed_value")
        .unionByName(
            unpivot_figures(restated_df, "restated_value"), allowMissingColumns=True
        )
        .groupBy(*REPORT_KEY, "measure_name")
        .agg(
            *named(
                **{
                    name: round_for_report(f"coalesce(sum({name}), 0)")
                    for name in value_cols
                }
            )
        )
        .select(
            "*", *named(difference=round_for_report("restated_value - filed_value"))
        )
        .filter("difference <> 0")
    )


def reconcile_carry_over(
    closing_df: DataFrame, accounts_df: DataFrame, period: Period
) -> DataFrame:
    """Reconcile each report line's closing balance with its opening balance in the next `period`.

    `closing_df` holds the account totals as filed, and `accounts_df` the currently known account
    versions. Differences come from accounts that left the report or moved to another line.
    """
    line_key = (
        f"struct({ledger_account()} AS ledger_account, char_type AS characteristic)"
    )
    old_df = closing_df.select("account_rk", *named(old=line_key, amount="balance_out"))
    new_df = get_latest_versions_in_period(
        accounts_df, ACCOUNT_VERSIONS, period
    ).select("account_rk", *named(new=line_key))
    conditions = {
        "closing_rub": "line = old",
        "left_rub": "new IS NULL",
        "moved_out_rub": "line <> new",
        "moved_in_rub": "line <> old",
        "opening_rub": "line = new",
    }
    sums = {
        name: sum_roubles(f"if({cond}, amount, NULL)")
        for name, cond in conditions.items()
    }
    return (
        old_df.join(new_df, "account_rk", "full")
        .select(
            "*", *named(line="explode(array_compact(array(old, nullif(new, old))))")
        )
        .groupBy("line.ledger_account", "line.characteristic")
        .agg(*named(**sums))
    )


def find_unbalanced_accounts(account_totals_df: DataFrame) -> DataFrame:
    """Return accounts whose opening balance plus net turnover differs from the closing balance."""
    net_turnover = signed_amount("turn_deb - turn_cre", is_active())
    return account_totals_df.select(
        "account_rk",
        *named(ledger_account=ledger_account(), characteristic="char_type"),
        *FORM_101_MEASURES,
        *named(difference=as_roubles(f"balance_out - balance_in - {net_turnover}")),
    ).filter("difference <> 0")


def find_legacy_omissions(
    opening_df: DataFrame, accounts_df: DataFrame, chart_df: DataFrame, period: Period
) -> DataFrame:
    """Return reported accounts that the legacy Form 101 omits, with the first matching `reason`."""
    reported_df = get_latest_versions_in_period(
        with_version_count(accounts_df), ACCOUNT_VERSIONS, period
    ).select("*", *named(ledger_account=ledger_account()))
    balances_df = opening_df.selectExpr(
        "account_rk", "balance_out_rub AS balance_in", "true AS opened"
    )
    chart_keys_df = chart_df.selectExpr("ledger_account", "true AS charted").distinct()
    reason = f"""CASE
        WHEN NOT {is_rouble()} THEN 'foreign_currency'
        WHEN version_count > 1 THEN 'several_versions'
        WHEN NOT ({period.holds("data_actual_date")}) THEN 'opened_earlier'
        WHEN opened IS NULL THEN 'no_opening_balance'
        WHEN charted IS NULL THEN 'not_in_chart'
    END"""
    return (
        join_skewed(
            reported_df.join(balances_df, "account_rk", "left"),
            chart_keys_df,
            CHART_KEY,
        )
        .select("account_rk", "ledger_account", *named(reason=reason), "balance_in")
        .filter("reason IS NOT NULL")
    )


def get_top_accounts_by_turnover(
    turnover_df: DataFrame, accounts_df: DataFrame, period: Period, top_n: int
) -> DataFrame:
    """Return the `top_n` accounts by rouble turnover per ledger account, with their shares."""
    gross_turnover = (
        "coalesce(reduced_cource_debet, 0) + coalesce(reduced_cource_credit, 0)"
    )
    ledger_lookup_df = get_latest_versions_in_period(
        accounts_df, ACCOUNT_VERSIONS, period
    ).select("account_rk", *named(ledger_account=ledger_account()))
    per_account_df = (
        turnover_df.groupBy("account_rk")
        .agg(*named(turnover_rub=sum_roubles(gross_turnover)))
        .join(ledger_lookup_df, "account_rk")
    )
    per_ledger_df = per_account_df.groupBy("ledger_account").agg(
        *named(ledger_rub="sum(turnover_rub)")
    )
    top_df = top_per_group(
        per_account_df, "ledger_account", "turnover_rub DESC, account_rk", top_n
    )
    return top_df.join(per_ledger_df, "ledger_account").selectExpr(
        "ledger_account",
        "place",
        "account_rk",
        "turnover_rub",
        "try_divide(double(turnover_rub), double(ledger_rub)) AS share",
    )


def build_correspondence_sheet(
    postings_df: DataFrame, accounts_df: DataFrame, rates_df: DataFrame, period: Period
) -> DataFrame:
    """Aggregate postings by debit and credit ledger account; unknown ledger accounts are null."""
    enriched_df = with_debit_and_credit_rates(
        postings_df.filter(period.holds("oper_date")),
        accounts_df.select("*", *named(ledger=ledger_account())),
        rates_df,
        get_month_starts(period),
        attributes=["ledger"],
    )
    return enriched_df.groupBy("debet_ledger", "credit_ledger").agg(
        *named(
            posting_count="count(*)",
            debet_rub=sum_roubles(
                convert_to_roubles("debet_amount", "debet_reduced_cource")
            ),
            credit_rub=sum_roubles(
                convert_to_roubles("credit_amount", "credit_reduced_cource")
            ),
        )
    )
