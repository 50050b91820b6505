"""Reports on loan deals and their repayment holidays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.functions.dates import literal
from tallyhouse.functions.money import sum_total
from tallyhouse.marts.loan_holidays import DEAL_VERSION_KEY, LoanSources
from tallyhouse.operators.dedupe import keep_last
from tallyhouse.operators.intervals import merge_intervals
from tallyhouse.operators.skew import join_skewed

# Use the holiday's actual end date, falling back to the planned one while it is ongoing.
HOLIDAY_END_EXPR = "coalesce(loan_holiday_fact_finish_date, loan_holiday_finish_date)"


def _get_latest_as_of(
    df: DataFrame, key: str, day: date, *tiebreakers: str
) -> DataFrame:
    """Return the latest row per key effective on `day`; the highest `tiebreakers` win, in order."""
    effective_rows = df.filter(
        f"{key} IS NOT NULL AND {literal(day)} BETWEEN effective_from_date AND effective_to_date"
    )
    candidates = effective_rows.selectExpr(key, "effective_from_date", *tiebreakers)
    return keep_last(candidates, [key], candidates.columns[1:])


def build_portfolio(sources: LoanSources, clients: DataFrame, day: date) -> DataFrame:
    """Return deals effective on `day`, with client and product names and an `on_holiday` flag."""
    deals = _get_latest_as_of(
        sources.deals,
        "deal_rk",
        day,
        "load_date",
        "deal_sum",
        "client_rk",
        "product_rk",
    )
    client_names = _get_latest_as_of(
        clients, "client_rk", day, "~row_no AS earliness", "client_name"
    )
    product_names = _get_latest_as_of(
        sources.products, "product_rk", day, "load_date", "product_name"
    )
    deals_on_holiday = (
        sources.holidays.filter(
            f"{literal(day)} BETWEEN loan_holiday_start_date AND {HOLIDAY_END_EXPR}"
        )
        .selectExpr("deal_rk", "true AS resting")
        .distinct()
    )
    deals = deals.join(deals_on_holiday, "deal_rk", "left")
    deals = join_skewed(
        deals, client_names.select("client_rk", "client_name"), ["client_rk"]
    )
    deals = join_skewed(
        deals, product_names.select("product_rk", "product_name"), ["product_rk"]
    )
    return deals.selectExpr(
        "deal_rk",
        "deal_sum",
        "client_rk",
        "client_name",
        "product_rk",
        "product_name",
        "resting IS NOT NULL AS on_holiday",
    )


def compute_holiday_uptake(deals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Aggregate deal count and principal on holiday by date, department and deal type."""
    group_cols = ["effective_from_date", "department_rk", "deal_type_cd"]
    deal_principals = (
        deals.dropna(subset=DEAL_VERSION_KEY)
        .groupBy(*group_cols, "deal_rk")
        .agg(*named(principal="max(deal_sum)"))
    )
    holiday_flags = holidays.groupBy(*DEAL_VERSION_KEY).agg(
        *named(on_holiday="true", ended_early="any(loan_holiday_finish_flg)")
    )
    return (
        join_skewed(deal_principals, holiday_flags, DEAL_VERSION_KEY)
        .groupBy(*group_cols)
        .agg(
            *named(
                deal_count="count(*)",
                total_sum=sum_total("principal"),
                holiday_deals="count_if(on_holiday)",
                holiday_sum=sum_total("if(on_holiday, principal, NULL)"),
                ended_early_deals="count_if(ended_early)",
            )
        )
    )


def count_holiday_days(holidays: DataFrame) -> DataFrame:
    """Count each deal's holiday days and periods, merging overlaps, with its maximum overrun."""
    intervals = (
        holidays.select(
            "*", *named(starts="loan_holiday_start_date", ends=HOLIDAY_END_EXPR)
        )
        .filter("deal_rk IS NOT NULL AND starts <= ends")
        .groupBy("deal_rk", "starts")
        .agg(
            *named(
                last_end="max(ends)",
                overrun="max(datediff(ends, loan_holiday_last_possible_date))",
            )
        )
    )
    merged_intervals = merge_intervals(
        intervals, ["deal_rk"], "starts", "last_end", overrun="max(overrun)"
    )
    return merged_intervals.groupBy("deal_rk").agg(
        *named(
            holiday_days="CAST(sum(datediff(run_end, run_start) + 1) AS int)",
            spell_count="CAST(count(*) AS int)",
            first_date="min(run_start)",
            last_date="max(run_end)",
            overrun_days="greatest(max(overrun), 0)",
        )
    )
