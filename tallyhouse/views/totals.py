"""Views built on aggregations and window functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.books import open_ledger
from tallyhouse.functions import named
from tallyhouse.functions.accounts import is_rouble
from tallyhouse.functions.money import as_total, convert_to_roubles, sum_roubles
from tallyhouse.marts.balances import NET_DEBIT
from tallyhouse.marts.conversion import totals_with_day_rate
from tallyhouse.marts.loan_holidays import LoanSources
from tallyhouse.marts.turnover import compute_daily_totals, explode_posting_legs
from tallyhouse.operators.validity import collect_distinct_months
from tallyhouse.quality.continuity import ACCOUNT_DAY_KEY, known_closings
from tallyhouse.sources.extracts import read_extract


def debits_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum debits per debited account; the total is null if all of its amounts are null."""
    return (
        open_ledger(spark, data_dir)
        .postings.groupBy(*named(account_rk="debet_account_rk"))
        .agg(*named(debet_amount=as_total("sum(debet_amount)")))
    )


def daily_turnover_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily turnover in roubles for rouble, foreign-currency and all accounts."""
    ledger = open_ledger(spark, data_dir)
    totals = compute_daily_totals(ledger.postings)
    months = collect_distinct_months(ledger.postings, "oper_date")
    totals_with_rates = totals_with_day_rate(
        totals, ledger.accounts, ledger.rates, months, ["currency_code"]
    )
    split_conditions = {
        "rub": is_rouble(),
        "val": f"NOT {is_rouble()}",
        "total": "true",
    }
    agg_exprs = {
        f"{side}_{split}": sum_roubles(
            f"if({condition}, {convert_to_roubles(f'{side}_amount')}, NULL)"
        )
        for side in ("debet", "credit")
        for split, condition in split_conditions.items()
    }
    return totals_with_rates.groupBy("oper_date").agg(*named(**agg_exprs))


def repeated_account_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate account-day keys in the daily sums, which cause join fan-out in the mart."""
    daily_sums = read_extract(spark, data_dir, schemas.DAILY_SUMS)
    return (
        daily_sums.groupBy(*ACCOUNT_DAY_KEY)
        .agg(*named(row_count="count(*)"))
        .filter("row_count > 1")
    )


def first_client_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest row number for each client version."""
    clients = read_extract(spark, data_dir, schemas.CLIENTS)
    return clients.groupBy(*schemas.CLIENTS.key).agg(*named(row_no="min(row_no)"))


def distinct_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated deal rows that feed the loan-holiday mart."""
    return LoanSources.from_extracts(spark, data_dir).distinct_deals()


def posted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct accounts that appear in any posting."""
    return (
        explode_posting_legs(open_ledger(spark, data_dir).postings)
        .select("account_rk")
        .distinct()
    )


def numbered_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each account's versions in chronological order."""
    row_number_expr = (
        "row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date)"
    )
    return open_ledger(spark, data_dir).accounts.select(
        "*", *named(version_no=row_number_expr)
    )


def running_net_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's debits minus credits per day with postings, and the running total."""
    running_window = (
        "PARTITION BY account_rk ORDER BY oper_date ROWS UNBOUNDED PRECEDING"
    )
    return compute_daily_totals(open_ledger(spark, data_dir).postings).select(
        "oper_date",
        "account_rk",
        *named(
            net_debit=as_total(NET_DEBIT),
            running_net_debit=as_total(f"sum({NET_DEBIT}) OVER ({running_window})"),
        ),
    )


def closings_with_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous and next day's values to each known closing balance; null across a gap."""
    over_clause = "OVER (PARTITION BY account_rk ORDER BY effective_date)"

    def build_adjacent_closing_expr(offset_fn: str) -> str:
        is_adjacent = f"abs(datediff(effective_date, {offset_fn}(effective_date) {over_clause})) = 1"
        return f"if({is_adjacent}, {offset_fn}(account_out_sum) {over_clause}, NULL)"

    return known_closings(read_extract(spark, data_dir, schemas.DAILY_SUMS)).select(
        "*",
        *named(
            previous_out_sum=build_adjacent_closing_expr("lag"),
            next_out_sum=build_adjacent_closing_expr("lead"),
        ),
    )
