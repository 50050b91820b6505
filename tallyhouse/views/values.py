"""Views that show how scalar values are parsed, converted, defaulted and rounded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.books import open_ledger
from tallyhouse.defaults import MONTH
from tallyhouse.functions import named
from tallyhouse.functions.accounts import first_order_account, ledger_account
from tallyhouse.functions.dates import Period, from_epoch, parse_date
from tallyhouse.functions.money import (
    as_roubles,
    convert_to_roubles,
    rate_or_one,
    round_for_report,
)
from tallyhouse.loads.feeds import BANK_FEEDS
from tallyhouse.marts.conversion import (
    ACCOUNT_VERSIONS,
    totals_with_day_rate,
    with_debit_and_credit_rates,
)
from tallyhouse.marts.turnover import compute_daily_totals
from tallyhouse.operators.merge import conform_to_schema, union_all
from tallyhouse.operators.validity import (
    explode_daily_versions_in_period,
    collect_distinct_months,
)
from tallyhouse.schemas import DATE, TEXT
from tallyhouse.sources.extracts import read_extract

LISTING_NAME_WIDTH = 40


def date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw date strings in the bank feeds with their counts and parsed dates."""
    return union_all(
        read_extract(spark, data_dir, feed.table)
        .unpivot(
            [],
            [c for c, sql_type in feed.columns.items() if sql_type == DATE],
            "column_name",
            "text",
        )
        .filter("text <> ''")
        .groupBy("column_name", "text")
        .agg(*named(row_count="count(*)"))
        .select(
            *named(table_name=f"'{feed.name}'", day=parse_date("text", feed.date_mask)),
            "*",
        )
        for feed in BANK_FEEDS
    )


def deals_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every deal column to string, as it would appear in a CSV extract."""
    deals = read_extract(spark, data_dir, schemas.DEALS)
    return conform_to_schema(deals, dict.fromkeys(schemas.DEALS.columns, TEXT))


def numeric_account_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each account version's number as a decimal, since it overflows a 64-bit integer."""
    numeric_expr = f"to_number(account_number, '{'9' * 21}')"
    return open_ledger(spark, data_dir).accounts.select(
        *schemas.ACCOUNTS.key, "account_number", *named(account_numeric=numeric_expr)
    )


def ledger_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first- and second-order ledger accounts from each account version's number."""
    return open_ledger(spark, data_dir).accounts.select(
        *schemas.ACCOUNTS.key,
        *named(
            ledger1_account=f"CAST({first_order_account()} AS int)",
            ledger_account=f"CAST({ledger_account()} AS int)",
        ),
    )


def deal_names_to_width(
    spark: SparkSession, data_dir: str, width: int = LISTING_NAME_WIDTH
) -> DataFrame:
    """Truncate each deal name to `width` characters and count the characters removed."""
    return read_extract(spark, data_dir, schemas.DEALS).select(
        "deal_rk",
        "deal_name",
        *named(
            fitted_name=f"substr(deal_name, 1, {width})",
            lost_characters=f"greatest(length(deal_name) - {width}, 0)",
        ),
    )


def posting_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each posting as an account statement line; null if the debit amount is null."""
    description_expr = (
        "oper_date || ' Dt ' || debet_account_rk || ' Ct ' || credit_account_rk "
        "|| ' ' || debet_amount"
    )
    return open_ledger(spark, data_dir).postings.select(
        "oper_date", *named(description=description_expr)
    )


def turnover_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals with the defaults used for balances: 0 for amounts, 1 for the rate."""
    ledger = open_ledger(spark, data_dir)
    totals = compute_daily_totals(ledger.postings)
    months = collect_distinct_months(ledger.postings, "oper_date")
    return totals_with_day_rate(totals, ledger.accounts, ledger.rates, months).select(
        "oper_date",
        "account_rk",
        *named(
            debet_amount="coalesce(debet_amount, 0)",
            credit_amount="coalesce(credit_amount, 0)",
            rate=rate_or_one("reduced_cource"),
        ),
    )


def postings_in_roubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each posting's debit and credit to roubles and compute their exact difference."""
    ledger = open_ledger(spark, data_dir)
    months = collect_distinct_months(ledger.postings, "oper_date")
    return with_debit_and_credit_rates(
        ledger.postings, ledger.accounts, ledger.rates, months
    ).select(
        *schemas.POSTINGS.columns,
        *named(
            debet_rub=convert_to_roubles("debet_amount", "debet_reduced_cource"),
            credit_rub=convert_to_roubles("credit_amount", "credit_reduced_cource"),
            difference_rub=as_roubles("debet_rub - credit_rub"),
        ),
    )


def rounded_opening_balances(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return each opening rouble balance, both exact and rounded as in the report and its copy."""
    return (
        open_ledger(spark, data_dir)
        .opening(period)
        .select(
            "account_rk",
            "balance_out_rub",
            *named(
                whole=round_for_report("balance_out_rub"),
                to_tenths=round_for_report("balance_out_rub", 1),
            ),
        )
    )


def posting_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per booking date and add the opening and run dates of their monthly report."""
    return (
        open_ledger(spark, data_dir)
        .postings.groupBy("oper_date")
        .agg(*named(posting_count="count(*)"))
        .select(
            "*",
            *named(
                opening_date="date_sub(trunc(oper_date, 'month'), 1)",
                run_date="add_months(trunc(oper_date, 'month'), 1)",
                days_left="datediff(run_date, oper_date)",
            ),
        )
    )


def open_account_days(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return one row per account and valid day in the period, with that day's account number."""
    versions = ACCOUNT_VERSIONS.narrow(
        open_ledger(spark, data_dir).accounts, "account_number"
    )
    return explode_daily_versions_in_period(versions, ACCOUNT_VERSIONS, "day", period)


def delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per load date and add that date's UTC midnight in scheduler formats."""
    return (
        read_extract(spark, data_dir, schemas.POSTINGS)
        .groupBy("load_date")
        .agg(*named(row_count="count(*)"))
        .select(
            "*",
            *named(
                epoch_seconds="unix_date(load_date) * 86400L",
                execution_datetime=from_epoch("epoch_seconds"),
                iso_text="replace(string(execution_datetime), ' ', 'T')",
            ),
        )
    )
