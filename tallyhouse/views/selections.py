"""Views that filter rows and select columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.books import open_ledger
from tallyhouse.defaults import BUSINESS_DAY, MONTH
from tallyhouse.functions import named
from tallyhouse.functions.accounts import PASSIVE, is_active, is_rouble, signed_amount
from tallyhouse.functions.dates import Period
from tallyhouse.loads import feeds
from tallyhouse.loads.screening import is_dropped
from tallyhouse.marts.conversion import ACCOUNT_VERSIONS
from tallyhouse.operators.merge import conform_to_schema
from tallyhouse.sources.extracts import read_extract


def deals_in_mart_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform deals to the loan-holiday mart schema; columns from other sources are null."""
    deals = read_extract(spark, data_dir, schemas.DEALS).drop(*schemas.EFFECTIVE_DATES)
    return conform_to_schema(
        deals.withColumnRenamed("deal_num", "deal_number"), schemas.LOAN_HOLIDAY_COLUMNS
    )


def complete_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw postings that have both account keys, before date validation."""
    raw_postings = read_extract(spark, data_dir, schemas.POSTINGS)
    return raw_postings.filter(f"NOT {is_dropped(raw_postings, feeds.POSTINGS)}")


def day_book(spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY) -> DataFrame:
    """Return the postings booked on the given day."""
    return open_ledger(spark, data_dir).postings_on([day])


def period_book(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the postings booked in the given period."""
    return open_ledger(spark, data_dir).postings_on(period)


def competing_versions(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Return all account versions valid on a day, even those superseded by a later start date."""
    accounts = open_ledger(spark, data_dir).accounts
    return accounts.filter(ACCOUNT_VERSIONS.overlaps(Period.of_day(day)))


def rouble_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account versions with either of the rouble currency codes."""
    return open_ledger(spark, data_dir).accounts.filter(is_rouble())


def account_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account version's balance sheet side and the sign applied to its debits."""
    side_expr = f"""CASE
        WHEN {is_active()} THEN 'active'
        WHEN char_type <> '{PASSIVE}' THEN 'mistyped'
        ELSE 'passive'
    END"""
    return open_ledger(spark, data_dir).accounts.select(
        *schemas.ACCOUNTS.key,
        "char_type",
        *named(side=side_expr, debit_sign=signed_amount("1", is_active())),
    )
