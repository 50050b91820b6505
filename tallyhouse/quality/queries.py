"""Data quality checks and repairs that run on a directory of Parquet extracts.

Queries that read all their input through an `open_` function also run on a warehouse directory.
"""

from __future__ import annotations

from decimal import Decimal
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.books import open_ledger, open_table
from tallyhouse.defaults import MONTH
from tallyhouse.functions.dates import Period
from tallyhouse.loads import feeds
from tallyhouse.loads.screening import validate_rows, get_valid_rows
from tallyhouse.marts.conversion import (
    ACCOUNT_VERSIONS,
    CURRENCY_VERSIONS,
    RATE_VERSIONS,
)
from tallyhouse.marts.loan_holidays import SOURCE_TABLES, LoanSources
from tallyhouse.operators.dedupe import repeated_keys
from tallyhouse.operators.merge import union_all
from tallyhouse.quality import constraints, continuity, loan_sources, postings, repairs
from tallyhouse.quality.versions import find_version_violations
from tallyhouse.schemas import TableSpec
from tallyhouse.sources.extracts import read_extract
from tallyhouse.sources.warehouse import Warehouse


def _create_warehouse_with_copy(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> Warehouse:
    """Copy an extract into a scratch warehouse for repair, since extracts are read-only."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(spec).replace(read_extract(spark, data_dir, spec))
    return warehouse


def _open_loan_sources(spark: SparkSession, data_dir: str) -> LoanSources:
    return LoanSources(*(open_table(spark, data_dir, spec) for spec in SOURCE_TABLES))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated client versions with the number of distinct rows for each."""
    clients = open_table(spark, data_dir, schemas.CLIENTS)
    return repeated_keys(clients.drop("row_no"), schemas.CLIENTS.key)


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the client table, keeping the first stored row of each version."""
    warehouse = _create_warehouse_with_copy(spark, data_dir, schemas.CLIENTS)
    return repairs.propose_client_dedupe(warehouse).keep()


def continuity_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each closing balance with the next day's opening and propose a correction."""
    return continuity.compare_with_next_day(
        open_table(spark, data_dir, schemas.DAILY_SUMS)
    )


def continuity_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each opening balance with the previous day's closing and propose a correction."""
    return continuity.compare_with_previous_day(
        open_table(spark, data_dir, schemas.DAILY_SUMS)
    )


def repair_opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sums with each opening balance set to the previous day's closing."""
    warehouse = _create_warehouse_with_copy(spark, data_dir, schemas.DAILY_SUMS)
    return repairs.propose_opening_repair(warehouse).keep().drop("disputed")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key, not-null, date and length constraint violations in the six raw bank feeds."""
    return union_all(
        constraints.violations(read_extract(spark, data_dir, feed.table), feed)
        for feed in feeds.BANK_FEEDS
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in the raw fact tables that are missing from their dimension."""
    return constraints.find_orphan_keys(cache(partial(read_extract, spark, data_dir)))


def validity_gaps_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and invalid intervals in account, currency and rate versions."""
    ledger = open_ledger(spark, data_dir)
    dimensions = {
        feeds.ACCOUNTS: ACCOUNT_VERSIONS,
        feeds.CURRENCIES: CURRENCY_VERSIONS,
        feeds.RATES: RATE_VERSIONS,
    }
    return union_all(
        find_version_violations(ledger.detail(feed), validity).selectExpr(
            f"'{feed.name}' AS table_name", "*"
        )
        for feed, validity in dimensions.items()
    )


def account_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the account versions as a non-overlapping history."""
    accounts = open_ledger(spark, data_dir).accounts
    return repairs.rebuild_account_history(Warehouse.scratch(spark), accounts)


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that may have been booked twice, since the load does not deduplicate them."""
    validated = validate_rows(
        read_extract(spark, data_dir, feeds.POSTINGS.table), feeds.POSTINGS
    )
    return postings.find_duplicate_postings(get_valid_rows(validated, feeds.POSTINGS))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match postings one-to-one with their reversals."""
    return postings.match_reversals(open_ledger(spark, data_dir).postings)


def double_entry_check(
    spark: SparkSession, data_dir: str, tolerance: Decimal = postings.TOLERANCE
) -> DataFrame:
    """Check whether each day's debits equal its credits in roubles."""
    ledger = open_ledger(spark, data_dir)
    return postings.compute_daily_imbalance(
        ledger.postings, ledger.accounts, ledger.rates, tolerance
    )


def missing_rate_exposure(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return foreign-currency turnover converted at rate 1 because no exchange rate applied."""
    ledger = open_ledger(spark, data_dir)
    period_postings = ledger.postings_on(period)
    return postings.find_unconverted_turnover(
        period_postings, ledger.accounts, ledger.rates, period
    )


def postings_outside_validity(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return turnover booked before an account opened, after it closed or between its versions."""
    ledger = open_ledger(spark, data_dir)
    return postings.find_turnover_outside_validity(
        ledger.postings_on(period), ledger.accounts, period
    )


def effective_period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the effective periods in the loan-holiday mart and in each of its sources."""
    return loan_sources.profile_effective_periods(_open_loan_sources(spark, data_dir))


def effective_period_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the effective dates the loan-holiday mart requires and when a source lacked them."""
    return loan_sources.find_missing_periods(_open_loan_sources(spark, data_dir))


def loan_mart_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deal versions that fan out in the loan-holiday mart, and the source responsible."""
    return loan_sources.find_fanout_versions(_open_loan_sources(spark, data_dir))
