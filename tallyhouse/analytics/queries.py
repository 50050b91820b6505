"""Analytics queries over a directory of Parquet extracts.

Queries that read all their input through `open_ledger` also accept a loaded warehouse directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.analytics import (
    anomalies,
    estimates,
    forecast,
    networks,
    propensity,
    segments,
)
from tallyhouse.books import open_ledger
from tallyhouse.defaults import FORECAST_CUTOFF, TRAIN_BEFORE
from tallyhouse.sources.extracts import read_extract
from tallyhouse.sources.warehouse import Warehouse


def account_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by postings, to find groups that only transact internally."""
    return networks.find_transfer_groups(open_ledger(spark, data_dir).postings)


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by their PageRank centrality in the payment graph."""
    return networks.compute_pagerank(open_ledger(spark, data_dir).postings)


def unknown_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that may have received funds from accounts absent from the raw extract."""
    raw_accounts_df = read_extract(spark, data_dir, schemas.ACCOUNTS)
    return networks.trace_unknown_funds(
        open_ledger(spark, data_dir).postings, raw_accounts_df
    )


def connected_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients connected by shared loan agreements, to monitor them as a single exposure."""
    return networks.find_borrower_groups(read_extract(spark, data_dir, schemas.DEALS))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active accounts and account pairs per day and month from stored daily sketches."""
    postings = open_ledger(spark, data_dir).postings
    daily_sketches = estimates.store_daily_activity(Warehouse.scratch(spark), postings)
    return estimates.estimate_activity(daily_sketches)


def approx_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's distinct payees and payers, to identify hubs."""
    return estimates.estimate_counterparties(open_ledger(spark, data_dir).postings)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of posting amounts per currency, to set review thresholds."""
    ledger = open_ledger(spark, data_dir)
    return estimates.estimate_amount_percentiles(ledger.postings, ledger.accounts)


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts involved in a large share of all postings."""
    return estimates.find_busiest_accounts(open_ledger(spark, data_dir).postings)


def holiday_propensity(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict each newer deal's probability of a repayment holiday, training on older deals."""
    deals = read_extract(spark, data_dir, schemas.DEALS)
    holidays = read_extract(spark, data_dir, schemas.HOLIDAYS)
    return propensity.score_holiday_propensity(deals, holidays, train_before)


def balance_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each account's closing balance for the seven days after `cutoff`."""
    daily_sums = read_extract(spark, data_dir, schemas.DAILY_SUMS)
    return forecast.forecast_closing_balances(daily_sums, cutoff)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by their posting behaviour."""
    return segments.segment_accounts(open_ledger(spark, data_dir).postings)


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every posting, for review before the report is filed."""
    ledger = open_ledger(spark, data_dir)
    return anomalies.score_postings(ledger.postings, ledger.accounts, ledger.rates)
