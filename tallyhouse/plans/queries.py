"""End-to-end pipelines replayed from a directory of Parquet extracts in scratch warehouses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.books import ExtractLedger, WarehouseLedger
from tallyhouse.defaults import BUSINESS_DAY, RUN_DATE
from tallyhouse.functions.dates import Period, literal
from tallyhouse.loads import feeds
from tallyhouse.loads.screening import compute_loaded_rows
from tallyhouse.marts.exchange import export_form_101, export_path
from tallyhouse.marts.jobs import fill_daily_marts, fill_form_101, fill_turnover
from tallyhouse.marts.loan_holidays import LoanSources, rebuild_loan_holiday_mart
from tallyhouse.plans import loan_reload
from tallyhouse.plans.late_postings import apply_late_postings
from tallyhouse.plans.month_end import summarize_events
from tallyhouse.quality import repairs
from tallyhouse.quality.inspection import compare_violations, find_violations
from tallyhouse.session import map_concurrently, run_concurrently
from tallyhouse.sources.extracts import read_extract, split_first_delivery
from tallyhouse.sources.warehouse import Warehouse


def run_event_log(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    day: date = BUSINESS_DAY,
) -> DataFrame:
    """Build a month's marts, export Form 101, recompute a day's turnover, and summarize the log."""
    warehouse = Warehouse.scratch(spark)
    ledger = WarehouseLedger(warehouse, detail_from=ExtractLedger(spark, data_dir))
    fill_daily_marts(warehouse, ledger, Period.reported_on(run_date))
    fill_form_101(warehouse, ledger, run_date)
    export_form_101(warehouse, export_path(warehouse))
    fill_turnover(warehouse, ledger, [day])
    return summarize_events(warehouse)


def late_posting_recompute(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the marts as of `run_date`, apply late postings, and return the changed balances."""
    warehouse = Warehouse.scratch(spark)
    period = Period.reported_on(run_date)
    as_of_ledger = ExtractLedger(spark, data_dir, {feeds.POSTINGS: run_date})
    fill_daily_marts(
        warehouse, WarehouseLedger(warehouse, detail_from=as_of_ledger), period
    )

    raw_postings_df = read_extract(spark, data_dir, feeds.POSTINGS.table)
    late_postings_df = compute_loaded_rows(
        raw_postings_df.filter(f"load_date > {literal(run_date)}"), feeds.POSTINGS
    )
    ledger = WarehouseLedger(warehouse, detail_from=ExtractLedger(spark, data_dir))
    return apply_late_postings(warehouse, ledger, late_postings_df, period)


def reload_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare loan source and mart row counts before and after loading the later deliveries."""
    warehouse = Warehouse.scratch(spark)
    sources = LoanSources.from_extracts(spark, data_dir)
    first_deals_df, later_deals_df = split_first_delivery(sources.deals)
    first_products_df, later_products_df = split_first_delivery(sources.products)
    loan_reload.append_sources(warehouse, first_deals_df, first_products_df)
    rebuild_loan_holiday_mart(
        warehouse, loan_reload.read_loan_sources(warehouse, sources.holidays)
    )
    return loan_reload.reload_into_mart_v2(
        warehouse, sources.holidays, later_deals_df, later_products_df
    )


def loan_mart_partial_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the loan holiday mart from the first deliveries, then apply the rest incrementally."""
    warehouse = Warehouse.scratch(spark)
    sources = LoanSources.from_extracts(spark, data_dir)
    first_deals_df, later_deals_df = split_first_delivery(sources.deals)
    first_products_df, later_products_df = split_first_delivery(sources.products)
    rebuild_loan_holiday_mart(
        warehouse, LoanSources(first_deals_df, sources.holidays, first_products_df)
    )
    return loan_reload.refresh_affected_dates(
        warehouse, sources, later_deals_df, later_products_df
    )


def warehouse_repair_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare violations before and after repairing clients, daily sums and loan sources."""
    warehouse = Warehouse.scratch(spark)
    sources = LoanSources.from_extracts(spark, data_dir)
    first_deals_df, later_deals_df = split_first_delivery(sources.deals)
    first_products_df, later_products_df = split_first_delivery(sources.products)
    map_concurrently(
        spark,
        lambda spec: warehouse.table(spec).replace(read_extract(spark, data_dir, spec)),
        (schemas.CLIENTS, schemas.DAILY_SUMS, schemas.HOLIDAYS),
    )
    loan_reload.append_sources(warehouse, first_deals_df, first_products_df)
    rebuild_loan_holiday_mart(warehouse, LoanSources.stored(warehouse))

    before_df = find_violations(warehouse)
    run_concurrently(
        spark,
        lambda: repairs.propose_client_dedupe(warehouse).keep(),
        lambda: repairs.propose_opening_repair(warehouse).keep(),
        lambda: loan_reload.reload_into_mart_v2(
            warehouse, sources.holidays, later_deals_df, later_products_df
        ),
    )
    return compare_violations(
        before_df, find_violations(warehouse, loan_reload.LOAN_HOLIDAY_MART_V2)
    )
