"""Data quality checks on the stored client, daily sum and loan tables, before and after repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.functions import named
from tallyhouse.marts.loan_holidays import LoanSources
from tallyhouse.operators.merge import union_all
from tallyhouse.quality.continuity import with_previous_closing
from tallyhouse.schemas import TableSpec
from tallyhouse.sources.warehouse import Warehouse

FINDING_KEY = ["check_name", "record_rk", "effective_date"]
NULL_RECORD_KEY = "CAST(NULL AS bigint)"


def _count_violations(
    check_name: str, df: DataFrame, record_key: str, date_col: str, allowed: int = 0
) -> DataFrame:
    group_cols = named(
        check_name=f"'{check_name}'", record_rk=record_key, effective_date=date_col
    )
    return (
        df.groupBy(*group_cols)
        .agg(*named(faults=f"count(*) - {allowed}"))
        .filter("faults > 0")
    )


def _find_missing_dates(
    check_name: str, holidays_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    source_dates_df = source_df.select(
        *named(effective_date="effective_from_date")
    ).distinct()
    dated_holidays_df = holidays_df.dropna(subset="effective_from_date")
    required_dates_df = _count_violations(
        check_name, dated_holidays_df, NULL_RECORD_KEY, "effective_from_date"
    )
    return required_dates_df.join(source_dates_df, "effective_date", "left_anti")


def find_violations(
    warehouse: Warehouse, mart: TableSpec = schemas.LOAN_HOLIDAY_MART
) -> DataFrame:
    """Count violating rows per `FINDING_KEY` in the tables as stored at the time of the call."""
    clients_df, daily_sums_df, mart_df = (
        warehouse.table(spec).read()
        for spec in (schemas.CLIENTS, schemas.DAILY_SUMS, mart)
    )
    loan_sources = LoanSources.stored(warehouse)
    opening_breaks_df = with_previous_closing(daily_sums_df).filter(
        "account_in_sum IS NOT NULL AND (disputed OR account_in_sum <> previous_out_sum)"
    )
    missing_product_df = mart_df.filter("product_name IS NULL")
    return union_all(
        [
            _count_violations(
                "duplicate_client", clients_df, *schemas.CLIENTS.key, allowed=1
            ),
            _count_violations(
                "opening_break", opening_breaks_df, "account_rk", "effective_date"
            ),
            _find_missing_dates(
                "deal_date_missing", loan_sources.holidays, loan_sources.deals
            ),
            _find_missing_dates(
                "product_date_missing", loan_sources.holidays, loan_sources.products
            ),
            _count_violations(
                "mart_without_product",
                missing_product_df,
                "product_rk",
                "effective_from_date",
            ),
        ]
    )


def compare_violations(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return before and after violation counts per `FINDING_KEY`, with 0 for a missing side."""
    dfs_by_column = {"faults_before": before_df, "faults_after": after_df}
    combined_df = union_all(
        df.withColumnRenamed("faults", column) for column, df in dfs_by_column.items()
    )
    agg_exprs = {column: f"coalesce(sum({column}), 0)" for column in dfs_by_column}
    return combined_df.groupBy(FINDING_KEY).agg(*named(**agg_exprs))
