"""Backfill the stored loan sources with redelivered rows and update the loan holiday mart."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.functions import named
from tallyhouse.marts.loan_holidays import (
    MART_NAME,
    LoanSources,
    rebuild_loan_holiday_mart,
    refresh_loan_holiday_mart,
)
from tallyhouse.operators.merge import count_changes, union_all
from tallyhouse.session import map_concurrently
from tallyhouse.sources.warehouse import Warehouse

LOAN_HOLIDAY_MART_V2 = replace(
    schemas.LOAN_HOLIDAY_MART, name=f"{schemas.LOAN_HOLIDAY_MART.name}_v2"
)


def read_loan_sources(warehouse: Warehouse, holidays_df: DataFrame) -> LoanSources:
    """Read the stored deals and products. Holidays are passed in, as another system owns them."""
    return LoanSources.stored(warehouse)._replace(holidays=holidays_df)


def append_sources(
    warehouse: Warehouse, deals_df: DataFrame, products_df: DataFrame
) -> None:
    """Append rows to the deals and products tables."""
    dfs_by_table = {schemas.DEALS: deals_df, schemas.PRODUCTS: products_df}
    map_concurrently(
        warehouse.spark,
        lambda spec: warehouse.table(spec).append(dfs_by_table[spec]),
        dfs_by_table,
    )


def reload_into_mart_v2(
    warehouse: Warehouse,
    holidays_df: DataFrame,
    new_deals_df: DataFrame,
    new_products_df: DataFrame,
) -> DataFrame:
    """Append the new rows, rebuild the mart as `LOAN_HOLIDAY_MART_V2`, and compare row counts.

    The original mart is left unchanged so that consumers can migrate once the counts are approved.
    """
    dfs_before = read_loan_sources(warehouse, holidays_df).by_name()
    dfs_before[MART_NAME] = warehouse.table(schemas.LOAN_HOLIDAY_MART).read()
    append_sources(warehouse, new_deals_df, new_products_df)
    updated_sources = read_loan_sources(warehouse, holidays_df)
    dfs_after = updated_sources.by_name()
    dfs_after[MART_NAME] = rebuild_loan_holiday_mart(
        warehouse, updated_sources, LOAN_HOLIDAY_MART_V2
    )

    counts_df = union_all(
        df.selectExpr(f"'{table_name}' AS table_name", f"count(*) AS {count_col}")
        for count_col, dfs in {
            "rows_before": dfs_before,
            "rows_after": dfs_after,
        }.items()
        for table_name, df in dfs.items()
    )
    return (
        counts_df.groupBy("table_name")
        .agg(*named(rows_before="max(rows_before)", rows_after="max(rows_after)"))
        .select("*", *named(rows_added="rows_after - rows_before"))
    )


def refresh_affected_dates(
    warehouse: Warehouse,
    sources: LoanSources,
    new_deals_df: DataFrame,
    new_products_df: DataFrame,
) -> DataFrame:
    """Rebuild the mart partitions for the new rows' effective dates and count changes in each.

    `sources` must already include the new rows.
    """
    mart = warehouse.table(schemas.LOAN_HOLIDAY_MART)
    affected_dates_df = union_all(
        df.selectExpr("effective_from_date AS deal_effective_date")
        for df in (new_deals_df, new_products_df)
    )
    old_df = mart.read()
    refreshed_df = refresh_loan_holiday_mart(
        warehouse, sources, mart.slices_of(affected_dates_df)
    )
    return count_changes(old_df, refreshed_df, "deal_effective_date")
