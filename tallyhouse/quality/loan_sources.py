"""Diagnose missing periods and join fan-out in the loan-holiday mart from its source tables.

These checks matter most when fan-out has made the mart very large, so they multiply row counts
instead of materializing the joined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.functions import named
from tallyhouse.functions.dates import date_array
from tallyhouse.marts.loan_holidays import (
    DEAL_VERSION_KEY,
    MART_NAME,
    PRODUCT_VERSION_KEY,
    LoanSources,
)
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.skew import join_skewed
from tallyhouse.sources.extracts import collect_load_dates


def _count_deal_version_rows(sources: LoanSources) -> DataFrame:
    """Count each deal version's distinct rows, and its `joined_rows` after the product join."""
    product_counts = sources.products.groupBy(*PRODUCT_VERSION_KEY).agg(
        *named(matches="count(*)")
    )
    return (
        join_skewed(sources.distinct_deals(), product_counts, PRODUCT_VERSION_KEY)
        .groupBy(*DEAL_VERSION_KEY)
        .agg(
            *named(
                deal_rows="count(*)",
                product_rows="coalesce(max(matches), 0)",
                joined_rows="sum(coalesce(matches, 1))",
            )
        )
    )


def find_fanout_versions(sources: LoanSources) -> DataFrame:
    """Return deal versions that fan out to multiple mart rows, with row counts per source."""
    holiday_counts = sources.holidays.groupBy(*DEAL_VERSION_KEY).agg(
        *named(holidays="count(*)")
    )
    return (
        _count_deal_version_rows(sources)
        .dropna(subset=DEAL_VERSION_KEY)
        .join(holiday_counts, DEAL_VERSION_KEY, "left")
        .selectExpr(
            *DEAL_VERSION_KEY,
            "deal_rows",
            "coalesce(holidays, 0) AS holiday_rows",
            "product_rows",
            "joined_rows * coalesce(holidays, 1) AS mart_rows",
        )
        .filter("mart_rows > 1")
    )


def count_mart_rows_by_period(sources: LoanSources) -> DataFrame:
    """Compute the mart's `row_count` for each effective date range."""
    holiday_counts = sources.holidays.groupBy(
        *DEAL_VERSION_KEY, "effective_to_date"
    ).agg(*named(holidays="count(*)"))
    return (
        _count_deal_version_rows(sources)
        .join(holiday_counts, DEAL_VERSION_KEY, "left")
        .selectExpr(
            "if(holidays IS NULL, NULL, effective_from_date) AS effective_from_date",
            "effective_to_date",
            "joined_rows * coalesce(holidays, 1) AS mart_rows",
        )
        .groupBy(*schemas.EFFECTIVE_DATES)
        .agg(*named(row_count="sum(mart_rows)"))
    )


def profile_effective_periods(sources: LoanSources) -> DataFrame:
    """Count rows per effective period in each source table and in the mart."""
    profiles = {
        name: df.groupBy(*schemas.EFFECTIVE_DATES).agg(*named(row_count="count(*)"))
        for name, df in sources.by_name().items()
    }
    profiles[MART_NAME] = count_mart_rows_by_period(sources)
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in profiles.items()
    )


def find_missing_periods(sources: LoanSources) -> DataFrame:
    """Count deal and product rows after each load, for every effective date the mart requires.

    Warehouse tables have no load dates, so their current state is reported with a null `load_date`.
    """
    required_dates = (
        count_mart_rows_by_period(sources)
        .filter("effective_from_date IS NOT NULL")
        .groupBy("effective_from_date")
        .agg(*named(mart_rows="sum(row_count)"))
    )

    def compute_coverage(table_name: str, source_df: DataFrame) -> DataFrame:
        has_load_date = "load_date" in source_df.columns
        null_date = "CAST(NULL AS date)"
        load_dates = (
            date_array(collect_load_dates(source_df))
            if has_load_date
            else f"array({null_date})"
        )
        delivered_on = named(delivered_on="load_date" if has_load_date else null_date)
        load_counts = source_df.groupBy("effective_from_date", *delivered_on).count()
        return (
            required_dates.join(load_counts, "effective_from_date", "left")
            .select("*", *named(load_date=f"explode({load_dates})"))
            .groupBy("load_date", "effective_from_date", "mart_rows")
            .agg(
                *named(
                    source_rows="sum(if(delivered_on > load_date, 0, coalesce(count, 0)))"
                )
            )
            .selectExpr(
                f"'{table_name}' AS table_name", "*", "source_rows = 0 AS is_missing"
            )
        )

    deal_coverage = compute_coverage(schemas.DEALS.name, sources.deals)
    return deal_coverage.unionByName(
        compute_coverage(schemas.PRODUCTS.name, sources.products)
    )
