"""The loan-holiday mart: each deal version with its repayment holidays and product name."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.functions.dates import in_dates
from tallyhouse.operators.skew import join_many_to_many
from tallyhouse.schemas import TableSpec
from tallyhouse.sources.extracts import read_extract
from tallyhouse.sources.warehouse import Warehouse

SOURCE_TABLES = (schemas.DEALS, schemas.HOLIDAYS, schemas.PRODUCTS)
MART_NAME = "loan_holiday_mart"

DEAL_VERSION_KEY = ["deal_rk", "effective_from_date"]
PRODUCT_VERSION_KEY = ["product_rk", "effective_from_date"]


class LoanSources(NamedTuple):
    """The mart's three source tables."""

    deals: DataFrame
    holidays: DataFrame
    products: DataFrame

    @classmethod
    def from_extracts(cls, spark: SparkSession, data_dir: str) -> LoanSources:
        """Read all delivered batches of each source from a directory of Parquet extracts."""
        return cls(*(read_extract(spark, data_dir, spec) for spec in SOURCE_TABLES))

    @classmethod
    def stored(cls, warehouse: Warehouse) -> LoanSources:
        """Read the current source tables from the warehouse."""
        return cls(*(warehouse.table(spec).read() for spec in SOURCE_TABLES))

    def by_name(self) -> dict[str, DataFrame]:
        """Return the source DataFrames keyed by table name."""
        return {spec.name: df for spec, df in zip(SOURCE_TABLES, self)}

    def distinct_deals(self) -> DataFrame:
        """Return the deals with exact duplicates removed across all delivered batches."""
        return self.deals.selectExpr(*schemas.DEALS.columns).distinct()

    def effective_on(self, days: Collection[date | None]) -> LoanSources:
        """Filter to the versions that take effect on `days`; None matches a null effective date."""
        predicate = in_dates("effective_from_date", filter(None, days))
        if None in days:
            predicate += " OR effective_from_date IS NULL"
        return LoanSources(*(df.filter(predicate) for df in self))


def build_loan_holiday_rows(sources: LoanSources) -> DataFrame:
    """Join each deal version to the holidays and products with the same effective date.

    Only deals are deduplicated, so duplicate holidays and products fan out the join. The output's
    effective dates come from the holiday and are null if there is none; the deal's own effective
    date is in `deal_effective_date`.
    """
    deals = sources.distinct_deals().drop("effective_to_date")
    holidays = sources.holidays.selectExpr(
        "*", "effective_from_date AS holiday_effective_date"
    )
    products = sources.products.select(*PRODUCT_VERSION_KEY, "product_name")
    deals_with_holidays = join_many_to_many(deals, holidays, DEAL_VERSION_KEY)
    source_columns = {
        "deal_number": "deal_num",
        "deal_effective_date": "effective_from_date",
        "effective_from_date": "holiday_effective_date",
    }
    return join_many_to_many(
        deals_with_holidays, products, PRODUCT_VERSION_KEY
    ).selectExpr(
        *(
            f"{source_columns.get(name, name)} AS {name}"
            for name in schemas.LOAN_HOLIDAY_MART.columns
        )
    )


def rebuild_loan_holiday_mart(
    warehouse: Warehouse,
    sources: LoanSources,
    spec: TableSpec = schemas.LOAN_HOLIDAY_MART,
) -> DataFrame:
    """Fully overwrite the mart, or the copy given by `spec`, and return the written rows."""
    started_at = warehouse.now()
    write_result = warehouse.table(spec).replace(build_loan_holiday_rows(sources))
    warehouse.log.record(
        started_at, f"rebuild_{spec}", rows_written=write_result.row_count
    )
    return write_result.rows


def refresh_loan_holiday_mart(
    warehouse: Warehouse, sources: LoanSources, days: Collection[date | None]
) -> DataFrame:
    """Incrementally refresh the deal versions that take effect on `days` and return the full mart.

    The effective date is part of every join key, so source rows for other dates are not read.
    """
    started_at = warehouse.now()
    mart = warehouse.table(schemas.LOAN_HOLIDAY_MART)
    write_result = mart.replace_slices(
        build_loan_holiday_rows(sources.effective_on(days)), days
    )
    warehouse.log.record(
        started_at, f"refresh_{mart.spec}", rows_written=write_result.row_count
    )
    return mart.read()
