"""The balance-turnover mart: accounts with their daily opening and closing balances."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.operators.skew import join_many_to_many, join_skewed
from tallyhouse.quality.continuity import (
    ACCOUNT_DAY_KEY,
    CORRECTED_OPENING_EXPR,
    shift_closings_to_next_day,
)
from tallyhouse.sources.extracts import get_latest_delivery, read_extract
from tallyhouse.sources.warehouse import Warehouse

# Default currency name for codes missing from the lookup table.
UNKNOWN_CURRENCY = "-1"


class BalanceSources(NamedTuple):
    """The mart's three source tables."""

    accounts: DataFrame
    daily_sums: DataFrame
    currency_names: DataFrame

    @classmethod
    def stored(cls, warehouse: Warehouse) -> BalanceSources:
        """Read the current source tables from the warehouse."""
        specs = (schemas.BRANCH_ACCOUNTS, schemas.DAILY_SUMS, schemas.CURRENCY_NAMES)
        return cls(*(warehouse.table(spec).read() for spec in specs))

    @classmethod
    def from_extracts(cls, spark: SparkSession, folder: str) -> BalanceSources:
        """Read the sources from Parquet extracts, using the latest delivery for currency names."""
        currencies = get_latest_delivery(
            read_extract(spark, folder, schemas.CURRENCIES)
        )
        return cls(
            read_extract(spark, folder, schemas.BRANCH_ACCOUNTS),
            read_extract(spark, folder, schemas.DAILY_SUMS),
            currencies.selectExpr(
                "currency_code AS currency_cd", "code_iso_char AS currency_name"
            ),
        )


def join_currency_names(accounts: DataFrame, currency_names: DataFrame) -> DataFrame:
    """Add `currency_name` to each account. Duplicate codes in the lookup table fan out the rows."""
    lookup_df = currency_names.select("currency_cd", "currency_name")
    return join_skewed(accounts, lookup_df, ["currency_cd"]).selectExpr(
        "account_rk",
        f"coalesce(currency_name, '{UNKNOWN_CURRENCY}') AS currency_name",
        "department_rk",
    )


def build_balance_turnover_rows(
    sources: BalanceSources, *, corrected: bool
) -> DataFrame:
    """Left join accounts to their daily balances; accounts without any get null balances.

    If `corrected`, opening balances are replaced by the previous day's closing balance. Sources are
    not deduplicated, so duplicate rows in any of them produce duplicate mart rows.
    """
    daily_sums = sources.daily_sums
    if corrected:
        daily_sums = join_many_to_many(
            daily_sums, shift_closings_to_next_day(daily_sums), ACCOUNT_DAY_KEY
        ).selectExpr(
            "account_rk",
            "effective_date",
            f"{CORRECTED_OPENING_EXPR} AS account_in_sum",
            "account_out_sum",
        )
    accounts = join_currency_names(sources.accounts, sources.currency_names)
    # Keep the daily balances on the left of the join so that a skewed account can be split.
    matched_df = join_many_to_many(daily_sums, accounts, ["account_rk"], "inner")
    keys_with_balances = sources.daily_sums.select("account_rk").distinct()
    unmatched_df = join_skewed(
        accounts, keys_with_balances, ["account_rk"], "left_anti"
    )
    combined_df = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    return combined_df.selectExpr(*schemas.BALANCE_TURNOVER_MART.columns)


def rebuild_balance_turnover_mart(
    warehouse: Warehouse, sources: BalanceSources
) -> DataFrame:
    """Overwrite the mart with corrected rows, and return the stored result."""
    started_at = warehouse.now()
    mart = warehouse.table(schemas.BALANCE_TURNOVER_MART)
    result = mart.replace(build_balance_turnover_rows(sources, corrected=True))
    warehouse.log.record(
        started_at, f"rebuild_{mart.spec}", rows_written=result.row_count
    )
    return result.rows
