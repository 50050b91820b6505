"""Point-in-time lookups of account versions and exchange rates."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.functions.dates import in_dates, get_month_starts
from tallyhouse.operators.skew import join_skewed
from tallyhouse.operators.validity import (
    ValidityColumns,
    explode_daily_versions,
    compute_validity_masks,
    join_as_of,
    join_validity_masks,
)

ACCOUNT_VERSIONS = ValidityColumns(
    "account_rk", "data_actual_date", "data_actual_end_date"
)
CURRENCY_VERSIONS = ValidityColumns(
    "currency_rk", "data_actual_date", "data_actual_end_date"
)
RATE_VERSIONS = CURRENCY_VERSIONS
LEDGER_VERSIONS = ValidityColumns(
    "ledger_account", "start_date", "end_date", open_ended=True
)


def get_daily_rates(rates: DataFrame, months: Sequence[date]) -> DataFrame:
    """Return `reduced_cource` per `currency_rk` and `oper_date`, for days with a rate version."""
    versions = RATE_VERSIONS.narrow(rates, "reduced_cource")
    return explode_daily_versions(versions, RATE_VERSIONS, "oper_date", months)


def _get_versions_with_rates(
    accounts: DataFrame,
    rates: DataFrame,
    months: Sequence[date],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return the accounts' validity masks with `_rates`, a map of day of month to exchange rate."""
    rate_map_expr = (
        "map_from_entries(collect_list(struct(day(oper_date), reduced_cource)))"
    )
    monthly_rates = (
        get_daily_rates(rates, months)
        .groupBy("currency_rk", *named(_month="trunc(oper_date, 'month')"))
        .agg(*named(_rates=rate_map_expr))
    )
    versions = ACCOUNT_VERSIONS.narrow(accounts, "currency_rk", *attributes)
    validity_masks = compute_validity_masks(versions, ACCOUNT_VERSIONS, months)
    return join_skewed(validity_masks, monthly_rates, ["currency_rk", "_month"])


def get_account_conversion_rates(
    accounts: DataFrame, rates: DataFrame, days: Collection[date]
) -> DataFrame:
    """Return `reduced_cource` per `account_rk` and `oper_date`, where it is known and is not 1."""
    return (
        _get_versions_with_rates(accounts, rates, get_month_starts(days))
        .selectExpr(
            "account_rk", "_month", "_won", "explode(_rates) AS (_day, reduced_cource)"
        )
        .filter("getbit(_won, _day) = 1 AND reduced_cource <> 1")
        .select(
            "account_rk",
            *named(oper_date="date_add(_month, _day - 1)"),
            "reduced_cource",
        )
        .filter(in_dates("oper_date", days))
    )


def totals_with_day_rate(
    totals: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    months: Sequence[date],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Like `with_day_rate`, for one row per account and day. The result is partitioned by account.

    Rates are joined to the account versions first, so the totals are never shuffled by currency.
    """
    versions_with_rates = _get_versions_with_rates(accounts, rates, months, attributes)
    joined_df = join_validity_masks(
        totals, versions_with_rates, "account_rk", "oper_date", months
    )
    return joined_df.select("*", *named(reduced_cource="_rates[day(oper_date)]")).drop(
        "_rates"
    )


def with_day_rate(
    facts: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    months: Sequence[date],
    *,
    side: str | None = None,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Add the account's `currency_rk`, other `attributes` and exchange rate as of `oper_date`.

    The rate, `reduced_cource`, is null where the account, the rate version or its value is
    missing. For postings, `side` is 'debet' or 'credit': it selects the account join key and
    prefixes the names of the added columns.
    """
    prefix = f"{side}_" if side else ""
    added_columns = (
        f"{name} AS {prefix}{name}" for name in ("currency_rk", *attributes)
    )
    versions = ACCOUNT_VERSIONS.narrow(accounts, *added_columns)
    enriched_df = join_as_of(
        facts, versions, ACCOUNT_VERSIONS, "oper_date", months, on=f"{prefix}account_rk"
    )
    daily_rates = get_daily_rates(rates, months).withColumnRenamed(
        "reduced_cource", f"{prefix}reduced_cource"
    )
    return join_skewed(
        enriched_df,
        daily_rates,
        {"currency_rk": f"{prefix}currency_rk", "oper_date": "oper_date"},
    )


def with_debit_and_credit_rates(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    months: Sequence[date],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Apply `with_day_rate` to both the debit and the credit side of postings."""
    for side in ("debet", "credit"):
        postings = with_day_rate(
            postings, accounts, rates, months, side=side, attributes=attributes
        )
    return postings
