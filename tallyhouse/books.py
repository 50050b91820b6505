"""Typed ledger tables for marts and reports, backed by either a warehouse or raw extracts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse import schemas
from tallyhouse.functions.dates import Period, in_dates, literal, format_date
from tallyhouse.loads import feeds
from tallyhouse.loads.feeds import Feed
from tallyhouse.loads.screening import compute_loaded_rows
from tallyhouse.marts.balances import (
    account_totals,
    active_balances,
    compute_opening_balances,
)
from tallyhouse.marts.form101 import form_101
from tallyhouse.marts.stored import (
    BalancesNotComputedError,
    computed_days,
    read_opening_balances,
)
from tallyhouse.marts.turnover import compute_account_turnover
from tallyhouse.schemas import TableSpec
from tallyhouse.sources.extracts import read_extract
from tallyhouse.sources.warehouse import Warehouse


class Books(ABC):
    """Provides the detail tables, each as of its first access, and datasets derived from them."""

    @abstractmethod
    def detail(self, feed: Feed) -> DataFrame:
        """Return the detail table for a feed."""

    def facts_on(self, feed: Feed, days: Collection[date]) -> DataFrame:
        """Return the postings or balance snapshots for `days`, without reading other dates."""
        return self.detail(feed).filter(in_dates(feed.table.sliced_by, days))

    def postings_on(self, days: Collection[date]) -> DataFrame:
        """Return the postings booked on `days`, a `Period` or any other collection of dates."""
        return self.facts_on(feeds.POSTINGS, days)

    def delivered_balances(self, day: date) -> DataFrame:
        """Return the source balance snapshot for `day` in the balance mart schema."""
        return compute_opening_balances(
            self.facts_on(feeds.BALANCES, [day]), self.rates, day
        )

    def turnover(self, days: Collection[date]) -> DataFrame:
        """Return account turnover for `days`."""
        return compute_account_turnover(
            self.postings_on(days), self.accounts, self.rates, days
        )

    def opening(self, period: Period) -> DataFrame:
        """Return the opening balances, as of the day before the period."""
        return self.delivered_balances(period.eve)

    @cached_property
    def postings(self) -> DataFrame:
        """Double-entry postings."""
        return self.detail(feeds.POSTINGS)

    @cached_property
    def snapshots(self) -> DataFrame:
        """Source balance snapshots."""
        return self.detail(feeds.BALANCES)

    @cached_property
    def accounts(self) -> DataFrame:
        """Account versions."""
        return self.detail(feeds.ACCOUNTS)

    @cached_property
    def currencies(self) -> DataFrame:
        """Currency versions."""
        return self.detail(feeds.CURRENCIES)

    @cached_property
    def rates(self) -> DataFrame:
        """Exchange-rate versions."""
        return self.detail(feeds.RATES)

    @cached_property
    def chart(self) -> DataFrame:
        """Versions of the chart of ledger accounts."""
        return self.detail(feeds.LEDGER_ACCOUNTS)

    def daily_balances(self, period: Period) -> DataFrame:
        """Return each account's balance for every day of the period on which it is valid."""
        return active_balances(
            self.opening(period), self.turnover(period), self.accounts, period
        )

    def account_totals(self, period: Period) -> DataFrame:
        """Return each account's opening balance, turnover and closing balance."""
        return account_totals(
            self.opening(period), self.turnover(period), self.accounts, period
        )

    def form_101(self, period: Period) -> DataFrame:
        """Return the Form 101 trial balance for the period."""
        opening_df = self.opening(period)
        turnover_df = self.turnover(period)
        return form_101(opening_df, turnover_df, self.accounts, self.chart, period)


class WarehouseLedger(Books):
    """Ledger backed by warehouse tables.

    Turnover missing from the mart is computed from the postings. Missing opening balances fall
    back to that day's snapshot; if it is absent or may be partial, `BalancesNotComputedError` is
    raised.

    If `detail_from` is given, only the marts are read from the warehouse, which avoids loading the
    detail tables for a one-off run.
    """

    def __init__(self, warehouse: Warehouse, detail_from: Books | None = None) -> None:
        self._warehouse = warehouse
        self._detail_from = detail_from

    def detail(self, feed: Feed) -> DataFrame:
        if self._detail_from:
            return self._detail_from.detail(feed)
        return self._warehouse.table(feed.table).read()

    def facts_on(self, feed: Feed, days: Collection[date]) -> DataFrame:
        if self._detail_from:
            return self._detail_from.facts_on(feed, days)
        return self._warehouse.table(feed.table).read_apart(days)

    def turnover(self, days: Collection[date]) -> DataFrame:
        mart = self._warehouse.table(schemas.TURNOVER_MART)
        stored_days = computed_days(mart).intersection(days)
        missing_days = sorted(set(days) - stored_days)
        stored_df = mart.read(stored_days)
        return (
            stored_df.unionByName(super().turnover(missing_days))
            if missing_days
            else stored_df
        )

    def opening(self, period: Period) -> DataFrame:
        if (
            stored_df := read_opening_balances(self._warehouse, period.eve)
        ) is not None:
            return stored_df
        # Once balances have been rolled forward, a later snapshot may cover only some accounts.
        first_computed_day = min(
            computed_days(self._warehouse.table(schemas.BALANCE_MART)), default=date.max
        )
        if (
            first_computed_day < period.eve
            or self.facts_on(feeds.BALANCES, [period.eve]).isEmpty()
        ):
            raise BalancesNotComputedError(period.eve)
        return super().opening(period)


class ExtractLedger(Books):
    """Ledger computed on the fly from the feeds' Parquet extracts, using the same rules as loads.

    `max_load_dates` enables point-in-time reads: it maps a feed to the last load date to include.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_load_dates: Mapping[Feed, date] | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._delivered_by = max_load_dates or {}

    def _delivered(self, feed: Feed) -> DataFrame:
        raw_df = read_extract(self._spark, self._folder, feed.table)
        if feed in self._delivered_by:
            raw_df = raw_df.filter(f"load_date <= {literal(self._delivered_by[feed])}")
        return raw_df

    def detail(self, feed: Feed) -> DataFrame:
        return compute_loaded_rows(self._delivered(feed), feed)

    def facts_on(self, feed: Feed, days: Collection[date]) -> DataFrame:
        # Each date has only one valid string form, so the filter can be pushed down before parsing.
        date_filter = col(feed.table.sliced_by).isin(
            [format_date(day, feed.date_mask) for day in days]
        )
        return compute_loaded_rows(
            self._delivered(feed).filter(date_filter), feed, dates_checked=True
        )


def open_ledger(spark: SparkSession, folder: str) -> Books:
    """Open the ledger in `folder`, which may contain a loaded warehouse or a set of extracts."""
    warehouse = Warehouse(spark, folder)
    if warehouse.table(schemas.POSTINGS).exists():
        return WarehouseLedger(warehouse)
    return ExtractLedger(spark, folder)


def open_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a source table from the warehouse in `folder`, falling back to its extract."""
    table = Warehouse(spark, folder).table(spec)
    return table.read() if table.exists() else read_extract(spark, folder, spec)
