"""Reconcile a day's computed closing balances against a snapshot that may omit some accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.books import Books
from tallyhouse.functions import named
from tallyhouse.functions.dates import ONE_DAY
from tallyhouse.loads.bank import read_deliveries
from tallyhouse.loads.feeds import BALANCES, Feed
from tallyhouse.loads.screening import (
    get_accepted_rows,
    get_rejected_rows,
    validate_rows,
)
from tallyhouse.marts.balances import compute_opening_balances
from tallyhouse.marts.stored import (
    BalancesNotComputedError,
    computed_days,
    computed_days_metadata,
)
from tallyhouse.sources.csv import WESTERN
from tallyhouse.sources.deliveries import Delivery
from tallyhouse.sources.warehouse import Warehouse

STATUS_EXPR = """CASE
    WHEN delivered IS NULL THEN 'not_delivered'
    WHEN computed IS NULL THEN 'not_computed'
    WHEN delivered.currency_rk <> computed.currency_rk THEN 'other_currency'
    WHEN NOT delivered.balance_out <=> computed.balance_out THEN 'differs'
    ELSE 'agrees'
END"""


def reconcile_balances(computed_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Compare balances per account, keeping the delivered one and falling back to the computed."""
    joined_df = computed_df.select("account_rk", *named(computed="struct(*)")).join(
        delivered_df.select("account_rk", *named(delivered="struct(*)")),
        "account_rk",
        "full",
    )
    difference_expr = "delivered.balance_out - computed.balance_out"
    return joined_df.select(
        "*", *named(settled="coalesce(delivered, computed)", status=STATUS_EXPR)
    ).select(
        "settled.*",
        "status",
        *named(
            computed_balance="computed.balance_out",
            delivered_balance="delivered.balance_out",
            difference=f"if(status = 'other_currency', NULL, {difference_expr})",
        ),
    )


def _read_computed_balances(warehouse: Warehouse, day: date) -> DataFrame:
    mart = warehouse.table(schemas.BALANCE_MART)
    if day not in computed_days(mart):
        raise BalancesNotComputedError(day)
    return mart.read([day])


def reconcile_day(warehouse: Warehouse, ledger: Books, day: date) -> DataFrame:
    """Reconcile `day` against its loaded snapshot and return each account's next opening balance.

    The result is written to a separate table, leaving the balance mart unchanged.
    """
    started_at = warehouse.now()
    table = warehouse.table(schemas.RECONCILED_BALANCES)
    delivered_df = compute_opening_balances(
        warehouse.table(schemas.BALANCES).read([day]), ledger.rates, day
    )
    reconciled_df = reconcile_balances(
        _read_computed_balances(warehouse, day), delivered_df
    )
    write_result = table.replace_slices(
        reconciled_df, [day], computed_days_metadata(computed_days(table) | {day})
    )
    warehouse.log.record(
        started_at, f"settle_balances {day}", rows_written=write_result.row_count
    )
    return write_result.rows.select(
        *(
            "account_rk",
            "status",
            "computed_balance",
            "delivered_balance",
            "difference",
        ),
        *named(opening_balance="balance_out", opening_rub="balance_out_rub"),
    )


def reconcile_snapshot(
    warehouse: Warehouse,
    ledger: Books,
    day: date,
    path: str,
    fallback: str = WESTERN,
    feed: Feed = BALANCES,
) -> DataFrame:
    """Load CSV files with the balance feed's schema and rules, then run `reconcile_day`."""
    _read_computed_balances(warehouse, day)
    delivery = Delivery(day + ONE_DAY, path, fingerprint="")
    validated_df = validate_rows(
        read_deliveries(warehouse.spark, feed, [delivery], fallback), feed
    )
    quarantine = warehouse.table(feed.quarantine_table)
    existing_rejects_df = quarantine.read([delivery.load_date])
    quarantine.append(
        get_rejected_rows(validated_df, feed).exceptAll(existing_rejects_df)
    )
    warehouse.table(feed.table).upsert(
        get_accepted_rows(validated_df, feed).drop("load_date")
    )
    return reconcile_day(warehouse, ledger, day)
