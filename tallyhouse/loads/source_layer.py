"""Load the deal, product and currency-name CSV files into `rd` without validation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.functions import named
from tallyhouse.functions.dates import ISO_FORMAT, parse_date
from tallyhouse.schemas import DATE, TEXT, TableSpec
from tallyhouse.session import map_concurrently
from tallyhouse.sources.csv import CYRILLIC, read_csv
from tallyhouse.sources.deliveries import find_deliveries
from tallyhouse.sources.warehouse import Warehouse

# Table metadata key for the deliveries already appended, as a map of load date to fingerprint.
APPENDED_DELIVERIES_KEY = "appended"


def append_deliveries(
    warehouse: Warehouse, spec: TableSpec, inbox: str, *, again: bool = False
) -> None:
    """Append each new delivery in full, in date order, without deduplicating rows.

    A retry skips deliveries that were already appended; `again` re-appends all of them. Otherwise a
    delivery that changed after it was appended raises an error, as its rows cannot be rolled back.
    """
    table = warehouse.table(spec)
    table.create()
    for delivery in find_deliveries(warehouse.spark, inbox, spec.name):
        load_date = str(delivery.load_date)
        fingerprints = table.mark(APPENDED_DELIVERIES_KEY, {})
        if load_date in fingerprints and not again:
            if fingerprints[load_date] != delivery.fingerprint:
                raise ValueError(f"{delivery.path} has changed since it was appended")
            continue
        started_at = warehouse.now()
        delivery_df = read_csv(
            warehouse.spark, delivery.path, spec.columns, fallback=CYRILLIC
        )
        result = table.append(
            delivery_df,
            {APPENDED_DELIVERIES_KEY: fingerprints | {load_date: delivery.fingerprint}},
        )
        warehouse.log.record(
            started_at, f"load_{spec.name} {load_date}", rows_written=result.row_count
        )


def load_deals_and_products(
    warehouse: Warehouse, inbox: str, *, again: bool = False
) -> None:
    """Append the new deliveries of both loan feeds."""
    map_concurrently(
        warehouse.spark,
        lambda spec: append_deliveries(warehouse, spec, inbox, again=again),
        (schemas.DEALS, schemas.PRODUCTS),
    )


def list_stored_loan_records(warehouse: Warehouse) -> DataFrame:
    """Return the union of all stored deal and product rows, for reviewing what was appended."""

    def read_records(spec: TableSpec, prefix: str, amount_expr: str) -> DataFrame:
        id_columns = named(table_name=f"'{spec.name}'", record_rk=f"{prefix}_rk")
        value_columns = named(record_name=f"{prefix}_name", deal_sum=amount_expr)
        return (
            warehouse.table(spec)
            .read()
            .select(*id_columns, *value_columns, *schemas.EFFECTIVE_DATES)
        )

    deals = read_records(schemas.DEALS, "deal", "deal_sum")
    return deals.unionByName(read_records(schemas.PRODUCTS, "product", "NULL"))


def load_currency_names(warehouse: Warehouse, path: str) -> None:
    """Overwrite the currency-name lookup table from a CSV file. Unparseable dates become null."""
    started_at = warehouse.now()
    spec = schemas.CURRENCY_NAMES
    raw_df = read_csv(
        warehouse.spark, path, dict.fromkeys(spec.columns, TEXT), fallback=CYRILLIC
    )
    typed_df = raw_df.selectExpr(
        *(
            f"{parse_date(name, ISO_FORMAT)} AS {name}" if sql_type == DATE else name
            for name, sql_type in spec.columns.items()
        )
    )
    result = warehouse.table(spec).replace(typed_df)
    warehouse.log.record(started_at, f"load_{spec.name}", rows_written=result.row_count)
