"""Streaming upserts of balance corrections and deduplication of client versions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import schemas
from tallyhouse.functions import named
from tallyhouse.loads.feeds import BALANCES
from tallyhouse.loads.screening import validate_rows, get_valid_rows
from tallyhouse.operators.dedupe import deduplicate_with_conflict_flag, keep_last
from tallyhouse.schemas import COUNT, DATE, FLAG
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import MicroBatch, start_stream
from tallyhouse.streaming.live import IncrementalTable


def _deduplicate_deliveries(rows: DataFrame) -> DataFrame:
    return deduplicate_with_conflict_flag(
        rows, [*BALANCES.key, "load_date"]
    ).selectExpr(*BALANCES.columns, "load_date", "contested OR NOT agreed AS contested")


def _get_latest_valid_records(deliveries: DataFrame) -> DataFrame:
    valid_df = deliveries.filter("NOT contested").drop("contested")
    return keep_last(valid_df, BALANCES.key, ["load_date"])


def _deduplicate_with_count(rows: DataFrame) -> DataFrame:
    key = schemas.CLIENTS.key
    value_columns = [
        name for name in schemas.CLIENTS.columns if name not in (*key, "row_no")
    ]
    first_row_expr = f"min(struct(row_no, {', '.join(value_columns)}))"
    return (
        rows.groupBy(*key)
        .agg(*named(kept=first_row_expr, rows_seen="sum(rows_seen)"))
        .select(*key, "kept.*", "rows_seen")
    )


CURRENT_BALANCES = IncrementalTable(
    replace(
        schemas.BALANCES,
        name="current_balance",
        columns={**BALANCES.columns, "load_date": DATE, "contested": FLAG},
    ),
    _deduplicate_deliveries,
    _get_latest_valid_records,
)
UNIQUE_CLIENTS = IncrementalTable(
    replace(
        schemas.CLIENTS,
        name="unique_client",
        columns={**schemas.CLIENTS.columns, "rows_seen": COUNT},
    ),
    _deduplicate_with_count,
)


def upsert_balances(
    warehouse: Warehouse, delivered: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest conflict-free delivery for each key into `CURRENT_BALANCES`.

    A later batch can introduce a conflict within a delivery, in which case the key falls back to
    the previous delivery. The table therefore stores one row per key and delivery.
    """

    def process_batch(batch: MicroBatch) -> None:
        valid_df = get_valid_rows(validate_rows(batch.rows, BALANCES), BALANCES)
        CURRENT_BALANCES.add(
            warehouse, batch, valid_df.select("*", *named(contested="false"))
        )

    return start_stream(warehouse, "balance_upsert", delivered, process_batch, every)


def dedupe_clients(
    warehouse: Warehouse, clients: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate client versions into `UNIQUE_CLIENTS`, keeping the first row and a row count."""

    def process_batch(batch: MicroBatch) -> None:
        UNIQUE_CLIENTS.add(
            warehouse, batch, batch.rows.select("*", *named(rows_seen="1L"))
        )

    return start_stream(warehouse, "client_dedupe", clients, process_batch, every)
