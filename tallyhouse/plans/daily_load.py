"""Nightly load of the six bank feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.loads.bank import load_feed
from tallyhouse.loads.feeds import BANK_FEEDS, Feed
from tallyhouse.session import map_concurrently, create_summary_df
from tallyhouse.sources.csv import WESTERN
from tallyhouse.sources.warehouse import Warehouse

LOAD_COUNTS_SCHEMA = (
    "table_name string, rows_read bigint, rows_dropped bigint, rows_rejected bigint, "
    "rows_stored bigint"
)
TRIAL_LOAD_SCHEMA = (
    "table_name string, rows_at_creation bigint, rows_loaded bigint, rows_after_reset bigint, "
    "column_count int"
)


def run_daily_load(
    warehouse: Warehouse,
    inbox: str,
    fallback: str = WESTERN,
    feeds: Sequence[Feed] = BANK_FEEDS,
) -> DataFrame:
    """Load new deliveries from `inbox` into the detail layer and return row counts per feed.

    Feeds load concurrently. An interrupted load is safe to rerun: completed deliveries are skipped.
    """
    started_at = warehouse.now()
    warehouse.create_tables(
        spec for feed in feeds for spec in (feed.stage_table, feed.table)
    )
    warehouse.log.record(started_at, "daily_load start")

    def load_and_count(feed: Feed) -> dict[str, object]:
        load_counts = load_feed(warehouse, feed, inbox, fallback)
        stored_count = warehouse.table(feed.table).read().count()
        return {
            "table_name": feed.name,
            **load_counts._asdict(),
            "rows_stored": stored_count,
        }

    feed_counts = map_concurrently(warehouse.spark, load_and_count, feeds)
    warehouse.log.record(started_at, "daily_load end")
    return create_summary_df(warehouse.spark, feed_counts, LOAD_COUNTS_SCHEMA)


def run_trial_load(
    spark: SparkSession,
    inbox: str,
    fallback: str = WESTERN,
    feeds: Sequence[Feed] = BANK_FEEDS,
) -> DataFrame:
    """Smoke-test an installation in a scratch warehouse: create, load, create again and reset.

    Return each detail table's column count and its row counts after creation, load and reset, as
    read from the stored table.
    """
    warehouse = Warehouse.scratch(spark)
    specs = schemas.DETAIL_TABLES
    warehouse.create_tables()
    counts_at_creation = warehouse.row_counts(specs)
    run_daily_load(warehouse, inbox, fallback, feeds)
    warehouse.create_tables()
    counts_after_load = warehouse.row_counts(specs)
    warehouse.reset_detail()
    counts_after_reset = warehouse.row_counts(specs)
    summary_rows = (
        {
            "table_name": spec.name,
            "rows_at_creation": counts_at_creation[spec],
            "rows_loaded": counts_after_load[spec],
            "rows_after_reset": counts_after_reset[spec],
            "column_count": len(warehouse.open(str(spec)).read().columns),
        }
        for spec in specs
    )
    return create_summary_df(spark, summary_rows, TRIAL_LOAD_SCHEMA)
