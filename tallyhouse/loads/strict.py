"""Strict loading: one invalid row rejects the whole delivery, and nothing is quarantined."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.functions.dates import literal
from tallyhouse.loads.bank import read_deliveries
from tallyhouse.loads.feeds import BANK_FEEDS, Feed
from tallyhouse.loads.screening import validate_rows, get_valid_rows
from tallyhouse.operators.merge import union_all
from tallyhouse.session import map_concurrently, create_summary_df
from tallyhouse.sources.csv import WESTERN
from tallyhouse.sources.deliveries import find_deliveries
from tallyhouse.sources.scratch import snapshot
from tallyhouse.sources.warehouse import Warehouse

# Exact duplicates are expected in master data feeds, but not in fact feeds.
MASTER_DATA_PREFIX = "md_"

VALIDATION_REPORT_SCHEMA = (
    "load_date date, rows_read bigint, rows_dropped bigint, bad_rows bigint, "
    "repeated_keys bigint, accepted boolean, rows_stored bigint"
)


def _get_candidate_rows(validated_df: DataFrame, feed: Feed) -> DataFrame:
    valid_df = get_valid_rows(validated_df, feed)
    return valid_df.distinct() if feed.name.startswith(MASTER_DATA_PREFIX) else valid_df


def validate_deliveries(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return row and error counts per delivery, with `accepted` true if it has no errors."""
    row_counts = validated_df.groupBy("load_date").agg(
        *named(
            rows_read="count(*)",
            rows_dropped="count_if(dropped)",
            bad_rows="count(reason)",
        )
    )
    key_counts = (
        _get_candidate_rows(validated_df, feed).groupBy("load_date", *feed.key).count()
    )
    duplicate_counts = (
        key_counts.filter("count > 1" if feed.key else "false")
        .groupBy("load_date")
        .count()
    )
    return row_counts.join(duplicate_counts, "load_date", "left").select(
        *row_counts.columns,
        *named(
            repeated_keys="coalesce(count, 0)",
            accepted="bad_rows = 0 AND count IS NULL",
        ),
    )


def load_feed_strict(
    warehouse: Warehouse,
    feed: Feed,
    raw_df: DataFrame,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load the valid deliveries in `raw_df` in date order, and return a report on all deliveries.

    A rejected delivery changes nothing and does not block later ones. `rows_stored` is the table's
    row count after each. Every outcome is logged, using the scheduler's `run_time` if given.
    """
    table = warehouse.table(feed.table)
    write_rows = table.upsert if feed.key else table.replace
    validated_snapshot = snapshot(validate_rows(raw_df, feed))
    rows_stored = table.read().count()
    report_rows = []
    for result in sorted(validate_deliveries(validated_snapshot.rows, feed).collect()):
        started_at = run_time or warehouse.now()
        if result.accepted:
            delivery_df = validated_snapshot.rows.filter(
                f"load_date = {literal(result.load_date)}"
            )
            write_rows(_get_candidate_rows(delivery_df, feed).drop("load_date"))
            rows_stored = table.read().count()
        outcome = "load" if result.accepted else "refuse"
        warehouse.log.record(started_at, f"{outcome}_{feed.name} {result.load_date}")
        report_rows.append({**result.asDict(), "rows_stored": rows_stored})
    validated_snapshot.discard()
    return create_summary_df(warehouse.spark, report_rows, VALIDATION_REPORT_SCHEMA)


def run_strict_load(
    warehouse: Warehouse,
    inbox: str,
    fallback_encoding: str = WESTERN,
    feeds: Sequence[Feed] = BANK_FEEDS,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run `load_feed_strict` on each feed in `inbox` and union the reports, adding `table_name`."""
    spark = warehouse.spark
    deliveries_by_feed = {
        feed: find_deliveries(spark, inbox, feed.name) for feed in feeds
    }

    def load_feed(feed: Feed) -> DataFrame:
        report_df = create_summary_df(spark, [], VALIDATION_REPORT_SCHEMA)
        if deliveries_by_feed[feed]:
            raw_df = read_deliveries(
                spark, feed, deliveries_by_feed[feed], fallback_encoding
            )
            report_df = load_feed_strict(warehouse, feed, raw_df, run_time)
        return report_df.selectExpr(f"'{feed.name}' AS table_name", "*")

    return union_all(map_concurrently(spark, load_feed, feeds))
