"""Load jobs that run on a folder of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import named
from tallyhouse.loads import feeds
from tallyhouse.loads.audit import stage_with_audit
from tallyhouse.loads.feeds import Feed
from tallyhouse.loads.screening import (
    build_change_history,
    get_rejected_rows,
    validate_rows,
)
from tallyhouse.loads.strict import load_feed_strict
from tallyhouse.operators.merge import union_all
from tallyhouse.session import map_concurrently
from tallyhouse.sources.extracts import read_extract
from tallyhouse.sources.warehouse import AUDIT_DETAIL_COLUMNS, Warehouse


def load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the balance deliveries in strict mode and report why each was accepted or rejected."""
    raw_df = read_extract(spark, data_dir, feeds.BALANCES.table)
    results_df = load_feed_strict(Warehouse.scratch(spark), feeds.BALANCES, raw_df)
    # Numeric columns in an extract are already typed, so only the date can make a row invalid.
    return results_df.withColumnRenamed("bad_rows", "bad_dates")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the six bank feeds and return the audited row and null counts of every delivery."""
    warehouse = Warehouse.scratch(spark)
    map_concurrently(
        spark,
        lambda feed: stage_with_audit(
            warehouse, feed, read_extract(spark, data_dir, feed.table)
        ),
        feeds.BANK_FEEDS,
    )
    return warehouse.audit.read().select(*AUDIT_DETAIL_COLUMNS)


def upsert_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each balance delivery's inserts and updates, with before and after values."""
    return build_change_history(
        read_extract(spark, data_dir, feeds.BALANCES.table), feeds.BALANCES
    )


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by feed, delivery and reason, for follow-up with the data provider."""

    def get_rejection_reasons(feed: Feed) -> DataFrame:
        rejected_df = get_rejected_rows(
            validate_rows(read_extract(spark, data_dir, feed.table), feed), feed
        )
        return rejected_df.selectExpr(
            f"'{feed.name}' AS table_name", "load_date", "reason"
        )

    reasons_df = union_all(map(get_rejection_reasons, feeds.BANK_FEEDS))
    return reasons_df.groupBy(*reasons_df.columns).agg(*named(row_count="count(*)"))
