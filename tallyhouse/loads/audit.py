"""Record row and null counts for deliveries as they are staged."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, Row

from tallyhouse.functions import named
from tallyhouse.loads.feeds import Feed
from tallyhouse.loads.screening import to_staging_rows, validate_rows
from tallyhouse.operators.sizing import limit_split_size
from tallyhouse.sources.warehouse import Warehouse


def staging_counts_expr(feed: Feed, condition: str = "true") -> str:
    """Build a SQL aggregate of `row_count`, `dropped` and per-column `nulls` for matching rows."""
    null_counts = (f"count_if({condition} AND {name} IS NULL)" for name in feed.columns)
    return f"""struct(
        count_if({condition}) AS row_count,
        count_if({condition} AND dropped) AS dropped,
        array({", ".join(null_counts)}) AS nulls
    )"""


def record_audit(
    warehouse: Warehouse,
    feed: Feed,
    started_at: datetime,
    counts_by_date: Mapping[date, Row],
) -> None:
    """Append each delivery's `staging_counts_expr` result to the audit table, a row per column."""
    warehouse.audit.record_all(
        started_at,
        (
            {
                "event_name": f"stage_{feed.name}",
                "table_name": feed.name,
                "load_date": load_date,
                "column_name": column,
                "row_count": counts.row_count,
                "null_count": null_count,
            }
            for load_date, counts in counts_by_date.items()
            for column, null_count in zip(feed.columns, counts.nulls)
        ),
    )


def stage_with_audit(warehouse: Warehouse, feed: Feed, raw_df: DataFrame) -> None:
    """Overwrite the feed's staging table with `raw_df` and audit the written rows per delivery."""
    started_at = warehouse.now()
    validated_df = to_staging_rows(validate_rows(raw_df, feed), feed)
    with limit_split_size(warehouse.spark):
        staged_df = warehouse.table(feed.stage_table).replace(validated_df).rows
    counts_df = staged_df.groupBy("load_date").agg(
        *named(counts=staging_counts_expr(feed))
    )
    record_audit(warehouse, feed, started_at, dict(counts_df.collect()))
