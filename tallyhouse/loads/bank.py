"""Load a bank feed's CSV deliveries into its detail table."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, replace
from datetime import date, datetime
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import literal
from tallyhouse.loads.audit import record_audit, staging_counts_expr
from tallyhouse.loads.feeds import SEPARATOR, Feed
from tallyhouse.loads.screening import (
    IS_VALID_ROW,
    to_staging_rows,
    from_staging_rows,
    get_rejected_rows,
    validate_rows,
    deduplicate_delivery_keys,
    get_valid_rows,
)
from tallyhouse.operators.sizing import limit_split_size
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv import WESTERN, read_csv
from tallyhouse.sources.deliveries import Delivery, find_deliveries
from tallyhouse.sources.scratch import Snapshot, snapshot
from tallyhouse.sources.tables import SMALL_PARTITION_COUNT
from tallyhouse.sources.warehouse import Warehouse

# Detail table metadata key that tracks applied deliveries: fingerprint and counts by load date.
APPLIED_DELIVERIES_KEY = "deliveries"

DELIVERIES_PER_BATCH = SMALL_PARTITION_COUNT


class LoadCounts(NamedTuple):
    """Numbers of delivered rows read, dropped and rejected."""

    rows_read: int = 0
    rows_dropped: int = 0
    rows_rejected: int = 0


@dataclass(frozen=True)
class _ValidatedBatch:
    """A batch of deliveries that has been read and validated, but not yet applied."""

    started: datetime
    staged: Snapshot
    checked: Snapshot
    counts: dict[date, LoadCounts]


def load_feed(
    warehouse: Warehouse, feed: Feed, input_dir: str, fallback_encoding: str = WESTERN
) -> LoadCounts:
    """Apply the feed's new deliveries in date order and return totals for all applied deliveries.

    A delivery is recorded in the same commit as its rows, so an interrupted run can safely be
    restarted. If a delivery's files, date format or encoding have changed, it is reapplied along
    with all later ones. For a feed without a key, each delivery is a full snapshot, so only the
    latest is loaded; the superseded ones that were never read are logged as skipped.
    """
    detail_table = warehouse.table(feed.table)
    applied = detail_table.mark(APPLIED_DELIVERIES_KEY, {})
    deliveries = [
        replace(
            delivery,
            fingerprint=f"{delivery.fingerprint} {feed.date_mask} {fallback_encoding}",
        )
        for delivery in find_deliveries(warehouse.spark, input_dir, feed.name)
    ]
    pending = _get_pending_deliveries(
        deliveries if feed.key else deliveries[-1:], applied
    )
    if pending and not feed.key:
        for superseded in deliveries[:-1]:
            if str(superseded.load_date) > max(applied, default=""):
                warehouse.log.record(
                    warehouse.now(), f"skip_{feed.name} {superseded.load_date}"
                )
    for start in range(0, len(pending), DELIVERIES_PER_BATCH):
        batch = pending[start : start + DELIVERIES_PER_BATCH]
        validated = _validate_deliveries(warehouse, feed, batch, fallback_encoding)
        for delivery in batch:
            _apply_delivery(warehouse, feed, delivery, validated)
        if feed.key:
            validated.checked.discard()
    counts = (
        entry["counts"]
        for entry in detail_table.mark(APPLIED_DELIVERIES_KEY, {}).values()
    )
    return LoadCounts(*map(sum, zip(*counts)))


def _get_pending_deliveries(
    deliveries: list[Delivery], applied: dict[str, dict]
) -> list[Delivery]:
    def is_loaded(delivery: Delivery) -> bool:
        return (
            applied.get(str(delivery.load_date), {}).get("fingerprint")
            == delivery.fingerprint
        )

    pending = list(dropwhile(is_loaded, deliveries))
    pending_dates = [str(delivery.load_date) for delivery in pending]
    if pending_dates and (
        missing_dates := [
            day
            for day in applied
            if day > pending_dates[0] and day not in pending_dates
        ]
    ):
        raise ValueError(
            f"{pending[0].path} would overwrite newer rows: the deliveries of {', '.join(missing_dates)} "
            "are loaded already, and no longer in the input folder to be applied after it"
        )
    return pending


def read_deliveries(
    spark: SparkSession, feed: Feed, deliveries: list[Delivery], fallback_encoding: str
) -> DataFrame:
    """Read the deliveries as string columns, plus their `load_date`."""
    first, *others = deliveries
    df = read_csv(
        spark,
        [delivery.path for delivery in deliveries],
        feed.text_columns,
        separator=SEPARATOR,
        fallback=fallback_encoding,
        keep_malformed=True,
        spans_lines=feed.spans_lines,
        base_path=posixpath.dirname(first.path) if others else None,
    )
    if "load_date" in df.columns:
        return df
    return df.selectExpr("*", f"{literal(first.load_date)} AS load_date")


def _validate_deliveries(
    warehouse: Warehouse, feed: Feed, deliveries: list[Delivery], fallback_encoding: str
) -> _ValidatedBatch:
    """Parse and validate the deliveries in one pass, audit them and quarantine rejected rows."""
    started_at = warehouse.now()
    date_filters = {
        delivery.load_date: f"load_date = {literal(delivery.load_date)}"
        for delivery in deliveries
    }
    raw_df = read_deliveries(warehouse.spark, feed, deliveries, fallback_encoding)
    metrics = {
        str(day): staging_counts_expr(feed, condition)
        for day, condition in date_filters.items()
    }
    if not feed.key:
        metrics["slices"] = (
            f"approx_count_distinct(if({IS_VALID_ROW}, {feed.table.sliced_by}, NULL))"
        )
    staging_df = to_staging_rows(validate_rows(raw_df, feed), feed)
    stage_table = warehouse.table(feed.stage_table)
    with limit_split_size(warehouse.spark):
        staged = stage_table.draft(
            staging_df, metrics, slice_count=len(date_filters), bulk=True
        )
    audit_counts = {day: staged.figures[str(day)] for day in date_filters}
    record_audit(warehouse, feed, started_at, audit_counts)
    validated_df = from_staging_rows(staged.rows, feed)

    def quarantine_rows(df: DataFrame) -> Snapshot:
        table = warehouse.table(feed.quarantine_table)
        count_exprs = {
            str(day): f"count_if({condition})"
            for day, condition in date_filters.items()
        }
        return table.replace_slices(
            table.draft(df, count_exprs, slice_count=len(date_filters)), date_filters
        )

    if feed.key:
        checked = snapshot(
            deduplicate_delivery_keys(validated_df, feed), sliced_by="load_date"
        )
        # Materialize the conflicting keys so Spark knows they are small and broadcasts them.
        conflicts = snapshot(checked.rows.filter("NOT agreed"))
        rejected = quarantine_rows(
            get_rejected_rows(validated_df, feed, conflicts.rows)
        )
        conflicts.discard()
    else:
        detail_table = warehouse.table(feed.table)
        num_partitions = staged.figures["slices"]
        checked, rejected = run_concurrently(
            warehouse.spark,
            lambda: detail_table.draft(
                get_valid_rows(validated_df, feed),
                slice_count=num_partitions,
                bulk=True,
            ),
            lambda: quarantine_rows(get_rejected_rows(validated_df, feed)),
        )
    counts = {
        day: LoadCounts(audit.row_count, audit.dropped, rejected.figures[str(day)])
        for day, audit in audit_counts.items()
    }
    return _ValidatedBatch(started_at, staged, checked, counts)


def _apply_delivery(
    warehouse: Warehouse, feed: Feed, delivery: Delivery, validated: _ValidatedBatch
) -> None:
    """Overwrite staging with one delivery, load it into the detail table and log each step."""
    load_date = delivery.load_date
    detail_table = warehouse.table(feed.table)
    counts = validated.counts[load_date]
    warehouse.table(feed.stage_table).replace(validated.staged, only=[load_date])

    new_entry = {
        str(load_date): {"fingerprint": delivery.fingerprint, "counts": list(counts)}
    }
    if feed.key:
        # Drop the entries of later deliveries, since they must be reapplied after this one.
        earlier_entries = {
            day: entry
            for day, entry in detail_table.mark(APPLIED_DELIVERIES_KEY, {}).items()
            if day < str(load_date)
        }
        updates_df = validated.checked.rows.filter(
            f"agreed AND load_date = {literal(load_date)}"
        )
        written = detail_table.upsert(
            updates_df.selectExpr(*feed.columns),
            {APPLIED_DELIVERIES_KEY: earlier_entries | new_entry},
        )
    else:
        written = detail_table.replace(
            validated.checked, {APPLIED_DELIVERIES_KEY: new_entry}
        )

    step_counts = {
        "stage": counts.rows_read,
        "reject": counts.rows_rejected,
        "load": written.row_count,
    }
    warehouse.log.record_all(
        validated.started,
        (
            {"event_name": f"{step}_{feed.name} {load_date}", "rows_written": count}
            for step, count in step_counts.items()
        ),
    )
