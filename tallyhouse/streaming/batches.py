"""Exactly-once writes of streaming micro-batches to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import named
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.skew import join_many_to_many, join_skewed
from tallyhouse.sources.scratch import snapshot
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

# Maximum number of key values to push down to the scan so that it can skip non-matching pages.
SMALL_KEY_COUNT = 1000


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch with idempotent write operations.

    Spark replays the last batch after a restart. Each table commits the batch ID together with the
    batch's data, so a replay skips the tables that were already updated.
    """

    rows: DataFrame
    stream: str
    stream_id: str
    number: int

    @property
    def marks(self) -> dict[str, Any]:
        """The metadata to commit with this batch's data."""
        return {self.stream: {"id": self.stream_id, "batch": self.number}}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to the table."""
        last_commit = table.mark(self.stream)
        if last_commit and last_commit["id"] != self.stream_id:
            raise RuntimeError(
                f"stream {self.stream} lost its checkpoint and would add its rows to "
                f"{table.spec} a second time; restore the checkpoint or empty the table"
            )
        return bool(last_commit) and last_commit["batch"] >= self.number

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to the table unless this batch is already committed."""
        if not self.is_in(table):
            table.append(df, self.marks)

    def fold(
        self, table: Table, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Idempotently overwrite a small table with `combine` applied to its union with `df`."""
        if not self.is_in(table):
            table.replace(combine(union_all([table.read(), df])), self.marks)

    def pair_up(
        self,
        state_table: Table,
        df: DataFrame,
        join_keys: Sequence[str],
        output_table: Table,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Incrementally join the two sides of a stream and append new pairs to `output_table`.

        `df` contains `join_keys`, which must include the partition column of `state_table`, and a
        struct in either `left` or `right`. `state_table` stores each distinct row and is read once,
        filtered to this batch's keys. A pair is new if either of its rows is new, so each pair is
        passed to `transform` exactly once.
        """
        if self.is_in(state_table):
            return
        state_df = state_table.read(state_table.slices_of(df))
        key_values = [
            value
            for (value,) in df.select(join_keys[0]).distinct().take(SMALL_KEY_COUNT + 1)
        ]
        if len(key_values) <= SMALL_KEY_COUNT:
            state_df = state_df.filter(col(join_keys[0]).isin(key_values))
        matched_state_df = join_skewed(
            state_df, df.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        combined_df = union_all(
            [matched_state_df.select("*", *named(is_old="true")), df]
        )
        deduplicated = snapshot(
            combined_df.groupBy(*df.columns).agg(*named(is_new="count(is_old) = 0"))
        )

        # New left rows join to both new and existing right rows; existing ones only to new ones.
        is_new_expr = "explode(if(is_new, array(true, false), array(true))) AS is_new"
        left_df = deduplicated.rows.filter("left IS NOT NULL").selectExpr(
            *join_keys, "left", is_new_expr
        )
        right_df = deduplicated.rows.filter("right IS NOT NULL").select(
            *join_keys, "right", "is_new"
        )
        if not self.is_in(output_table):
            pairs_df = join_many_to_many(
                right_df, left_df, [*join_keys, "is_new"], "inner"
            )
            output_table.append(
                transform(pairs_df.select(*join_keys, "left.*", "right.*")), self.marks
            )
        sorted_new_df = deduplicated.rows.filter("is_new").orderBy(
            state_table.spec.sliced_by, join_keys[0]
        )
        state_table.append(state_table.draft(sorted_new_df, slice_count=1), self.marks)
        deduplicated.discard()


def start_stream(
    warehouse: Warehouse,
    name: str,
    source_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume stream `name`, calling `process_batch` for each micro-batch of `source_df`.

    If `every` specifies a trigger interval, such as '1 minute', the query keeps running. Otherwise
    it processes all available data and stops. The checkpoint is stored in the warehouse, alongside
    the tables that the stream updates.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(MicroBatch(batch_df, name, stream_id, batch_id))

    writer = source_df.writeStream.foreachBatch(on_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{warehouse.root}/streams/{name}")
