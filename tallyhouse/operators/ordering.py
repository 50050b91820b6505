"""Row numbering and ranking without shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, monotonically_increasing_id

from tallyhouse.functions import named
from tallyhouse.sources.scratch import checkpoint

# `monotonically_increasing_id` stores a row's index within its partition in this many low bits.
POSITION_BITS = 33


def add_global_row_number(
    stored_df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Sort ascending with nulls last and prepend a 1-based global row number.

    The sort is range-partitioned, and a row's number is its position within its partition plus the
    row counts of all preceding partitions. Input position is the tiebreaker, so many equal rows
    still spread across partitions. That position must be deterministic across task retries, so
    `stored_df` must be read from a stored table. The output partitions are in sort order.
    """
    sort_cols = [asc_nulls_last(column) for column in (*order_by, "_tie")]
    sorted_df = checkpoint(
        stored_df.withColumn("_tie", monotonically_increasing_id())
        .orderBy(*sort_cols)
        .select(*stored_df.columns, *named(_id="monotonically_increasing_id()"))
    )
    partition_id_expr = f"CAST(shiftright(_id, {POSITION_BITS}) AS int)"
    partition_sizes = dict(sorted_df.groupBy(expr(partition_id_expr)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_expr}]"
    )
    row_number_expr = f"{offset_expr} + (_id & {2**POSITION_BITS - 1})"
    return sorted_df.select(*named(**{output_col: row_number_expr}), *stored_df.columns)


def top_per_group(df: DataFrame, partition_by: str, order_by: str, n: int) -> DataFrame:
    """Return the top `n` rows per group by `order_by`, with their 1-based rank in `place`.

    Spark pushes this window group limit below the shuffle, so each task emits at most `n` rows per
    group regardless of group size.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    )
    return df.select("*", *named(place=row_number_expr)).filter(f"place <= {n}")
