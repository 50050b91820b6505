"""Merge date intervals into contiguous runs (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions import named


def with_max_previous_end(
    df: DataFrame, key_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add `reach`: the maximum end date among earlier-starting intervals with the same key.

    All functions in this module require one row per key and start date. This bounds each window
    partition by the number of calendar days, however many rows the key had before being reduced
    to this grain.
    """
    window_spec = (
        f"PARTITION BY {', '.join(key_cols)} ORDER BY {start_col} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return df.select("*", *named(reach=f"max({end_col}) OVER ({window_spec})"))


def with_run_start(
    df: DataFrame, key_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add `run_start`: the first day of the row's run of overlapping or adjacent intervals."""
    is_run_start = f"reach IS NULL OR datediff({start_col}, reach) > 1"
    window_spec = f"PARTITION BY {', '.join(key_cols)} ORDER BY {start_col} ROWS UNBOUNDED PRECEDING"
    return (
        with_max_previous_end(df, key_cols, start_col, end_col)
        .select(
            "*",
            *named(
                run_start=f"max(if({is_run_start}, {start_col}, NULL)) OVER ({window_spec})"
            ),
        )
        .drop("reach")
    )


def merge_intervals(
    df: DataFrame,
    key_cols: Sequence[str],
    start_col: str,
    end_col: str,
    **aggregates: str,
) -> DataFrame:
    """Merge intervals into one row per key and run, with `run_start`, `run_end` and `aggregates`."""
    return (
        with_run_start(df, key_cols, start_col, end_col)
        .groupBy(*key_cols, "run_start")
        .agg(*named(run_end=f"max({end_col})", **aggregates))
    )
