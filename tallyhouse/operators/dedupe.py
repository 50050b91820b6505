"""Deduplicate rows by key.

These operators use aggregations instead of ranking windows. Partial aggregation reduces each key
within a task before the shuffle, so a hot key costs no more than any other. Null is treated as a
regular key value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions import named, quoted


def _pack_struct(
    df: DataFrame, key_cols: Sequence[str], leading_cols: Sequence[str] = ()
) -> str:
    other_cols = [name for name in df.columns if name not in (*key_cols, *leading_cols)]
    return f"struct({', '.join(map(quoted, (*leading_cols, *other_cols)))})"


def _deduplicate_by(
    agg_func: str, df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    deduped_df = df.groupBy(*key_cols).agg(
        *named(_kept=f"{agg_func}({_pack_struct(df, key_cols, order_by)})")
    )
    return deduped_df.selectExpr(
        *(
            quoted(name) if name in key_cols else f"_kept.{quoted(name)}"
            for name in df.columns
        )
    )


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by `order_by` then the other columns, nulls first."""
    return _deduplicate_by("min", df, key_cols, order_by)


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, ordered by `order_by` then the other columns, nulls first."""
    return _deduplicate_by("max", df, key_cols, order_by)


def deduplicate_with_conflict_flag(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key, with `agreed` set to true if all of its rows were identical."""
    struct_expr = _pack_struct(df, key_cols)
    bounds_df = df.groupBy(*key_cols).agg(
        *named(_low=f"min({struct_expr})", _high=f"max({struct_expr})")
    )
    return bounds_df.selectExpr(
        *map(quoted, key_cols), "_low.*", "_low <=> _high AS agreed"
    )


def repeated_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their total (`row_count`) and distinct (`variant_count`) rows."""
    distinct_df = df.groupBy(*df.columns).agg(*named(_copies="count(*)"))
    return (
        distinct_df.groupBy(*key_cols)
        .agg(*named(row_count="sum(_copies)", variant_count="count(*)"))
        .filter("row_count > 1")
    )
