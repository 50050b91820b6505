"""Schema alignment, unions, upserts and change counts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.functions import named, quoted


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing columns with null."""
    source_cols = {name.lower(): quoted(name) for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({source_cols.get(name.lower(), 'NULL')} AS {sql_type}) AS {quoted(name)}"
            for name, sql_type in schema.items()
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def upsert(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return `target_df` with the rows of `source_df` inserted or updated by key.

    Source values overwrite target values even when null; columns missing from the source keep
    their target values. Keys must be unique and non-null on both sides. An anti join replaces the
    usual full outer join, so a small source can be broadcast and the large target is not shuffled.
    """
    key_cols = list(key_cols)
    unchanged_df = target_df.join(source_df, key_cols, "left_anti")
    if target_only_cols := [
        name for name in target_df.columns if name not in source_df.columns
    ]:
        matched_df = target_df.select(*key_cols, *target_only_cols).join(
            source_df, key_cols, "left_semi"
        )
        source_df = source_df.join(matched_df, key_cols, "left")
    return unchanged_df.unionByName(source_df).select(*target_df.columns)


def count_changes(
    before_df: DataFrame, after_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Compare two versions of a table as multisets of rows, overall or by `group_cols`.

    Returns `rows_before`, `rows_after`, `rows_added` and `rows_removed`. Identical rows are counted
    rather than joined, so duplicates are matched one to one without fan-out.
    """
    tagged_df = union_all(
        [
            before_df.selectExpr("*", "true AS _old"),
            after_df.selectExpr("*", "false AS _old"),
        ]
    )
    counts_df = tagged_df.groupBy(*before_df.columns).agg(
        *named(_before="count_if(_old)", _after="count_if(NOT _old)")
    )
    return counts_df.groupBy(*group_cols).agg(
        *named(
            rows_before="sum(_before)",
            rows_after="sum(_after)",
            rows_added="sum(greatest(_after - _before, 0))",
            rows_removed="sum(greatest(_before - _after, 0))",
        )
    )
