"""Skew-tolerant joins and row replication that stay parallel when the data has hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import named
from tallyhouse.sources.scratch import snapshot

COPIES_PER_CHUNK = 10_000
# Target number of rows per side in each square tile of a hot key's join output.
TILE_ROWS = 512


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    *,
    where: str = "true",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed partition only when both inputs come directly from the join's own
    shuffle. A lookup that was just grouped by the join key skips that shuffle, which would send
    all rows of a hot key to one task. Null-safe equality hashes the keys differently, which forces
    the shuffle. A lookup below Spark's broadcast threshold is still broadcast.

    `on` lists the lookup's join key columns, or maps each to an expression over `df`. The lookup's
    key columns are dropped from the result. `where` is an additional join condition.
    """
    key_exprs = on if isinstance(on, Mapping) else {name: name for name in on}
    if not nulls_match:
        lookup_df = lookup_df.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in key_exprs)
        )
    aliases = {name: f"_lookup_{name}" for name in key_exprs}
    keys_match = " AND ".join(
        f"({expr}) <=> {aliases[name]}" for name, expr in key_exprs.items()
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases),
        F.expr(f"{keys_match} AND ({where})"),
        how,
    )
    return joined_df.drop(*aliases.values())


def join_many_to_many(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left or inner equi-join in which a key may have many rows on both sides.

    AQE detects skew by input size, so it misses a key whose few megabytes produce billions of
    output rows. The right side is therefore counted first, and both sides of each hot key are
    salted to split its output into a grid of tiles.
    """
    num_buckets_expr = f"ceil(count(*) / {TILE_ROWS})"
    right_buckets_df = (
        right_df.dropna(subset=list(on))
        .groupBy(*on)
        .agg(*named(_across=num_buckets_expr))
    )
    hot_keys_df = right_buckets_df.filter("_across > 1")
    if hot_keys_df.isEmpty():
        return join_skewed(left_df, right_df, on, how)
    left_buckets_df = left_df.groupBy(*on).agg(*named(_down=num_buckets_expr))
    grids = snapshot(
        left_buckets_df.join(hot_keys_df, list(on)),
        {"tiles": "coalesce(sum(_down * _across), 1)"},
    )
    salted_key = [*on, "_row", "_column"]
    num_partitions = min(
        grids.figures["tiles"], 4 * left_df.sparkSession.sparkContext.defaultParallelism
    )

    def add_salt(
        df: DataFrame,
        salt_col: str,
        buckets_col: str,
        other_salt_col: str,
        other_buckets_col: str,
    ) -> DataFrame:
        """Hash each hot-key row to a salt bucket and replicate it across the other side's buckets.

        Duplicate rows are numbered first so that they also spread across buckets.
        """
        hot_rows_df = join_skewed(df, grids.rows, on, "inner")
        distinct_df = hot_rows_df.groupBy(*hot_rows_df.columns).agg(
            *named(_copies="count(*)")
        )
        salt_exprs = {
            salt_col: f"pmod(xxhash64(*), {buckets_col})",
            other_salt_col: f"explode(sequence(0L, {other_buckets_col} - 1))",
        }
        indexed_df = repeat_rows_with_index(distinct_df, "_copies", "_copy")
        return indexed_df.select(*df.columns, *named(**salt_exprs)).repartition(
            num_partitions, *salted_key
        )

    hot_joined_df = add_salt(left_df, "_row", "_down", "_column", "_across").join(
        add_salt(right_df, "_column", "_across", "_row", "_down").hint("merge"),
        salted_key,
    )
    non_skewed_dfs = (
        join_skewed(df, grids.rows, on, "left_anti") for df in (left_df, right_df)
    )
    return join_skewed(*non_skewed_dfs, on, how).unionByName(
        hot_joined_df.drop("_row", "_column")
    )


def repeat_rows_with_index(
    df: DataFrame, count_col: str, index_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `count_col` times, adding a zero-based index in `index_col`.

    Large counts are split into chunks and distributed across tasks.
    """
    chunks_df = df.filter(f"{count_col} > 0").select(
        "*", *named(_done=f"explode(sequence(0L, {count_col} - 1, {chunk}L))")
    )
    index_expr = f"explode(sequence(_done, least(_done + {chunk}, {count_col}) - 1))"
    # Set the partition count explicitly, or AQE would coalesce these small partitions again.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = chunks_df.repartition(num_partitions, *chunks_df.columns)
    return repartitioned_df.select(*df.columns, *named(**{index_col: index_expr}))


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `count_col` times and drop that column."""
    return repeat_rows_with_index(df, count_col, "_copy", chunk).drop(
        count_col, "_copy"
    )
