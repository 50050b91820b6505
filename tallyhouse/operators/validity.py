"""Point-in-time lookups and joins for versioned (SCD Type 2) dimensions.

A version is valid from its start date through its end date, inclusive. When versions overlap, the
one with the latest start is effective, so an older version takes effect again after a shorter,
newer one ends. The loads guarantee at most one version per entity and start date.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions import named
from tallyhouse.functions.dates import Period, date_array, literal, get_month_starts
from tallyhouse.operators.dedupe import keep_last
from tallyhouse.operators.intervals import merge_intervals, with_max_previous_end
from tallyhouse.operators.skew import join_skewed

MAX_MONTHS_FOR_KEY_ONLY_JOIN = 3


@dataclass(frozen=True)
class ValidityColumns:
    """Key and date columns of a versioned table. A null end never matches unless `open_ended`."""

    key: str
    start: str
    end: str
    open_ended: bool = False

    @property
    def last_day(self) -> str:
        """SQL expression for the last valid day."""
        return (
            f"coalesce({self.end}, {literal(date.max)})"
            if self.open_ended
            else self.end
        )

    def overlaps(self, period: Period) -> str:
        """Return a SQL predicate for versions that overlap `period`, bounds included."""
        return f"{self.start} <= {literal(period.last)} AND {self.last_day} >= {literal(period.first)}"

    def narrow(self, versions_df: DataFrame, *attributes: str) -> DataFrame:
        """Select the key, the validity dates and `attributes`, which may be SQL expressions."""
        return versions_df.selectExpr(self.key, self.start, self.end, *attributes)


def get_latest_versions_in_period(
    versions_df: DataFrame, validity: ValidityColumns, period: Period
) -> DataFrame:
    """Return each entity's latest version, by start date, among those overlapping `period`."""
    return keep_last(
        versions_df.filter(validity.overlaps(period)), [validity.key], [validity.start]
    )


def get_versions_as_of(
    versions_df: DataFrame, validity: ValidityColumns, day: date
) -> DataFrame:
    """Return the version of each entity that is effective on `day`."""
    return get_latest_versions_in_period(versions_df, validity, Period.of_day(day))


def collect_distinct_months(facts_df: DataFrame, date_col: str) -> list[date]:
    """Collect the sorted distinct months of `date_col`.

    Collecting is safe because the result is bounded by the date range, not the data volume.
    """
    months = facts_df.selectExpr(f"trunc({date_col}, 'month')").distinct().collect()
    return sorted(month for (month,) in months if month is not None)


def compute_validity_masks(
    versions_df: DataFrame, validity: ValidityColumns, months: Sequence[date]
) -> DataFrame:
    """Return one row per version and `_month` in which it is effective, with a bitmask of days.

    Bit d of `_won` is set if the version is effective on day d. A running bitwise OR over the
    later-starting versions masks out the days they override. This resolves overlaps in one pass,
    without a self-join or exploding to days, and leaves at most 31 rows per entity and month.
    """
    start, end = validity.start, validity.last_day
    first_bit = f"day(greatest({start}, _month))"
    last_bit = f"day(least({end}, last_day(_month)))"
    newer_versions_window = (
        f"PARTITION BY {validity.key}, _month ORDER BY {start} DESC "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    month_starts = date_array(months)
    return (
        versions_df.filter(
            f"{start} <= last_day(array_max({month_starts})) AND {end} >= array_min({month_starts})"
        )
        .select("*", *named(_month=f"explode({month_starts})"))
        .filter(f"{start} <= {end} AND {start} <= last_day(_month) AND {end} >= _month")
        .select(
            "*",
            *named(_valid=f"shiftleft(2L, {last_bit}) - shiftleft(1L, {first_bit})"),
        )
        .select(
            "*",
            *named(
                _won=f"_valid & ~coalesce(bit_or(_valid) OVER ({newer_versions_window}), 0L)"
            ),
        )
        .filter("_won <> 0")
        .drop("_valid", validity.start, validity.end)
    )


def join_as_of(
    facts_df: DataFrame,
    versions_df: DataFrame,
    validity: ValidityColumns,
    date_col: str,
    months: Sequence[date],
    on: str | None = None,
) -> DataFrame:
    """Left-join each fact to the attributes of the version effective on its `date_col`.

    The join never duplicates facts. `months` must cover all fact dates. `on` is the join key
    column in `facts_df` and defaults to `validity.key`.
    """
    join_keys = {
        validity.key: on or validity.key,
        "_month": f"trunc({date_col}, 'month')",
    }
    masks_df = compute_validity_masks(versions_df, validity, months)
    if len(months) > MAX_MONTHS_FOR_KEY_ONLY_JOIN:
        # Spark's size estimate ignores the per-month explode and would broadcast too much data.
        masks_df = masks_df.hint("merge")
    return join_skewed(
        facts_df, masks_df, join_keys, where=f"getbit(_won, day({date_col})) = 1"
    ).drop("_won")


def join_daily(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    date_cols: tuple[str, str],
    num_months: int,
    where: str,
) -> DataFrame:
    """Left-join inputs that have at most one row per `key` and day, and therefore no hot keys.

    For a small `num_months`, `key` is the only equi-join key, which reuses and preserves any
    partitioning by it. For longer ranges, the months of `date_cols` are added to the join key.
    """
    keys_match = f"{key} = _key"
    if num_months > MAX_MONTHS_FOR_KEY_ONLY_JOIN:
        keys_match += " AND trunc({}, 'month') = trunc({}, 'month')".format(*date_cols)
        right_df = right_df.hint("merge")
    renamed_df = right_df.withColumnRenamed(key, "_key")
    return left_df.join(renamed_df, expr(f"{keys_match} AND {where}"), "left").drop(
        "_key"
    )


def join_validity_masks(
    daily_facts_df: DataFrame,
    masks_df: DataFrame,
    key: str,
    date_col: str,
    months: Sequence[date],
) -> DataFrame:
    """Join facts to the output of `compute_validity_masks`.

    This is a variant of `join_as_of` for facts with at most one row per key and day.
    """
    is_effective = f"{date_col} BETWEEN _month AND last_day(_month) AND getbit(_won, day({date_col})) = 1"
    joined_df = join_daily(
        daily_facts_df, masks_df, key, (date_col, "_month"), len(months), is_effective
    )
    return joined_df.drop("_month", "_won")


def get_effective_intervals(
    versions_df: DataFrame, validity: ValidityColumns, period: Period
) -> DataFrame:
    """Return the contiguous intervals, `first_day` to `last_day`, when each version is effective.

    Intervals are split at month boundaries and clipped to `period`.
    """
    shifted_mask = "shiftright(_won, _day)"
    start = "date_add(_month, _day - 1)"
    end = f"date_add({start}, bit_count({shifted_mask} & ~({shifted_mask} + 1)) - 1)"
    return (
        compute_validity_masks(versions_df, validity, get_month_starts(period))
        .select("*", *named(_day="explode(sequence(1, 31))"))
        .filter("getbit(_won, _day) > getbit(_won, _day - 1)")
        .select(
            "*",
            *named(
                first_day=f"greatest({start}, {literal(period.first)})",
                last_day=f"least({end}, {literal(period.last)})",
            ),
        )
        .filter("first_day <= last_day")
        .drop("_month", "_won", "_day")
    )


def explode_daily_versions(
    versions_df: DataFrame,
    validity: ValidityColumns,
    date_col: str,
    months: Sequence[date],
) -> DataFrame:
    """Return one row per entity and day (`date_col`) in `months` that has an effective version."""
    return (
        compute_validity_masks(versions_df, validity, months)
        .select("*", *named(_day="explode(sequence(1, 31))"))
        .filter("getbit(_won, _day) = 1")
        .select("*", *named(**{date_col: "date_add(_month, _day - 1)"}))
        .drop("_month", "_won", "_day")
    )


def explode_daily_versions_in_period(
    versions_df: DataFrame, validity: ValidityColumns, date_col: str, period: Period
) -> DataFrame:
    """Run `explode_daily_versions` for the days in `period`."""
    return explode_daily_versions(
        versions_df, validity, date_col, get_month_starts(period)
    ).filter(period.holds(date_col))


def flatten_history(versions_df: DataFrame, validity: ValidityColumns) -> DataFrame:
    """Rewrite versions as maximal non-overlapping intervals with unchanged attributes.

    A version is effective until it ends or the next one starts. A gap needs filling only when a
    version ends before the next one starts while an older version is still valid, so only those
    gaps are joined to the versions that span them. The cost is independent of interval length.
    """
    key = validity.key
    start = validity.start
    end = validity.end
    attributes = [name for name in versions_df.columns if name not in (key, start, end)]
    valid_df = versions_df.select(
        key, start, *named(**{end: validity.last_day}), *attributes
    ).filter(f"{start} <= {end}")
    bounds_df = with_max_previous_end(valid_df, [key], start, end).select(
        "*",
        *named(
            _until=f"date_sub(lead({start}) OVER (PARTITION BY {key} ORDER BY {start}), 1)"
        ),
    )
    truncated_df = bounds_df.select(
        key, *attributes, *named(_from=start, _to=f"least({end}, _until)")
    )

    gaps_df = bounds_df.filter(
        f"reach > {end} AND coalesce(_until > {end}, true)"
    ).select(
        key, *named(_hole_from=f"date_add({end}, 1)", _hole_to="least(reach, _until)")
    )
    newer_versions_window = (
        f"PARTITION BY {key}, _hole_from ORDER BY {start} DESC "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    fill_bounds = named(
        _from=f"coalesce(date_add(max({end}) OVER ({newer_versions_window}), 1), _hole_from)",
        _to=f"least({end}, _hole_to)",
    )
    filled_gaps_df = (
        gaps_df.join(valid_df, key)
        .filter(f"{start} < _hole_from AND {end} >= _hole_from")
        .select(key, *attributes, *fill_bounds)
        .filter("_from <= _to")
    )
    merged_df = merge_intervals(
        truncated_df.unionByName(filled_gaps_df), [key, *attributes], "_from", "_to"
    )
    return merged_df.select(
        key, *named(**{start: "run_start", end: "run_end"}), *attributes
    )
