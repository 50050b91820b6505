"""Validate a feed's rows and classify them as dropped, rejected or accepted.

Parquet enforces no key, length or NOT NULL constraints, so they are checked here before any write.
Input rows have the feed's columns, as text or already typed, and a `load_date`.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.functions.dates import parse_date, read_date
from tallyhouse.functions.text import empty_as_null, matches
from tallyhouse.loads.feeds import Feed
from tallyhouse.operators.dedupe import deduplicate_with_conflict_flag, keep_last
from tallyhouse.operators.skew import join_skewed
from tallyhouse.schemas import DATE, TEXT
from tallyhouse.sources.csv import MALFORMED

KEY_CONFLICT = "key: conflicting rows"

# True for rows that pass row-level validation. Key conflicts are checked separately.
IS_VALID_ROW = "NOT dropped AND reason IS NULL"


class ValidationRule(NamedTuple):
    """A rule for one column; `broken` is a SQL predicate matching parsed rows that violate it."""

    name: str
    column: str
    broken: str


def raw_column_name(column: str) -> str:
    """Return the name of the column that holds the raw, unparsed value of `column`."""
    return f"{column}_written"


def build_validation_rules(feed: Feed) -> list[ValidationRule]:
    """Build the feed's column-level validation rules, with numeric rules first."""
    rules = []
    for column, sql_type in feed.columns.items():
        if column in feed.dropped_if_null + feed.rejected_if_null:
            rules.append(
                ValidationRule("not_null", column, f"{raw_column_name(column)} IS NULL")
            )
        if sql_type != TEXT:
            parse_failed = f"{raw_column_name(column)} IS NOT NULL AND {column} IS NULL"
            rules.append(
                ValidationRule(
                    "date" if sql_type == DATE else "number", column, parse_failed
                )
            )
        if column in feed.max_length:
            rules.append(
                ValidationRule(
                    "length", column, f"length({column}) > {feed.max_length[column]}"
                )
            )
        if column in feed.patterns:
            rules.append(
                ValidationRule(
                    "pattern", column, f"NOT {matches(column, feed.patterns[column])}"
                )
            )
    return sorted(rules, key=lambda rule: rule.name != "number")


def is_dropped(raw_df: DataFrame, feed: Feed) -> str:
    """Return a SQL predicate matching the raw rows to drop rather than reject.

    Corrupt rows are never dropped as incomplete, since the corruption may have caused the nulls.
    """
    dtypes = dict(raw_df.dtypes)
    null_checks = [
        f"{empty_as_null(name, dtypes[name])} IS NULL" for name in feed.dropped_if_null
    ]
    format_checks = [
        f"(nullif({name}, '') IS NULL OR {_parse_number(name, sql_type)} IS NOT NULL)"
        for name, sql_type in feed.columns.items()
        if dtypes[name] == TEXT and sql_type not in (TEXT, DATE)
    ]
    if MALFORMED in dtypes:
        format_checks.append(f"{MALFORMED} IS NULL")
    return f"(({' OR '.join(null_checks) or 'false'}) AND {' AND '.join(format_checks) or 'true'})"


def validate_rows(
    raw_df: DataFrame, feed: Feed, *, dates_checked: bool = False
) -> DataFrame:
    """Parse and validate every row.

    Each column is returned both typed (null if unparseable) and raw (see `raw_column_name`).
    `dropped` flags the rows to drop, and `reason` names the first rule that any other row violates.
    Set `dates_checked` only if all dates are known to be valid and to match the date mask exactly.
    """
    dtypes = dict(raw_df.dtypes)
    raw_exprs = {name: empty_as_null(name, dtypes[name]) for name in feed.columns}

    def parse_column(name: str, sql_type: str) -> str:
        if sql_type == DATE:
            return _evaluate_once(
                (read_date if dates_checked else parse_date)(
                    raw_exprs[name], feed.date_mask
                )
            )
        return (
            raw_exprs[name]
            if dtypes[name] == sql_type
            else _parse_number(name, sql_type)
        )

    parsed_df = raw_df.selectExpr(
        "load_date",
        *(f"{value} AS {raw_column_name(name)}" for name, value in raw_exprs.items()),
        *(
            f"{parse_column(name, sql_type)} AS {name}"
            for name, sql_type in feed.columns.items()
        ),
        MALFORMED if MALFORMED in dtypes else f"CAST(NULL AS string) AS {MALFORMED}",
        f"{is_dropped(raw_df, feed)} AS dropped",
    )
    rule_cases = " ".join(
        f"WHEN {r.broken} THEN '{r.name}: {r.column}'"
        for r in build_validation_rules(feed)
    )
    malformed_case = f"WHEN {MALFORMED} IS NOT NULL THEN '{MALFORMED}'"
    reason_expr = f"CASE WHEN dropped THEN NULL {malformed_case} {rule_cases} END"
    return parsed_df.selectExpr("*", f"{_evaluate_once(reason_expr)} AS reason")


def to_staging_rows(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Convert validated rows to the staging schema: raw values plus validation results."""
    raw_columns = (f"{raw_column_name(name)} AS {name}" for name in feed.columns)
    staging_df = validated_df.selectExpr(
        *raw_columns, MALFORMED, "load_date", "reason", "dropped"
    )
    if not feed.staging_order:
        return staging_df
    return staging_df.sortWithinPartitions("load_date", *feed.staging_order)


def from_staging_rows(staging_df: DataFrame, feed: Feed) -> DataFrame:
    """Restore validated rows without revalidating. Typed values are reliable only in valid rows."""
    typed_columns = (
        f"try_cast({read_date(name, feed.date_mask) if sql_type == DATE else name} AS {sql_type}) AS {name}"
        for name, sql_type in feed.columns.items()
    )
    raw_columns = (f"{name} AS {raw_column_name(name)}" for name in feed.columns)
    return staging_df.selectExpr(
        "load_date", *raw_columns, *typed_columns, MALFORMED, "dropped", "reason"
    )


def _parse_number(column: str, sql_type: str) -> str:
    """Parse a plain number that fits `sql_type`, else null. A cast alone would trim and round."""
    pattern = "[+-]?[0-9]+"
    if scale_match := re.fullmatch(r"decimal\(\d+,(\d+)\)", sql_type):
        pattern = f"[+-]?[0-9]*(?:[.][0-9]{{0,{scale_match[1]}}})?"
    return f"if({matches(column, pattern)}, try_cast({column} AS {sql_type}), NULL)"


def _evaluate_once(expression: str) -> str:
    """Wrap an expensive expression in a generator so that it is evaluated once per row.

    The optimiser inlines a plain expression into every downstream filter on its result, which would
    parse each date four or five times. Generators are not inlined.
    """
    return f"explode(array({expression}))"


def get_valid_rows(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the typed rows that pass row-level validation, with their `load_date`."""
    return validated_df.filter(IS_VALID_ROW).selectExpr(*feed.columns, "load_date")


def deduplicate_delivery_keys(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one valid row per key and delivery; `agreed` is false if the key's rows conflict."""
    return deduplicate_with_conflict_flag(
        get_valid_rows(validated_df, feed), [*feed.key, "load_date"]
    )


def get_accepted_rows(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows to store. Keyed feeds are deduplicated and conflicting keys are excluded."""
    if not feed.key:
        return get_valid_rows(validated_df, feed)
    return (
        deduplicate_delivery_keys(validated_df, feed)
        .filter("agreed")
        .selectExpr(*feed.columns, "load_date")
    )


def get_rejected_rows(
    validated_df: DataFrame, feed: Feed, conflicting_keys: DataFrame | None = None
) -> DataFrame:
    """Return every rejected row with its raw values and rejection `reason`.

    Pass `conflicting_keys` to reuse the `deduplicate_delivery_keys` rows where `agreed` is false.
    """
    columns = [
        *(f"{raw_column_name(name)} AS {name}" for name in feed.columns),
        MALFORMED,
        "load_date",
    ]
    invalid_df = validated_df.filter("reason IS NOT NULL").selectExpr(
        *columns, "reason"
    )
    if not feed.key:
        return invalid_df
    if conflicting_keys is None:
        conflicting_keys = deduplicate_delivery_keys(validated_df, feed).filter(
            "NOT agreed"
        )
    join_keys = [*feed.key, "load_date"]
    conflicts_df = join_skewed(
        validated_df.filter(IS_VALID_ROW),
        conflicting_keys.select(*join_keys),
        join_keys,
        "left_semi",
    )
    return invalid_df.unionByName(
        conflicts_df.selectExpr(*columns, f"'{KEY_CONFLICT}' AS reason")
    )


def compute_loaded_rows(
    raw_df: DataFrame, feed: Feed, *, dates_checked: bool = False
) -> DataFrame:
    """Compute the detail table's contents after loading all of `raw_df`, without writing them."""
    accepted_df = get_accepted_rows(
        validate_rows(raw_df, feed, dates_checked=dates_checked), feed
    )
    if feed.key:
        # Few rows per entity remain, so partition by entity for the downstream windows and joins.
        # Applying the not-null filter that joins would add anyway lets them all reuse this shuffle.
        entity_columns = [name for name in feed.key if feed.columns[name] != DATE]
        non_null_df = accepted_df.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in feed.key)
        )
        accepted_df = keep_last(
            non_null_df.repartition(*entity_columns), feed.key, ["load_date"]
        )
    return accepted_df.drop("load_date")


def build_change_history(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a keyed feed's inserts and updates per delivery, with `old_` and `new_` values."""
    value_columns = [name for name in feed.columns if name not in feed.key]
    current_values = f"struct({', '.join(value_columns)})"
    previous_values = f"lag({current_values}) OVER (PARTITION BY {', '.join(feed.key)} ORDER BY load_date)"
    return (
        get_accepted_rows(validate_rows(raw_df, feed), feed)
        .select("*", *named(old=previous_values))
        .filter(f"NOT old <=> {current_values}")
        .selectExpr(
            "load_date",
            *feed.key,
            "if(old IS NULL, 'insert', 'update') AS change_type",
            *(f"old.{name} AS old_{name}" for name in value_columns),
            *(f"{name} AS new_{name}" for name in value_columns),
        )
    )
