"""Test the generic operators against brute-force results on small random inputs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest

from tallyhouse.functions.dates import Period, get_month_starts
from tallyhouse.operators.dedupe import (
    deduplicate_with_conflict_flag,
    keep_first,
    keep_last,
)
from tallyhouse.operators.merge import conform_to_schema, count_changes, upsert
from tallyhouse.operators.ordering import add_global_row_number
from tallyhouse.operators.skew import join_skewed, repeat_rows
from tallyhouse.operators.validity import (
    ValidityColumns,
    explode_daily_versions_in_period,
    flatten_history,
    join_as_of,
    get_versions_as_of,
)
from tests.rows import to_multiset, jan

VERSIONED_SCHEMA = "entity bigint, starts date, ends date, colour string"
VALIDITY = ValidityColumns("entity", "starts", "ends")
TEST_PERIOD = Period(jan(-20), jan(110))


@pytest.fixture(scope="module")
def versions():
    """Return versions with nested, overlapping, inverted and null-ended date ranges across several months."""
    rng = random.Random(5)
    return [
        (
            entity,
            jan(start),
            None if length is None else jan(start + length),
            rng.choice("ab"),
        )
        for entity in range(60)
        for start in rng.sample(range(-15, 60), rng.randint(1, 9))
        for length in [rng.choice([None, -3, 0, 0, 1, 2, 5, 12, 30, 45])]
    ]


def get_colour_as_of(versions, entity, day):
    valid_versions = [
        v for v in versions if v[0] == entity and v[2] and v[1] <= day <= v[2]
    ]
    return max(valid_versions)[3] if valid_versions else None


def test_join_as_of_picks_valid_version_with_latest_start(frame, versions):
    facts = [(entity, day) for entity in [*range(61), None] for day in TEST_PERIOD] + [
        (0, jan(5))
    ] * 2
    joined_df = join_as_of(
        frame("entity bigint, day date", *facts),
        frame(VERSIONED_SCHEMA, *versions),
        VALIDITY,
        "day",
        get_month_starts(TEST_PERIOD),
    )
    assert to_multiset(joined_df) == to_multiset(
        (e, day, get_colour_as_of(versions, e, day)) for e, day in facts
    )


def test_explode_daily_versions_returns_exactly_the_valid_days_in_period(
    frame, versions
):
    period = Period(jan(20), jan(40))
    daily_df = explode_daily_versions_in_period(
        frame(VERSIONED_SCHEMA, *versions), VALIDITY, "day", period
    )
    expected = [
        (e, day, get_colour_as_of(versions, e, day))
        for e in range(60)
        for day in period
    ]
    assert to_multiset(daily_df, "entity", "day", "colour") == to_multiset(
        row for row in expected if row[2]
    )


def test_null_end_date_matches_only_when_open_ended(frame):
    df = frame(VERSIONED_SCHEMA, (1, jan(1), jan(31), "a"), (1, jan(5), None, "b"))
    open_ended = ValidityColumns("entity", "starts", "ends", open_ended=True)
    assert get_versions_as_of(df, VALIDITY, jan(9)).first().colour == "a"
    assert get_versions_as_of(df, open_ended, jan(9)).first().colour == "b"


def test_flatten_history_returns_maximal_intervals_and_is_idempotent(frame, versions):
    expected = []
    for entity in range(60):
        for colour, group in groupby(
            TEST_PERIOD, lambda day: get_colour_as_of(versions, entity, day)
        ):
            days = list(group)
            expected += [(entity, days[0], days[-1], colour)] if colour else []
    assert to_multiset(
        flatten_history(frame(VERSIONED_SCHEMA, *versions), VALIDITY)
    ) == to_multiset(expected)
    assert to_multiset(
        flatten_history(frame(VERSIONED_SCHEMA, *expected), VALIDITY)
    ) == to_multiset(expected)


def test_upsert_updates_inserts_and_preserves_other_rows_and_columns(frame):
    target_df = frame(
        "k int, v int, note string", (1, 1, "x"), (2, 2, "y"), (3, 3, "z")
    )
    updates_df = frame("k int, v int", (1, 10), (2, None), (4, 4))
    assert to_multiset(upsert(target_df, updates_df, ["k"])) == to_multiset(
        [(1, 10, "x"), (2, None, "y"), (3, 3, "z"), (4, 4, None)]
    )


def test_conform_to_schema_reorders_casts_and_adds_missing_columns(frame):
    conformed_df = conform_to_schema(
        frame("B string, extra int", ("7", 1)), {"a": "date", "b": "int"}
    )
    assert conformed_df.dtypes == [("a", "date"), ("b", "int")]
    assert to_multiset(conformed_df) == to_multiset([(None, 7)])


def test_deduplication_groups_null_keys_and_sorts_null_values_first(frame):
    df = frame(
        "k int, v int", (None, 2), (None, 1), (1, None), (1, 5), (2, None), (2, None)
    )
    assert to_multiset(keep_first(df, ["k"], ["v"])) == to_multiset(
        [(None, 1), (1, None), (2, None)]
    )
    assert to_multiset(keep_last(df, ["k"], ["v"])) == to_multiset(
        [(None, 2), (1, 5), (2, None)]
    )
    assert to_multiset(
        deduplicate_with_conflict_flag(df, ["k"]), "k", "agreed"
    ) == to_multiset([(None, False), (1, False), (2, True)])


def test_count_changes_matches_duplicate_rows_one_to_one(frame):
    before_df = frame("v int", (1,), (1,), (1,), (None,), (2,))
    after_df = frame("v int", (1,), (None,), (None,), (2,))
    assert to_multiset(count_changes(before_df, after_df)) == to_multiset(
        [(5, 4, 1, 2)]
    )


def test_join_skewed_matches_null_keys_only_when_enabled(frame):
    df = frame("k int", (1,), (None,))
    lookup_df = frame("k int, v int", (1, 10), (None, 20))
    assert to_multiset(join_skewed(df, lookup_df, ["k"])) == to_multiset(
        [(1, 10), (None, None)]
    )
    assert to_multiset(
        join_skewed(df, lookup_df, ["k"], nulls_match=True)
    ) == to_multiset([(1, 10), (None, 20)])


def test_repeat_rows_handles_chunk_boundaries(frame):
    counts = {"none": 0, "one": 1, "full": 4, "over": 9}
    repeated_df = repeat_rows(
        frame("name string, n bigint", *counts.items()), "n", chunk=4
    )
    assert Counter(name for (name,) in repeated_df.collect()) == +Counter(counts)


def test_global_row_number_is_consecutive_and_spreads_ties_across_partitions(
    frame, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    values = [rng.choice([None, 7, 7, 7, rng.randrange(50)]) for _ in range(600)]
    numbered_df = add_global_row_number(
        frame("v int", *[(value,) for value in values]), ["v"], "n"
    )
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    assert list(map(tuple, numbered_df.collect())) == list(enumerate(sorted_values, 1))
    assert (
        len(to_multiset(numbered_df.filter("v = 7").selectExpr("spark_partition_id()")))
        > 2
    )
