"""Validity interval checks for slowly changing dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.operators.intervals import with_max_previous_end
from tallyhouse.operators.validity import ValidityColumns


def find_version_violations(
    versions: DataFrame, validity: ValidityColumns
) -> DataFrame:
    """Return versions with a validity issue: 'no_end', 'reversed', 'gap' or 'overlap'.

    `day_count` is the length of the preceding gap or the overlap, measured against all earlier
    versions with a valid interval.
    """
    start, end = validity.start, validity.end
    intervals = validity.narrow(
        versions, f"if({end} >= {start}, {end}, NULL) AS usable_end"
    )
    issue = f"""CASE
        WHEN {end} IS NULL THEN 'no_end'
        WHEN {end} < {start} THEN 'reversed'
        WHEN datediff({start}, reach) > 1 THEN 'gap'
        WHEN {start} <= reach THEN 'overlap'
    END"""
    day_count = f"""CASE issue
        WHEN 'gap' THEN datediff({start}, reach) - 1
        WHEN 'overlap' THEN datediff(least({end}, reach), {start}) + 1
    END"""
    return (
        with_max_previous_end(intervals, [validity.key], start, "usable_end")
        .select("*", *named(issue=issue))
        .filter("issue IS NOT NULL")
        .select(
            *named(entity_rk=validity.key), start, "issue", *named(day_count=day_count)
        )
    )
