"""Strict date parsing and reporting periods."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

# Date formats of the fact feeds and the master-data feeds, respectively.
DAY_FIRST_FORMAT = "dd.MM.yyyy"
ISO_FORMAT = "yyyy-MM-dd"

ONE_DAY = timedelta(days=1)


def read_date(text: str, mask: str) -> str:
    """Extract a date from `text` using the field positions in `mask`, ignoring other characters."""
    if sorted(re.split("[-./]", mask)) != ["MM", "dd", "yyyy"]:
        raise ValueError(
            f"{mask} is not made of yyyy, MM and dd with -, . or / between them"
        )
    parts = (
        f"substr({text}, {mask.index(part) + 1}, {len(part)})"
        for part in ISO_FORMAT.split("-")
    )
    return f"try_cast(concat_ws('-', {', '.join(parts)}) AS date)"


def parse_date(text: str, mask: str) -> str:
    """Parse `text` as a date, giving null unless it is valid and matches `mask` exactly.

    Spark's pattern parser is slower, and its leniency depends on a session setting.
    """
    date_expr = read_date(text, mask)
    pattern = re.sub("[dMy]", "[0-9]", mask.replace(".", "[.]"))
    is_well_formed = f"octet_length({text}) = {len(mask)} AND {text} RLIKE '{pattern}'"
    year = f"substr({text}, {mask.index('yyyy') + 1}, 4)"
    return f"CASE WHEN {is_well_formed} AND {year} <> '0000' THEN {date_expr} END"


def format_date(day: date, mask: str) -> str:
    """Format `day` using `mask`, producing the only string that `parse_date` parses as `day`."""
    pattern = (
        mask.replace("yyyy", f"{day.year:04d}").replace("MM", "%m").replace("dd", "%d")
    )
    return day.strftime(pattern)


def from_epoch(seconds: str) -> str:
    """Convert epoch seconds to a UTC timestamp, regardless of the session time zone."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + {seconds} * INTERVAL 1 SECOND)"


def literal(day: date) -> str:
    """Format a date as an SQL literal."""
    return f"DATE '{day.isoformat()}'"


def date_array(days: Iterable[date]) -> str:
    """Format dates as an SQL array, which may be empty."""
    return f"CAST(array({', '.join(map(literal, days))}) AS array<date>)"


def in_dates(column: str, days: Iterable[date]) -> str:
    """Return a predicate that is true when `column` is one of `days`."""
    literals = ", ".join(map(literal, days))
    return f"{column} IN ({literals})" if literals else "false"


def get_month_starts(days: Iterable[date]) -> list[date]:
    """Return the first day of each distinct calendar month in `days`, in ascending order."""
    return sorted({day.replace(day=1) for day in days})


@dataclass(frozen=True)
class Period:
    """An inclusive date range. Iterating over it yields each day."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before its start {self.first}"
            )

    @classmethod
    def of_day(cls, day: date) -> Period:
        """Create a single-day period."""
        return cls(day, day)

    @classmethod
    def reported_on(cls, run_date: date) -> Period:
        """Return the reporting month: from one month before `run_date` to the day before it."""
        prev_month_end = run_date.replace(day=1) - ONE_DAY
        return cls(
            prev_month_end.replace(day=min(run_date.day, prev_month_end.day)),
            run_date - ONE_DAY,
        )

    def __iter__(self) -> Iterator[date]:
        return (self.first + offset * ONE_DAY for offset in range(len(self)))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @property
    def eve(self) -> date:
        """The day before the period, whose closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    def split(self, days: int) -> list[Period]:
        """Split into consecutive periods of at most `days` days."""
        return [
            Period(start, min(start + (days - 1) * ONE_DAY, self.last))
            for start in list(self)[::days]
        ]

    def holds(self, column: str) -> str:
        """Return a predicate that is true when the date in `column` is within the period."""
        return f"{column} BETWEEN {literal(self.first)} AND {literal(self.last)}"

    def each_day(self) -> str:
        """Return an `explode` expression that generates one row per day of the period."""
        return f"explode(sequence({literal(self.first)}, {literal(self.last)}))"
