"""Helpers for writing small test inputs and collecting results as plain Python values."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhouse.schemas import TableSpec

# Synthetic account number for tests.
ACCOUNT_NUMBER = "12345678901234567890"


def jan(day: int) -> date:
    """Return a date in January 2018; day 0 is 31 December and day 32 is 1 February."""
    return date(2017, 12, 31) + timedelta(days=day)


def parse_column_types(schema) -> dict[str, str]:
    """Return column types from a TableSpec, a mapping or a DDL string like 'a int, b date'."""
    if isinstance(schema, TableSpec):
        return dict(schema.columns)
    if isinstance(schema, str):
        return dict(column.split(" ", 1) for column in schema.split(", "))
    return schema


def make_typed_rows(column_types: dict[str, str], rows) -> list[dict]:
    """Convert tuples or partial dicts to row dicts, casting date and decimal values."""

    def cast_value(value, sql_type):
        if value is not None and sql_type.startswith("decimal"):
            return Decimal(str(value))
        if isinstance(value, str) and sql_type == "date":
            return date.fromisoformat(value)
        return value

    row_dicts = (
        row if isinstance(row, dict) else dict(zip(column_types, row, strict=True))
        for row in rows
    )
    return [
        {name: cast_value(value, column_types[name]) for name, value in row.items()}
        for row in row_dicts
    ]


def to_multiset(rows, *columns: str) -> Counter:
    """Return the rows of a DataFrame or list as a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def write_file(path: Path, *lines: str, encoding: str = "utf-8") -> str:
    """Write lines to a file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode(encoding))
    return str(path)


def deliver(
    input_dir: Path, feed, load_date: date, *records: str, encoding: str = "utf-8"
) -> None:
    """Write bank feed records as CSV to the feed's `load_date` partition in the input directory."""
    path = input_dir / feed.name / f"load_date={load_date}" / "rows.csv"
    write_file(path, ";".join(feed.columns).upper(), *records, encoding=encoding)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


def inject_crash_before(monkeypatch, target, method_name: str, predicate) -> None:
    """Patch `method_name` to raise SimulatedCrash once, on the first call whose arguments satisfy `predicate`."""
    original = getattr(target, method_name)
    crashed = []

    def crash_once(*args, **kwargs):
        if not crashed and predicate(*args, **kwargs):
            crashed.append(True)
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, crash_once)
