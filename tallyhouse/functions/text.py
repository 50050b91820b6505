"""SQL expressions for normalizing and validating raw feed text."""

from __future__ import annotations

from tallyhouse.functions import quoted


def empty_as_null(column: str, sql_type: str) -> str:
    """Convert empty strings in a column to null. Whitespace-only strings are preserved."""
    return f"nullif({quoted(column)}, '')" if sql_type == "string" else quoted(column)


def matches(text: str, pattern: str) -> str:
    """Return a predicate for a full regex match. Unlike `$`, it rejects a trailing newline."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"
