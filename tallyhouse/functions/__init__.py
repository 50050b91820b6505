"""Scalar expression helpers for dates, exact money arithmetic, account codes and text.

The helpers take and return Spark SQL expression strings for use in `where`, `selectExpr` or
`named`. They use only built-in functions, so they all run in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg` from `name="SQL expression"` arguments."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]
