"""Encoding for columns that often duplicate another column in the same row.

Most rouble amounts equal the amount in account currency, and many debits equal their credit.
Parquet compresses each column independently, so it would store these values twice. Instead, the
duplicate is written as null and the `<column>_repeats` flag is set to true. Files without the flag
are read unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions import quoted
from tallyhouse.schemas import FLAG

# Maps each encoded column to the source column that it often duplicates.
RepeatedColumnMap = Mapping[str, str]


def _flag_column_name(column: str) -> str:
    return f"{column}_repeats"


def get_repeat_flag_columns(repeats: RepeatedColumnMap) -> dict[str, str]:
    """Return the names and types of the flag columns added by `encode_repeated_values`."""
    return {_flag_column_name(column): FLAG for column in repeats}


def encode_repeated_values(df: DataFrame, repeats: RepeatedColumnMap) -> DataFrame:
    """Replace values that equal their source column with null, and add the flag columns."""
    if not repeats:
        return df
    exprs = {name: quoted(name) for name in df.columns}
    for name, source in repeats.items():
        is_equal = f"{quoted(name)} <=> {quoted(source)}"
        exprs |= {
            name: f"if({is_equal}, NULL, {quoted(name)})",
            _flag_column_name(name): is_equal,
        }
    return df.selectExpr(*(f"{expr} AS {quoted(name)}" for name, expr in exprs.items()))


def decode_repeated_values(
    encoded_df: DataFrame, columns: Mapping[str, str], repeats: RepeatedColumnMap
) -> DataFrame:
    """Select `columns`, restoring flagged values from their source columns."""

    def build_decode_expr(name: str) -> str:
        source = f"try_cast({quoted(repeats[name])} AS {columns[name]})"
        return f"if({quoted(_flag_column_name(name))}, {source}, {quoted(name)}) AS {quoted(name)}"

    return encoded_df.selectExpr(
        *(
            build_decode_expr(name) if name in repeats else quoted(name)
            for name in columns
        )
    )
