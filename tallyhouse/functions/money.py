"""Exact decimal arithmetic for monetary amounts.

Spark silently reduces the scale when a result needs a precision above 38. These types keep every
step within that limit: a total multiplied by a rate has a precision of exactly 38, and the product
is cast to a narrower type before any addition.
"""

from __future__ import annotations

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(23,2)"
RATE_TYPE = "decimal(14,8)"
ROUBLES_TYPE = "decimal(28,10)"


def as_total(value: str) -> str:
    """Cast to the decimal type for totals in account currency."""
    return f"CAST({value} AS {TOTAL_TYPE})"


def as_roubles(value: str) -> str:
    """Cast to the decimal type for unrounded rouble values."""
    return f"CAST({value} AS {ROUBLES_TYPE})"


def sum_total(amount: str) -> str:
    """Return an aggregate that sums amounts, defaulting to 0 if there are none."""
    return as_total(f"coalesce(sum({amount}), 0)")


def compact_sum(amount: str) -> str:
    """Return an exact sum aggregate for high-cardinality groupings; null if there are no amounts.

    Amounts under one million are summed separately as a narrow decimal. Spark accumulates that
    type in 64 bits, which reduces the shuffle size of the partial sums.
    """
    is_small = f"abs({amount}) < 1000000"
    small_sum = f"sum(CAST(if({is_small}, {amount}, NULL) AS decimal(8,2)))"
    large_sum = f"sum(if({is_small}, NULL, {amount}))"
    return as_total(f"coalesce({small_sum} + {large_sum}, {small_sum}, {large_sum})")


def sum_roubles(value: str) -> str:
    """Return an aggregate that sums rouble values, defaulting to 0 if there are none."""
    return as_roubles(f"coalesce(sum({value}), 0)")


def split_roubles(prefix: str, roubles: str) -> dict[str, str]:
    """Split a rouble value (0 if null) into head and remainder columns to reduce shuffle size.

    Most values fit in a 64-bit decimal with scale 6, leaving a remainder of zero.
    """
    head = f"coalesce(try_cast({roubles} AS decimal(18,6)), 0)"
    return {
        f"{prefix}_head": head,
        f"{prefix}_rest": as_roubles(f"coalesce({roubles}, 0) - {head}"),
    }


def combine_roubles(prefix: str) -> str:
    """Reconstruct the exact rouble value from the columns produced by `split_roubles`."""
    return as_roubles(f"{prefix}_head + {prefix}_rest")


def net_debit_amount(debit: str, credit: str) -> str:
    """Subtract credit from debit, treating nulls as 0."""
    return f"(coalesce({debit}, 0) - coalesce({credit}, 0))"


def rate_or_one(rate: str) -> str:
    """Default a null rate to 1. An untyped 1 would widen the type and lose decimal places."""
    return f"coalesce({rate}, CAST(1 AS {RATE_TYPE}))"


def convert_to_roubles(amount: str, rate: str = "reduced_cource") -> str:
    """Convert an amount to roubles without rounding, treating a null rate as 1."""
    return as_roubles(f"{as_total(amount)} * {rate_or_one(rate)}")


def report_type(scale: int) -> str:
    """Return the decimal type for report values with `scale` decimal places."""
    return f"decimal(23,{scale})"


def round_for_report(value: str, scale: int = 0) -> str:
    """Round a report value to `scale` decimal places, half away from zero."""
    return f"CAST({value} AS {report_type(scale)})"
