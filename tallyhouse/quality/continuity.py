"""Balance continuity: an account's opening balance should equal the previous day's closing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.operators.skew import join_many_to_many, join_skewed

# The previous closing balance is the source of truth. If either is null, the opening is unchanged.
CORRECTED_OPENING_EXPR = (
    "if(account_in_sum <> previous_out_sum, previous_out_sum, account_in_sum)"
)

ACCOUNT_DAY_KEY = ["account_rk", "effective_date"]
NEXT_DAY_EXPR = "date_add(effective_date, 1) AS effective_date"


def shift_closings_to_next_day(closings_df: DataFrame) -> DataFrame:
    """Shift closing balances forward one day, renamed to `previous_out_sum`."""
    return closings_df.selectExpr(
        "account_rk", NEXT_DAY_EXPR, "account_out_sum AS previous_out_sum"
    )


def join_consecutive_days(daily_sums: DataFrame) -> DataFrame:
    """Join each row to all of its account's previous-day rows, adding `previous_out_sum`."""
    return join_many_to_many(
        daily_sums, shift_closings_to_next_day(daily_sums), ACCOUNT_DAY_KEY, "inner"
    )


def compare_with_next_day(daily_sums: DataFrame) -> DataFrame:
    """Return consecutive-day pairs by earlier date, with the next day's corrected opening."""
    return join_consecutive_days(daily_sums).select(
        "account_rk",
        *named(
            effective_date="date_sub(effective_date, 1)",
            account_out_sum="previous_out_sum",
            future_account_in_sum="account_in_sum",
            correct_in_sum_future=CORRECTED_OPENING_EXPR,
        ),
    )


def compare_with_previous_day(daily_sums: DataFrame) -> DataFrame:
    """Return consecutive-day pairs by later date, with that day's corrected opening."""
    return join_consecutive_days(daily_sums).select(
        *ACCOUNT_DAY_KEY,
        "account_in_sum",
        *named(
            previos_account_out_sum="previous_out_sum",
            correct_in_sum_today=CORRECTED_OPENING_EXPR,
        ),
    )


def get_daily_closings(daily_sums: DataFrame) -> DataFrame:
    """Return one closing balance per account and day, flagged `known` if no values conflict."""
    return (
        daily_sums.dropna(subset=[*ACCOUNT_DAY_KEY, "account_out_sum"])
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(*named(low="min(account_out_sum)", high="max(account_out_sum)"))
        .select(*ACCOUNT_DAY_KEY, *named(account_out_sum="low", known="low = high"))
    )


def known_closings(daily_sums: DataFrame) -> DataFrame:
    """Return the closing balance per account and day, excluding days with conflicting values."""
    return get_daily_closings(daily_sums).filter("known").drop("known")


def with_previous_closing(daily_sums: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add the account's closing balance from the previous day as `previous_out_sum`.

    If that day has conflicting closing balances, the value is null and the row is flagged
    `disputed`. With `strict`, such a row fails the job instead.
    """
    previous_closings_df = get_daily_closings(daily_sums).selectExpr(
        "account_rk", NEXT_DAY_EXPR, "account_out_sum AS candidate", "known"
    )
    message_expr = "concat('account ', account_rk, ' has several closing sums before ', effective_date)"
    on_conflict_expr = f"raise_error({message_expr})" if strict else "NULL"
    return join_skewed(daily_sums, previous_closings_df, ACCOUNT_DAY_KEY).select(
        *daily_sums.columns,
        *named(
            previous_out_sum=f"if(NOT known, {on_conflict_expr}, candidate)",
            disputed="known IS FALSE",
        ),
    )


def repair_openings(daily_sums: DataFrame, *, strict: bool = False) -> DataFrame:
    """Set each opening balance to the previous day's closing and flag changed rows `repaired`.

    `disputed` rows are left unchanged; see `with_previous_closing`. Closing balances are never
    modified, so repairs do not cascade.
    """
    return with_previous_closing(daily_sums, strict=strict).selectExpr(
        *ACCOUNT_DAY_KEY,
        f"{CORRECTED_OPENING_EXPR} AS account_in_sum",
        "account_out_sum",
        "previous_out_sum IS NOT NULL AND (account_in_sum <> previous_out_sum) IS TRUE AS repaired",
        "disputed",
    )
