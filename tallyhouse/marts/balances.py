"""Daily closing balances: the previous day's balance plus the day's signed turnover.

The recurrence is computed as a running sum, so a month takes one job instead of one per day.
Rouble balances accumulate each day's turnover at that day's rate, and are never revalued.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.functions.accounts import is_active, signed_amount
from tallyhouse.functions.dates import Period, literal, get_month_starts
from tallyhouse.functions.money import (
    as_roubles,
    as_total,
    convert_to_roubles,
    combine_roubles,
    split_roubles,
    net_debit_amount,
    sum_roubles,
    sum_total,
)
from tallyhouse.marts.conversion import ACCOUNT_VERSIONS, RATE_VERSIONS
from tallyhouse.operators.intervals import with_run_start
from tallyhouse.operators.skew import join_skewed
from tallyhouse.operators.validity import (
    compute_validity_masks,
    join_daily,
    join_validity_masks,
    get_effective_intervals,
    get_versions_as_of,
)

NET_DEBIT = net_debit_amount("debet_amount", "credit_amount")
NET_DEBIT_RUB = net_debit_amount("reduced_cource_debet", "reduced_cource_credit")


def compute_opening_balances(
    snapshots: DataFrame, rates: DataFrame, day: date
) -> DataFrame:
    """Return the balance snapshot of `day` as mart rows, converted at its rate (1 if missing)."""
    day_rates = get_versions_as_of(rates, RATE_VERSIONS, day).select(
        "currency_rk", "reduced_cource"
    )
    snapshot = snapshots.filter(f"on_date = {literal(day)}")
    return join_skewed(snapshot, day_rates, ["currency_rk"]).selectExpr(
        "on_date AS oper_date",
        "account_rk",
        "currency_rk",
        f"{as_total('balance_out')} AS balance_out",
        f"{convert_to_roubles('balance_out')} AS balance_out_rub",
    )


def _select_opening_balances(opening: DataFrame, *extra_columns: str) -> DataFrame:
    return opening.selectExpr(
        "account_rk",
        "balance_out AS opening",
        "balance_out_rub AS opening_rub",
        *extra_columns,
    )


def _get_versions_with_run_start(accounts: DataFrame, period: Period) -> DataFrame:
    """Return the period's account versions with `run_start`, the start of continuous validity."""
    versions = accounts.filter(ACCOUNT_VERSIONS.overlaps(period))
    return with_run_start(
        versions.select("*", *named(is_active=is_active())),
        ["account_rk"],
        ACCOUNT_VERSIONS.start,
        ACCOUNT_VERSIONS.end,
    )


def _roll_forward(
    intervals: DataFrame, turnover: DataFrame, period: Period, months: int
) -> DataFrame:
    """Compute daily balances as a running sum of turnover over each contiguous validity run.

    Only a run that covers the period's first day starts from the opening balance. The sum is taken
    over days with turnover and then forward-filled, so the account-by-day grid is never joined,
    sorted or shuffled. `months` is the number of months that `intervals` are split into.
    """
    # Null out the rouble amount when it equals the account-currency amount, to shuffle less data.
    rub_if_different = f"nullif({NET_DEBIT_RUB}, {NET_DEBIT})"
    net_turnover = turnover.filter(period.holds("oper_date")).select(
        "account_rk",
        *named(moved_on="oper_date", move=NET_DEBIT, move_rub=rub_if_different),
    )
    amount_rub = "coalesce(move_rub, move)"
    join_condition = "moved_on BETWEEN first_day AND last_day"
    events = join_daily(
        intervals,
        net_turnover,
        "account_rk",
        ("first_day", "moved_on"),
        months,
        join_condition,
    )
    window_spec = "PARTITION BY account_rk, run_start ORDER BY first_day, moved_on"

    def running_balance_expr(
        opening: str, amount: str, cast_amount: Callable[[str], str]
    ) -> str:
        initial_balance = f"if(run_start <= {literal(period.first)}, {opening}, NULL)"
        running_sum = f"sum({signed_amount(amount, 'is_active')}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
        return cast_amount(
            f"coalesce({initial_balance}, 0) + coalesce({cast_amount(running_sum)}, 0)"
        )

    def daily_balance_expr(total: str, amount: str) -> str:
        return f"if(oper_date < moved_on, {total} - {signed_amount(amount, 'is_active')}, {total})"

    day_before_next_event = f"date_sub(lead(moved_on) OVER ({window_spec}), 1)"
    window_columns = named(
        total=running_balance_expr("opening", "move", as_total),
        total_rub=running_balance_expr("opening_rub", amount_rub, as_roubles),
        since=f"if(lag(first_day) OVER ({window_spec}) = first_day, moved_on, first_day)",
        until=f"least({day_before_next_event}, last_day)",
    )
    exploded_dates = named(oper_date="explode(sequence(since, until))")
    daily_df = events.select("*", *window_columns).select("*", *exploded_dates)
    return daily_df.selectExpr(
        "oper_date",
        "account_rk",
        "currency_rk",
        f"{as_total(daily_balance_expr('total', 'move'))} AS balance_out",
        f"{as_roubles(daily_balance_expr('total_rub', amount_rub))} AS balance_out_rub",
        "is_active",
    )


def active_balances(
    opening: DataFrame, turnover: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Compute each account's balance and `is_active` flag for every day on which it is valid.

    `opening` holds the mart rows of the day before the period. An account without an opening row
    starts from zero, as does one that becomes valid again after a gap. The version in effect on
    each day determines the currency and the sign.
    """
    versions = ACCOUNT_VERSIONS.narrow(
        _get_versions_with_run_start(accounts, period),
        "currency_rk",
        "is_active",
        "run_start",
    )
    versions_with_opening = versions.join(
        _select_opening_balances(opening), "account_rk", "left"
    )
    intervals = get_effective_intervals(versions_with_opening, ACCOUNT_VERSIONS, period)
    return _roll_forward(intervals, turnover, period, len(get_month_starts(period)))


def with_version_count(accounts: DataFrame) -> DataFrame:
    """Add `version_count`, the number of versions of each account."""
    return accounts.select(
        "*", *named(version_count="count(*) OVER (PARTITION BY account_rk)")
    )


def carried_balances(
    opening: DataFrame, turnover: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Compute balances under the legacy rules, rolling the opening rows forward through every day.

    Validity dates are ignored, so no account is added or closed. With no way to choose among
    versions, only single-version accounts are included; see `find_multi_version_accounts`.
    """
    single_version_accounts = with_version_count(accounts).filter("version_count = 1")
    period_start = literal(period.first)
    period_end = literal(period.last)
    intervals = (
        single_version_accounts.select("account_rk", *named(is_active=is_active()))
        .join(_select_opening_balances(opening, "currency_rk"), "account_rk")
        .select(
            "*",
            *named(run_start=period_start, first_day=period_start, last_day=period_end),
        )
    )
    return _roll_forward(intervals, turnover, period, months=1)


def find_multi_version_accounts(opening: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the accounts that `carried_balances` excludes, with their `version_count`."""
    version_counts = accounts.groupBy("account_rk").agg(
        *named(version_count="count(*)")
    )
    return version_counts.filter("version_count > 1").join(
        opening, "account_rk", "left_semi"
    )


def account_totals(
    opening: DataFrame, turnover: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Return period totals per account, with the attributes of its latest version in the period.

    Accounts with no version in the period are excluded. `balance_in`, `turn_deb`, `turn_cre` and
    `balance_out` are in roubles and `closing_amount` is in account currency; each defaults to 0.
    Closing figures match `active_balances` on the last day, but need no daily balances because they
    depend only on the contiguous validity run that includes that day.
    """
    period_start = literal(period.first)
    period_end = literal(period.last)
    run_end = f"max({ACCOUNT_VERSIONS.end}) OVER (PARTITION BY account_rk, run_start)"
    versions = _get_versions_with_run_start(accounts, period).select(
        "*", *named(closes=f"{run_end} >= {period_end}")
    )
    account_attributes = versions.groupBy("account_rk").agg(
        *named(
            latest="max_by(struct(account_number, char_type, currency_code), data_actual_date)",
            unbroken=f"any(closes AND run_start <= {period_start})",
        )
    )
    months = get_month_starts(period)
    version_flags = ACCOUNT_VERSIONS.narrow(versions, "is_active", "closes")
    validity_masks = compute_validity_masks(version_flags, ACCOUNT_VERSIONS, months)
    split_amounts = split_roubles("debit", "reduced_cource_debet") | split_roubles(
        "credit", "reduced_cource_credit"
    )
    period_turnover = turnover.filter(period.holds("oper_date")).select(
        "*", *named(**split_amounts)
    )
    debit = combine_roubles("debit")
    credit = combine_roubles("credit")
    turnover_with_flags = join_validity_masks(
        period_turnover, validity_masks, "account_rk", "oper_date", months
    )
    turnover_totals = turnover_with_flags.groupBy("account_rk").agg(
        *named(
            debits=sum_roubles(debit),
            credits=sum_roubles(credit),
            move=sum_total(
                f"if(closes, {signed_amount(NET_DEBIT, 'is_active')}, NULL)"
            ),
            move_rub=sum_roubles(
                f"if(closes, {signed_amount(net_debit_amount(debit, credit), 'is_active')}, NULL)"
            ),
        )
    )

    def closing_balance_expr(opening_column: str, turnover_column: str) -> str:
        return f"coalesce(if(unbroken, {opening_column}, NULL), 0) + coalesce({turnover_column}, 0)"

    return (
        account_attributes.join(_select_opening_balances(opening), "account_rk", "left")
        .join(turnover_totals, "account_rk", "left")
        .select(
            "account_rk",
            "latest.*",
            *named(
                balance_in=as_roubles("coalesce(opening_rub, 0)"),
                turn_deb=as_roubles("coalesce(debits, 0)"),
                turn_cre=as_roubles("coalesce(credits, 0)"),
                balance_out=as_roubles(closing_balance_expr("opening_rub", "move_rub")),
                closing_amount=as_total(closing_balance_expr("opening", "move")),
            ),
        )
    )
