"""Test the loan and balance-turnover marts, and their source checks and reports, against hand-calculated results."""

from __future__ import annotations

import pytest

from tallyhouse import schemas
from tallyhouse.functions.dates import Period
from tallyhouse.loads import feeds
from tallyhouse.marts.balance_turnover import (
    BalanceSources,
    build_balance_turnover_rows,
)
from tallyhouse.marts.loan_holidays import LoanSources, build_loan_holiday_rows
from tallyhouse.quality import constraints, continuity, loan_sources
from tallyhouse.reports import daily_sums, loans
from tallyhouse.sources.extracts import get_extract_columns
from tests.rows import to_multiset, jan

OPEN_END_DATE = jan(9000)


@pytest.fixture
def balances(frame) -> BalanceSources:
    """Return balance sources with data quality issues.

    Account 1 has an incorrect opening balance and two closing balances on day 2, and no row for day 4.
    """
    daily_rows = [(1, 0, 50), (2, 40, 60), (2, None, 61), (3, 60, 70), (5, 75, 65)]
    return BalanceSources(
        frame(schemas.BRANCH_ACCOUNTS, (1, 10, "840"), (2, 20, "000")),
        frame(
            schemas.DAILY_SUMS,
            *((1, jan(day), *sums) for day, *sums in daily_rows),
            (3, jan(1), 1, 1),
        ),
        frame(schemas.CURRENCY_NAMES, ("840", "USD", None, None)),
    )


@pytest.fixture
def sources(frame) -> LoanSources:
    """Return loan sources with duplicate and late-arriving rows.

    Deal 1 was loaded twice and has two loan holidays; its product row arrived late and is duplicated.
    Deal 2 has no loan holidays.
    """

    def make_deal(key, principal, load_date):
        dates = {
            "effective_from_date": jan(key),
            "effective_to_date": OPEN_END_DATE,
            "load_date": load_date,
        }
        return {
            "deal_rk": key,
            "client_rk": key,
            "product_rk": 7,
            "deal_sum": principal,
            **dates,
        }

    deals = (
        make_deal(1, 100, jan(20)),
        make_deal(1, 100, jan(30)),
        make_deal(2, 50, jan(30)),
    )
    holidays = [
        (1, "first", jan(3), jan(20), jan(6), True, jan(9), jan(1), OPEN_END_DATE),
        (1, "second", jan(5), jan(11), None, False, jan(9), jan(1), OPEN_END_DATE),
    ]
    products = [(7, "Loan", jan(1), OPEN_END_DATE, jan(30))] * 2 + [
        (8, "Other", jan(2), OPEN_END_DATE, jan(20))
    ]
    return LoanSources(
        frame(get_extract_columns(schemas.DEALS), *deals),
        frame(schemas.HOLIDAYS, *holidays),
        frame(get_extract_columns(schemas.PRODUCTS), *products),
    )


@pytest.mark.parametrize(
    "corrected, openings",
    [
        (False, [(1, 0), (2, 40), (2, None), (3, 60), (5, 75)]),
        (True, [(1, 0), (2, 50), (2, None), (3, 60), (3, 61), (5, 75)]),
    ],
)
def test_balance_mart_keeps_all_accounts_and_drops_orphan_balances(
    balances, corrected, openings
):
    mart_df = build_balance_turnover_rows(balances, corrected=corrected).drop(
        "account_out_sum"
    )
    assert to_multiset(mart_df) == to_multiset(
        [(2, "-1", 20, None, None)]
        + [(1, "USD", 10, jan(day), value) for day, value in openings]
    )


def test_continuity_checks_return_all_consecutive_day_pairs(balances):
    pairs = [(1, 50, 40, 50), (1, 50, None, None), (2, 60, 60, 60), (2, 61, 60, 61)]
    assert to_multiset(
        continuity.compare_with_next_day(balances.daily_sums)
    ) == to_multiset(
        (1, jan(day), closing, opening, corrected)
        for day, closing, opening, corrected in pairs
    )
    assert to_multiset(
        continuity.compare_with_previous_day(balances.daily_sums)
    ) == to_multiset(
        (1, jan(day + 1), opening, closing, corrected)
        for day, closing, opening, corrected in pairs
    )


def test_closing_balance_is_forward_filled_on_missing_and_conflicting_days(balances):
    filled_df = daily_sums.forward_fill_closings(
        balances.daily_sums, Period(jan(1), jan(31))
    )
    account_df = filled_df.filter("account_rk = 1")
    assert to_multiset(
        account_df, "effective_date", "account_out_sum", "is_filled"
    ) == to_multiset(
        (jan(day), closing, day in (2, 4))
        for day, closing in enumerate([50, 50, 70, 70, 65], 1)
    )


def test_monthly_department_sums_use_one_corrected_row_per_day(balances):
    assert to_multiset(
        daily_sums.compute_monthly_department_sums(balances)
    ) == to_multiset([(jan(1), 10, "USD", 1, 50 + 10 + 9, 10, 65)])


def test_loan_mart_fans_out_on_holidays_and_products_but_deduplicates_deals(sources):
    columns = "deal_rk", "effective_from_date", "loan_holiday_type_cd", "product_name"
    assert to_multiset(build_loan_holiday_rows(sources), *columns) == {
        (1, jan(1), "first", "Loan"): 2,
        (1, jan(1), "second", "Loan"): 2,
        (2, None, None, None): 1,
    }
    assert to_multiset(loan_sources.find_fanout_versions(sources)) == to_multiset(
        [(1, jan(1), 1, 2, 2, 4)]
    )


def test_profiles_effective_periods_and_finds_missing_periods_by_load_date(sources):
    expected_profile = {
        "rd_deal_info": {jan(1): 2, jan(2): 1},
        "rd_loan_holiday": {jan(1): 2},
        "rd_product_info": {jan(1): 2, jan(2): 1},
        "loan_holiday_mart": {jan(1): 4, None: 1},
    }
    assert to_multiset(loan_sources.profile_effective_periods(sources)) == to_multiset(
        (name, day, day and OPEN_END_DATE, count)
        for name in expected_profile
        for day, count in expected_profile[name].items()
    )
    assert to_multiset(loan_sources.find_missing_periods(sources)) == to_multiset(
        [
            ("rd_deal_info", jan(20), jan(1), 4, 1, False),
            ("rd_deal_info", jan(30), jan(1), 4, 2, False),
            ("rd_product_info", jan(20), jan(1), 4, 0, True),
            ("rd_product_info", jan(30), jan(1), 4, 2, False),
        ]
    )


def test_loan_reports_do_not_double_count_deals_or_holiday_days(sources, frame):
    client_version = {
        "client_rk": 1,
        "effective_from_date": jan(1),
        "effective_to_date": OPEN_END_DATE,
    }
    duplicates = (
        {**client_version, "row_no": n, "client_name": f"#{n}"} for n in (4, 3)
    )
    clients_df = frame(schemas.CLIENTS, *duplicates)
    assert to_multiset(
        loans.build_portfolio(sources, clients_df, jan(11))
    ) == to_multiset(
        [(1, 100, 1, "#3", 7, "Loan", True), (2, 50, 2, None, 7, "Loan", False)]
    )
    assert to_multiset(
        loans.compute_holiday_uptake(sources.deals, sources.holidays)
    ) == to_multiset(
        [(jan(1), None, None, 1, 100, 1, 100, 1), (jan(2), None, None, 1, 50, 0, 0, 0)]
    )
    assert to_multiset(loans.count_holiday_days(sources.holidays)) == to_multiset(
        [(1, 9, 1, jan(3), jan(11), 2)]
    )


def test_row_is_counted_once_per_violated_constraint(frame):
    raw_df = frame(
        get_extract_columns(schemas.CURRENCIES),
        *[(1, "2018-01-01", None, "840", "USD", jan(day)) for day in (1, 1, 2)],
        (None, "2018-02-30", "", "840", "DOLLAR", jan(1)),
        (2, "", "never", "840", "USD", jan(1)),
    )
    assert to_multiset(
        constraints.violations(raw_df, feeds.CURRENCIES).drop("table_name")
    ) == to_multiset(
        [
            ("*", "key", 2),
            ("currency_rk", "not_null", 1),
            ("data_actual_date", "not_null", 1),
            ("data_actual_date", "date", 1),
            ("data_actual_end_date", "date", 1),
            ("code_iso_char", "length", 1),
        ]
    )
