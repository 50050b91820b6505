"""Test ledger reports and views against hand-calculated results for a small sample bank.

Account 1 is an active (asset) rouble account, 2 is a passive (liability) account that closes on
10 January, 3 is an active dollar account and 4 is dormant. The exchange rate is 50 roubles per
dollar through 15 January and 60 afterwards.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from tallyhouse import schemas
from tallyhouse.catalog import discover_queries
from tallyhouse.functions.accounts import ACTIVE, PASSIVE
from tallyhouse.schemas import to_ddl
from tallyhouse.session import create_summary_df
from tallyhouse.sources.warehouse import Warehouse
from tests.rows import to_multiset, jan, make_typed_rows
from tests.small_books import (
    DOLLAR,
    ROUBLE,
    account,
    make_ledger_version,
    opening,
    rate,
)

BANK_TABLES = {
    schemas.ACCOUNTS: [
        account(1),
        account(2, ends=10, kind=PASSIVE, ledger=40702),
        account(3, currency=DOLLAR, ledger=30110),
        account(4, starts=-5),
    ],
    schemas.BALANCES: [
        opening(1, 100),
        opening(2, 70),
        opening(3, 2, DOLLAR),
        opening(4, 9),
    ],
    schemas.RATES: [rate(0, 15, 50), rate(16, 40, 60)],
    schemas.LEDGER_ACCOUNTS: [make_ledger_version(30102), make_ledger_version(30110)],
    schemas.POSTINGS: [
        (jan(9), 2, 1, 30, 30),
        (jan(20), 1, 3, 180, 3),
        (jan(30), 2, 1, 60, 60),
        (jan(33), 1, 3, 60, 1),
    ],
}

# Maps each query name to (columns to select, row filter, expected rows).
CASES = {
    "f101_rollup": (
        "characteristic, ledger1_account, report_rows, balance_in_total, balance_out_total",
        "level_name = 'ledger1'",
        [(ACTIVE, "301", 2, 209, 299), (PASSIVE, "407", 1, 70, 0)],
    ),
    "f101_balance_check": ("account_rk, turn_cre, difference", "true", [(2, 90, -160)]),
    "f101_legacy_omissions": (
        "account_rk, reason",
        "true",
        [(2, "not_in_chart"), (3, "foreign_currency"), (4, "opened_earlier")],
    ),
    "top_accounts_by_ledger": (
        "ledger_account, account_rk, turnover_rub, share",
        "true",
        [("30102", 1, 270, 1), ("40702", 2, 90, 1), ("30110", 3, 180, 1)],
    ),
    "ledger_correspondence": (
        "*",
        "true",
        [
            ("30102", "40702", 1, 30, 30),
            ("30110", "30102", 1, 180, 180),
            ("30102", None, 1, 60, 60),
        ],
    ),
    "fx_revaluation": ("account_rk, booked_rub, revalued_rub", "true", [(3, 280, 300)]),
    "currency_position_daily": (
        "oper_date, currency_rk, net_position, day_change",
        "day_change <> 0",
        [
            (jan(11), ROUBLE, 139, 100),
            (jan(20), ROUBLE, -41, -180),
            (jan(20), DOLLAR, 5, 3),
            (jan(30), ROUBLE, 19, 60),
        ],
    ),
    "average_daily_balance": (
        "*",
        "account_rk < 3",
        [(1, 31, Decimal("56.45"), -50, 130, jan(9)), (2, 10, 76, 70, 100, jan(9))],
    ),
    "negative_balance_spells": ("*", "true", [(1, jan(20), jan(29), 10, -50, jan(20))]),
    "accounts_valid_on_day": (
        "account_rk, chapter, reduced_cource",
        "true",
        [(1, "А", 1), (2, None, 1), (3, "А", 50), (4, "А", 1)],
    ),
    "dormant_accounts": (
        "account_rk, first_valid_date, balance_out",
        "true",
        [(4, jan(-5), 9)],
    ),
    "day_book": ("*", "true", [(jan(9), 2, 1, 30, 30)]),
    "period_book": ("debet_amount", "true", [(30,), (3,), (60,)]),
    "rouble_versions": ("account_rk", "true", [(1,), (2,), (4,)]),
    "account_sides": ("account_rk, side", "debit_sign < 0", [(2, "passive")]),
    "opening_balances_in_chart": (
        "account_rk, balance_out",
        "true",
        [(1, 100), (3, 2), (4, 9)],
    ),
    "debits_beside_credits": ("*", "true", [(1, 90, 240), (2, None, 90), (3, 4, None)]),
    "debits_per_account": ("*", "true", [(1, 90), (3, 4)]),
    "posted_accounts": ("*", "true", [(1,), (2,), (3,)]),
    "postings_with_debit_rate": (
        "debet_reduced_cource",
        "debet_account_rk = 3",
        [(60,), (None,)],
    ),
    "postings_in_roubles": ("debet_rub, credit_rub", "difference_rub <> 0", [(1, 60)]),
    "daily_turnover_split": (
        "*",
        "oper_date > '2018-01-20'",
        [(jan(30), 60, 0, 60, 0, 0, 60), (jan(33), 0, 0, 1, 0, 0, 60)],
    ),
    "turnover_defaults": (
        "*",
        "account_rk = 3",
        [(jan(20), 3, 3, 0, 60), (jan(33), 3, 1, 0, 1)],
    ),
}


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory) -> str:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("bank")))
    for spec, rows in BANK_TABLES.items():
        df = create_summary_df(
            spark, make_typed_rows(spec.columns, rows), to_ddl(spec.columns)
        )
        warehouse.table(spec).replace(df)
    return warehouse.root


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_calculated_results(spark, bank, name):
    columns, condition, expected = CASES[name]
    result_df = discover_queries()[name](spark, bank).filter(condition)
    assert to_multiset(result_df, *columns.split(", ")) == to_multiset(expected)
