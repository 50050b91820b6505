"""Tests for views and replayed runs, using small extracts with hand-computed expected results."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse import schemas
from tallyhouse.catalog import discover_queries
from tallyhouse.defaults import NEXT_SUFFIX
from tallyhouse.schemas import to_ddl
from tallyhouse.session import create_summary_df
from tallyhouse.sources.extracts import get_extract_columns
from tests.rows import to_multiset, jan, make_typed_rows
from tests.small_books import DOLLAR, ROUBLE, account


def make_account_version(*args, delivered=1, **kwargs):
    start_date, end_date, *other_fields = account(*args, **kwargs)
    return str(start_date), str(end_date), *other_fields, jan(delivered)


def deal(deal_rk, delivered):
    defaults = {"deal_num": "N1", "deal_name": "я" * 42, "deal_sum": 5, "product_rk": 7}
    return {
        "deal_rk": deal_rk,
        "effective_from_date": jan(deal_rk),
        "load_date": jan(delivered),
        **defaults,
    }


EXTRACTS = {
    schemas.ACCOUNTS: [
        make_account_version(1),
        make_account_version(1, 9, 20),
        make_account_version(2, currency=DOLLAR),
    ],
    schemas.BALANCES: [
        ("31.12.2017", 1, ROUBLE, "-2.45", jan(1)),
        ("31.12.2017", 2, DOLLAR, "2.50", jan(1)),
        ("31.12.2017", None, ROUBLE, 1, jan(1)),
    ],
    schemas.POSTINGS: [
        ("09.01.2018", 9, 1, 10, 10, jan(10)),
        ("31.02.2018", 9, 1, 20, 20, jan(10)),
        ("09.01.2018", None, 1, 30, 30, jan(10)),
        ("31.01.2018", 1, 9, 4, None, jan(36)),
    ],
    schemas.CURRENCIES: [(DOLLAR, "2018-01-01", None, "840", "USD", jan(1))],
    schemas.BRANCH_ACCOUNTS: [(1, 10, "840"), (2, 10, None)],
    schemas.DAILY_SUMS: [
        (1, jan(day), *sums)
        for day, *sums in [(1, 0, 5), (2, 4, 6), (3, 6, 7), (3, 6, 8), (4, 0, 9)]
    ],
    schemas.CLIENTS: [
        {"row_no": 8, "client_rk": 1},
        {"row_no": 3, "client_rk": 1},
        {"row_no": 5},
    ],
    schemas.DEALS: [deal(1, 1), deal(1, 2), deal(2, 2)],
    schemas.PRODUCTS: [
        (7, "Old", jan(1), None, jan(1)),
        (7, "New", jan(1), None, jan(2)),
    ],
    **dict.fromkeys((schemas.RATES, schemas.LEDGER_ACCOUNTS, schemas.HOLIDAYS), []),
}
ADDITIONAL_ACCOUNTS = [make_account_version(1, 32, 59, ledger=30110, delivered=40)]

# Query name -> (columns to compare, filter condition, expected rows).
CASES = {
    "complete_postings": ("credit_amount", "true", [(10,), (20,), (4,)]),
    "competing_versions": (
        "data_actual_date",
        "account_rk = 1",
        [(jan(1),), (jan(9),)],
    ),
    "numbered_versions": (
        "account_rk, data_actual_date",
        "version_no = 2",
        [(1, jan(9))],
    ),
    "open_account_days": (
        "account_rk",
        "day IN ('2018-01-09', '2018-02-01')",
        [(1,), (2,)],
    ),
    "numeric_account_numbers": (
        "account_numeric",
        "account_rk = 2",
        [(30102 * 10**15 + 2,)],
    ),
    "ledger_places": (
        "ledger1_account, ledger_account",
        "account_rk = 2",
        [(301, 30102)],
    ),
    "balances_flagged_rouble": ("in_roubles", "true", [(True,), (False,), (None,)]),
    "rounded_opening_balances": ("whole, to_tenths", "true", [(-2, -2.5), (3, 2.5)]),
    "date_spellings": (
        "day, row_count",
        "column_name = 'oper_date'",
        [(jan(9), 2), (None, 1), (jan(31), 1)],
    ),
    "posting_descriptions": (
        "description",
        "true",
        [("2018-01-09 Dt 1 Ct 9 10.00",), (None,)],
    ),
    "posting_deadlines": ("*", "days_left = 1", [(jan(31), 1, jan(0), jan(32), 1)]),
    "running_net_debits": (
        "net_debit, running_net_debit",
        "account_rk = 1",
        [(10, 10), (-4, 6)],
    ),
    "delivery_times": (
        "epoch_seconds, execution_datetime, iso_text",
        "row_count = 3",
        [(1515542400, datetime(2018, 1, 10), "2018-01-10T00:00:00")],
    ),
    "accounts_with_currency_names": ("*", "true", [(1, "USD", 10), (2, "-1", 10)]),
    "repeated_account_days": ("*", "true", [(1, jan(3), 2)]),
    "closing_changes": ("*", "true", [(1, jan(2), 6, 5)]),
    "openings_to_repair": ("*", "true", [(1, jan(2), 4, 6)]),
    "sums_with_previous_closing": (
        "account_out_sum",
        "previous_out_sum IS NULL",
        [(5,), (9,)],
    ),
    "closings_with_neighbours": (
        "previous_out_sum, account_out_sum, next_out_sum",
        "true",
        [(None, 5, 6), (5, 6, None), (None, 9, None)],
    ),
    "first_client_rows": ("client_rk, row_no", "true", [(1, 3), (None, 5)]),
    "client_rows_to_delete": ("row_no", "true", [(8,)]),
    "distinct_deals": ("deal_rk", "true", [(1,), (2,)]),
    "deals_with_products": (
        "deal_rk, product_name",
        "true",
        [(1, "Old"), (1, "New"), (2, None)],
    ),
    "deals_in_mart_layout": (
        "deal_number, effective_from_date",
        "deal_rk = 2",
        [("N1", None)],
    ),
    "deals_as_text": (
        "deal_sum, effective_from_date",
        "deal_rk = '2'",
        [("5.00", "2018-01-02")],
    ),
    "deal_names_to_width": (
        "fitted_name, lost_characters",
        "deal_rk = 2",
        [("я" * 40, 2)],
    ),
    "reload_row_counts": (
        "*",
        "rows_added > 0",
        [
            ("rd_deal_info", 1, 3, 2),
            ("rd_product_info", 1, 2, 1),
            ("loan_holiday_mart", 1, 3, 2),
        ],
    ),
    "f101_restatement": (
        "measure_name, filed_value, restated_value",
        "endswith(measure_name, 'total')",
        [("turn_cre_total", 0, 4), ("balance_out_total", 10, 6)],
    ),
    "f101_carryover_check": (
        "ledger_account, closing_rub, left_rub, moved_out_rub, moved_in_rub, opening_rub",
        "true",
        [
            ("30102", Decimal("6.05"), Decimal("2.50"), Decimal("3.55"), 0, 0),
            ("30110", 0, 0, 0, Decimal("3.55"), Decimal("3.55")),
        ],
    ),
}


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory) -> str:
    extracts_dir = tmp_path_factory.mktemp("extracts")
    base_extracts = [(spec, "", rows) for spec, rows in EXTRACTS.items()]
    for spec, suffix, rows in [
        *base_extracts,
        (schemas.ACCOUNTS, NEXT_SUFFIX, ADDITIONAL_ACCOUNTS),
    ]:
        columns = get_extract_columns(spec)
        arrow_table = create_summary_df(
            spark, make_typed_rows(columns, rows), to_ddl(columns)
        ).toArrow()
        pq.write_table(arrow_table, extracts_dir / f"{spec.name}{suffix}.parquet")
    return str(extracts_dir)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, extracts, name):
    columns, condition, expected_rows = CASES[name]
    actual_df = discover_queries()[name](spark, extracts).filter(condition)
    assert to_multiset(actual_df, *columns.split(", ")) == to_multiset(expected_rows)
