"""Tests for the turnover, balance and Form 101 marts and their jobs, using hand-computed results."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse import schemas
from tallyhouse.functions.accounts import ACTIVE, PASSIVE
from tallyhouse.functions.dates import Period
from tallyhouse.marts import jobs
from tallyhouse.marts.exchange import export_form_101, export_statement, import_form_101
from tallyhouse.marts.turnover import legacy_turnover
from tallyhouse.sources.tables import Table
from tests.rows import SimulatedCrash, to_multiset, jan, inject_crash_before, write_file
from tests.small_books import (
    DOLLAR,
    InMemoryBooks,
    account,
    credit,
    debit,
    make_ledger_version,
    opening,
    rate,
)

JANUARY = Period(jan(1), jan(31))
LATIN_A = "A"


def get_balances_by_account(df, column="balance_out"):
    by_account = {}
    for row in sorted(df.select("oper_date", "account_rk", column).collect()):
        by_account.setdefault(row.account_rk, []).append(row[column])
    return by_account


def test_exchange_rate_applies_to_inclusive_date_range_and_defaults_to_one(frame):
    books = InMemoryBooks(
        frame,
        accounts=[account(1, currency=DOLLAR)],
        rates=[rate(2, 4, 2), rate(3, 3, None), rate(6, None, 9)],
        postings=[debit(1, day, 10) for day in (2, 2, 3, 4, 5, 6)],
    )
    expected_debits = [(2, 20, 40), (3, 10, 10), (4, 10, 20), (5, 10, 10), (6, 10, 10)]
    assert to_multiset(
        books.turnover(JANUARY).filter("account_rk = 1").drop("account_rk")
    ) == to_multiset(
        (jan(day), amount, roubles, None, None)
        for day, amount, roubles in expected_debits
    )


def test_legacy_turnover_duplicates_rows_per_account_version_and_rate(frame):
    books = InMemoryBooks(
        frame,
        accounts=[account(1, 1, 10, currency=DOLLAR), account(1, 11, 31)],
        rates=[rate(1, 31, 2), rate(5, 31, 3)],
        postings=[credit(1, 5, 10)],
    )
    legacy_df = legacy_turnover(books.postings, books.accounts, books.rates, JANUARY)
    for df, expected_roubles in [
        (legacy_df, [10, 20, 30]),
        (books.turnover(JANUARY), [30]),
    ]:
        assert get_balances_by_account(
            df.filter("account_rk = 1"), "reduced_cource_credit"
        ) == {1: expected_roubles}


def test_balances_respect_account_type_and_validity_without_revaluation(frame):
    books = InMemoryBooks(
        frame,
        accounts=[
            *(
                account(key, kind=kind)
                for key, kind in enumerate([ACTIVE, PASSIVE, LATIN_A], 1)
            ),
            account(4, 1, 2),
            account(4, 4, 5),
            account(5, 3, 31),
            account(6, currency=DOLLAR),
        ],
        snapshots=[*(opening(key, 100) for key in range(1, 6)), opening(6, 10, DOLLAR)],
        rates=[rate(0, 0, 2), rate(1, 31, 3)],
        postings=[
            *(debit(key, 2, 30) for key in (1, 2, 3)),
            *(credit(key, 2, 10) for key in (1, 2, 3)),
            debit(4, 3, 7),
            debit(5, 4, 5),
            debit(6, 1, 1),
        ],
    )
    assert get_balances_by_account(
        books.daily_balances(Period(jan(1), jan(5))), "balance_out_rub"
    ) == {
        1: [100, 120, 120, 120, 120],
        2: [100, 80, 80, 80, 80],
        3: [100, 80, 80, 80, 80],
        4: [100, 100, 0, 0],
        5: [0, 5, 5],
        6: [23] * 5,
    }


def test_closing_totals_match_last_daily_balance_across_month_boundary(frame):
    period = Period(jan(25), jan(36))
    books = InMemoryBooks(
        frame,
        accounts=[
            account(1, 1, 60),
            account(1, 30, 33, PASSIVE),
            account(2, 1, 28),
            account(2, 32, 60),
            account(3, 1, 35),
            account(4, 1, 60),
            account(4, 34, 30, PASSIVE),
        ],
        snapshots=[(period.eve, key, 34, 100) for key in range(1, 5)],
        postings=[debit(key, day, day) for key in range(1, 5) for day in (26, 31, 34)],
    )
    last_day_df = books.daily_balances(period).filter(f"oper_date = '{period.last}'")
    assert get_balances_by_account(last_day_df) == {1: [129], 2: [34], 4: [191]}
    assert to_multiset(
        books.account_totals(period), "account_rk", "balance_out"
    ) == to_multiset([(1, 129), (2, 34), (3, 0), (4, 191)])


def test_form_101_standard_and_legacy_modes_write_separate_tables(warehouse, frame):
    books = InMemoryBooks(
        frame,
        accounts=[
            account(1, ledger=10001),
            account(2, ledger=10002, currency=DOLLAR),
            account(3, starts=-50, ledger=10003),
            *(account(key, ledger=10004) for key in (4, 5)),
        ],
        snapshots=[
            opening(1, 100),
            opening(2, 5, DOLLAR),
            opening(3, "-2.50"),
            *(opening(key, "0.40") for key in (4, 5)),
        ],
        rates=[rate(0, 31, 2)],
        postings=[debit(1, day, 1) for day in (9, 10, 11)],
        chart=[make_ledger_version(number) for number in range(10001, 10005)],
    )
    columns = (
        "ledger_account",
        "balance_in_val",
        "balance_in_total",
        "turn_cre_rub",
        "turn_cre_total",
    )
    assert to_multiset(
        jobs.fill_form_101(warehouse, books, jan(32)), *columns
    ) == to_multiset(
        [
            ("10001", 0, 100, 0, 0),
            ("10002", 10, 10, 0, 0),
            ("10003", 0, -3, 0, 0),
            ("10004", 0, 1, 0, 0),
        ]
    )
    legacy_table = warehouse.table(jobs.get_legacy_spec(schemas.FORM_101))
    existing_rows = (jan(0), "older"), (jan(31), "stale")
    legacy_table.append(frame("to_date date, ledger_account string", *existing_rows))
    jobs.fill_form_101(warehouse, books, jan(32), legacy=True)
    assert warehouse.table(schemas.FORM_101).read().count() == 4
    assert len(legacy_table.read().columns) == 29
    assert to_multiset(legacy_table.read(), *columns) == to_multiset(
        [
            ("10001", 0, 300, None, None),
            ("10004", 0, 1, 0, None),
            ("older", *[None] * 4),
        ]
    )


def test_incremental_balances_match_full_period_computation(warehouse, frame):
    account_versions = [account(1, 1, 400), account(1, 40, 70, PASSIVE)]
    account_versions += [account(2, 1, 20), account(2, 59, 62)]
    postings = [
        debit(key, day, day) for key in (1, 2) for day in (1, 31, 32, 45, 60, 71, 150)
    ]
    books = InMemoryBooks(
        frame, accounts=account_versions, snapshots=[opening(1, 5)], postings=postings
    )
    period = Period(jan(1), jan(150))
    full_period_balances = get_balances_by_account(books.daily_balances(period))
    assert full_period_balances == get_balances_by_account(
        jobs.fill_balances(warehouse, books, period, days_per_step=50)
    )
    assert full_period_balances[1][-1] == 5 + 1 + 31 + 32 - 45 - 60 + 71 + 150
    assert full_period_balances[2] == [1] * 20 + [0, 60, 60, 60]


def test_rerun_clears_turnover_for_day_without_postings(warehouse, frame):
    two_day_books = InMemoryBooks(frame, postings=[debit(1, 9, 1), debit(1, 10, 1)])
    jobs.fill_turnover(warehouse, two_day_books, Period(jan(9), jan(10)))
    jobs.fill_turnover(warehouse, InMemoryBooks(frame), [jan(9)])
    assert to_multiset(warehouse.table(schemas.TURNOVER_MART).read(), "oper_date") == {
        (jan(10),): 2
    }
    assert to_multiset(
        warehouse.log.read(), "event_name", "rows_written"
    ) == to_multiset(
        (f"log_dm_account_turnover_f {jan(day)}", row_count)
        for day, row_count in [(9, 2), (10, 2), (9, 0)]
    )


@pytest.mark.parametrize("legacy", [False, True])
def test_interrupted_balance_job_resumes_after_last_completed_day(
    warehouse, frame, monkeypatch, legacy
):
    period = Period(jan(1), jan(3))
    books = InMemoryBooks(
        frame,
        accounts=[account(1), account(2, 1, 1), account(2, 2, 31), account(3)],
        snapshots=[opening(1, 100), opening(2, 200), opening(4, 400)],
        postings=[debit(1, 1, 1), debit(1, 3, 2)],
    )
    jobs.seed_balances(warehouse, books, period.eve)
    inject_crash_before(
        monkeypatch, Table, "replace_slices", lambda _, df, days, *args: jan(3) in days
    )
    with pytest.raises(SimulatedCrash):
        jobs.fill_balances(warehouse, books, period, legacy=legacy, days_per_step=2)
    balances_df = jobs.fill_balances(
        warehouse, books, period, legacy=legacy, days_per_step=2
    )

    other_balances = {} if legacy else {2: [200] * 3, 3: [0] * 3}
    assert get_balances_by_account(balances_df) == {
        1: [101, 101, 103],
        **other_balances,
    }
    assert set(to_multiset(warehouse.log.read(), "event_name").values()) == {1}
    rejected_df = warehouse.table(jobs.REJECTED_ACCOUNTS).read()
    assert to_multiset(rejected_df) == to_multiset([(jan(1), 2, 2)] if legacy else [])


def test_form_101_import_truncates_rounds_and_deduplicates_edited_export(
    warehouse, frame, tmp_path
):
    report_row = {
        "from_date": jan(1),
        "to_date": jan(31),
        "ledger_account": "30102",
        "turn_deb_rub": -7,
    }
    warehouse.table(schemas.FORM_101).replace(frame(schemas.FORM_101, report_row))
    path = tmp_path / "report.csv"
    export_form_101(warehouse, str(path))
    header, record = path.read_text().splitlines()
    assert header == ",".join(schemas.FORM_101.columns)
    assert record == "2018-01-01,2018-01-31,,30102" + "," * 8 + "-7" + "," * 17

    edited_record = record.replace("30102", "3010200").replace("-7", "-7.25")
    write_file(path, header, edited_record, edited_record.replace("-7.25", "-7.3"))
    expected = to_multiset([("30102", Decimal("-7.3"))])
    assert (
        to_multiset(
            import_form_101(warehouse, str(path)), "ledger_account", "turn_deb_rub"
        )
        == expected
    )

    write_file(path, header, record.replace("-7", "seven"))
    with pytest.raises(Exception, match="unreadable turn_deb_rub: seven"):
        import_form_101(warehouse, str(path))
    imported_df = warehouse.table(schemas.FORM_101_COPY).read()
    assert to_multiset(imported_df, "ledger_account", "turn_deb_rub") == expected
    assert to_multiset(
        warehouse.table(schemas.FORM_101).read(), "turn_deb_rub"
    ) == to_multiset([(-7,)])


def test_statement_export_is_globally_sorted_across_part_files(
    frame, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (key, jan(day), 0, 0) for day in (3, 1, 2) for key in [None, *range(20, 0, -1)]
    ]
    export_statement(frame(schemas.DAILY_SUMS, *rows), str(tmp_path / "out"))
    files = sorted(Path(tmp_path, "out").glob("*.csv"))
    records = [line for file in files for line in file.read_text().splitlines()[1:]]
    expected_records = [
        f"{key},{jan(day)},0.00,0.00"
        for key in [*range(1, 21), ""]
        for day in (1, 2, 3)
    ]
    assert len(files) > 1
    assert records == [
        f"{line_no},{record}" for line_no, record in enumerate(expected_records, 1)
    ]
