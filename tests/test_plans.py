"""End-to-end pipeline tests covering stored output, incremental updates and failure recovery."""

from __future__ import annotations

import pytest

from tallyhouse import schemas
from tallyhouse.books import WarehouseLedger
from tallyhouse.functions.dates import Period
from tallyhouse.loads import feeds
from tallyhouse.marts.jobs import fill_daily_marts
from tallyhouse.marts.loan_holidays import LoanSources, rebuild_loan_holiday_mart
from tallyhouse.marts.stored import BalancesNotComputedError
from tallyhouse.plans import month_end
from tallyhouse.plans.late_postings import apply_late_postings
from tallyhouse.plans.loan_reload import refresh_affected_dates
from tallyhouse.sources.csv import CYRILLIC
from tests.rows import (
    ACCOUNT_NUMBER,
    SimulatedCrash,
    to_multiset,
    deliver,
    jan,
    inject_crash_before,
)
from tests.small_books import InMemoryBooks, account, credit, debit, opening


def test_close_month_resumes_after_crash_and_carries_balances_forward(
    warehouse, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    deliver(
        inbox,
        feeds.ACCOUNTS,
        jan(1),
        f"2018-01-01;2060-12-31;1;{ACCOUNT_NUMBER};А;35;840",
    )
    deliver(inbox, feeds.RATES, jan(1), "2017-12-31;2018-12-31;35;2.5;840")
    deliver(inbox, feeds.BALANCES, jan(1), "31.12.2017;1;35;100")
    deliver(
        inbox, feeds.POSTINGS, jan(60), "31.01.2018;9;1;25;10", "28.02.2018;9;1;5;2"
    )

    inject_crash_before(monkeypatch, month_end, "fill_form_101", lambda *_: True)
    with pytest.raises(SimulatedCrash):
        month_end.close_month(warehouse, str(inbox), jan(32))
    assert to_multiset(
        month_end.close_month(warehouse, str(inbox), jan(32))
    ) == to_multiset(
        [
            ("ft_posting_f", 2, 12),
            ("dm_account_turnover_f", 2, 25),
            ("dm_account_balance_f", 32, 31 * 250 + 275),
            ("dm_f101_round_f", 1, 275),
            ("dm_f101_round_f_v2", 1, 275),
        ]
    )
    repeated_events_df = month_end.summarize_events(warehouse).filter("entries > 1")
    assert to_multiset(repeated_events_df, "event_name") == to_multiset(
        [("month_end 2018-02-01 report start",)]
    )

    month_end.close_month(warehouse, str(inbox), jan(60))
    report_df = warehouse.table(schemas.FORM_101_COPY).read()
    assert to_multiset(
        report_df, "to_date", "balance_in_val", "balance_out_val"
    ) == to_multiset([(jan(31), 250, 275), (jan(59), 275, 280)])


def test_close_month_reads_custom_formats_and_stores_redundant_amounts_as_null(
    spark, warehouse, tmp_path
):
    inbox = tmp_path / "inbox"
    account_line = f"01.01.2018;31.12.2060;1;{ACCOUNT_NUMBER};А;34;810"
    deliver(inbox, feeds.ACCOUNTS, jan(1), account_line, encoding=CYRILLIC)
    deliver(inbox, feeds.POSTINGS, jan(32), "31-01-2018;9;1;10;10")
    date_formats = {
        feeds.ACCOUNTS.name: "dd.MM.yyyy",
        feeds.POSTINGS.name: "dd-MM-yyyy",
    }
    custom_feeds = feeds.with_date_masks(date_formats)
    totals_df = month_end.close_month(
        warehouse, str(inbox), jan(32), CYRILLIC, custom_feeds
    )
    assert to_multiset(totals_df, "control_total") == {(10,): 5}
    for spec in (schemas.POSTINGS, schemas.TURNOVER_MART, schemas.BALANCE_MART):
        parquet_df = spark.read.parquet(*warehouse.table(spec).read().inputFiles())
        assert set(to_multiset(parquet_df, month_end.CONTROL_COLUMNS[spec])) == {
            (None,)
        }


def test_partial_snapshot_adjusts_only_its_accounts_and_preserves_closed_period(
    warehouse, tmp_path
):
    inbox = tmp_path / "inbox"
    account_lines = (
        f"2018-01-01;2060-12-31;{key};{ACCOUNT_NUMBER};А;34;810" for key in (1, 2)
    )
    deliver(inbox, feeds.ACCOUNTS, jan(1), *account_lines)
    deliver(
        inbox, feeds.BALANCES, jan(1), "31.12.2017;1;34;100", "31.12.2017;2;34;5000"
    )
    deliver(inbox, feeds.POSTINGS, jan(32), "15.01.2018;9;1;10;10")
    with pytest.raises(BalancesNotComputedError):
        month_end.close_month(warehouse, str(inbox), jan(91))
    month_end.close_month(warehouse, str(inbox), jan(32))
    balance_mart = warehouse.table(schemas.BALANCE_MART)
    january = Period(jan(0), jan(31))
    closed_period_rows = to_multiset(balance_mart.read(january))

    deliver(inbox, feeds.BALANCES, jan(33), "31.01.2018;1;34;111")
    month_end.close_month(warehouse, str(inbox), jan(60))
    assert to_multiset(balance_mart.read(january)) == closed_period_rows
    report_df = warehouse.table(schemas.FORM_101).read()
    assert to_multiset(
        report_df, "balance_in_total", "balance_out_total"
    ) == to_multiset([(5100, 5110), (5111, 5111)])
    reconciled_df = warehouse.table(schemas.RECONCILED_BALANCES).read()
    assert to_multiset(
        reconciled_df, "account_rk", "status", "difference"
    ) == to_multiset([(1, "differs", 1), (2, "not_delivered", None)])


def test_late_postings_rewrite_only_affected_partitions(warehouse, frame):
    period = Period(jan(1), jan(5))
    initial_postings = [debit(1, 1, 1), debit(1, 4, 1)]
    late_postings = [debit(1, 3, 10), credit(1, 5, 10)]

    def make_ledger(postings):
        static_inputs = {"accounts": [account(1)], "snapshots": [opening(1, 0)]}
        return WarehouseLedger(
            warehouse, InMemoryBooks(frame, postings=postings, **static_inputs)
        )

    def list_unaffected_files():
        turnover_df = warehouse.table(schemas.TURNOVER_MART).read([jan(1), jan(4)])
        balances_df = warehouse.table(schemas.BALANCE_MART).read([jan(1), jan(2)])
        return {*turnover_df.inputFiles(), *balances_df.inputFiles()}

    fill_daily_marts(warehouse, make_ledger(initial_postings), period)
    files_before = list_unaffected_files()
    full_ledger = make_ledger(initial_postings + late_postings)
    changes_df = apply_late_postings(
        warehouse, full_ledger, frame(schemas.POSTINGS, *late_postings), period
    )
    assert to_multiset(changes_df) == to_multiset(
        [(jan(3), 1, 1, 11, 1, 11), (jan(4), 1, 2, 12, 2, 12)]
    )
    assert list_unaffected_files() == files_before
    assert apply_late_postings(
        warehouse, full_ledger, frame(schemas.POSTINGS), period
    ).isEmpty()


def test_partial_reload_overwrites_affected_partitions_and_is_idempotent(
    warehouse, frame
):
    def make_deals(*days):
        rows = (
            {"deal_rk": 1, "product_rk": 7, "effective_from_date": day} for day in days
        )
        return frame(schemas.DEALS, *rows)

    holidays_df = frame(schemas.HOLIDAYS)
    products_df = frame(schemas.PRODUCTS, (7, "Loan", jan(2), None))
    old_sources = LoanSources(
        make_deals(jan(1), jan(2)), holidays_df, frame(schemas.PRODUCTS)
    )
    rebuild_loan_holiday_mart(warehouse, old_sources)
    mart = warehouse.table(schemas.LOAN_HOLIDAY_MART)
    unaffected_files = mart.read([jan(1)]).inputFiles()

    new_sources = LoanSources(
        make_deals(jan(1), jan(2), None), holidays_df, products_df
    )
    assert to_multiset(
        refresh_affected_dates(warehouse, new_sources, make_deals(None), products_df)
    ) == to_multiset([(jan(1), 1, 1, 0, 0), (jan(2), 1, 1, 1, 1), (None, 0, 1, 1, 0)])
    rerun_df = refresh_affected_dates(
        warehouse, new_sources, make_deals(None), products_df
    )
    assert to_multiset(rerun_df, "rows_added", "rows_removed") == {(0, 0): 3}
    assert mart.read([jan(1)]).inputFiles() == unaffected_files
