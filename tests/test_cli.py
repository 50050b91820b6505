"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import datetime

import pytest

from tallyhouse import schemas
from tallyhouse.cli import main
from tallyhouse.loads import feeds
from tallyhouse.marts.stored import BalancesNotComputedError, get_legacy_spec
from tallyhouse.sources.csv import CYRILLIC
from tests.rows import ACCOUNT_NUMBER, to_multiset, deliver, jan, write_file


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: main(["--warehouse", warehouse.root, *map(str, args)], spark)


@pytest.fixture
def result(run, spark, tmp_path_factory):
    """Return a function that runs a command and reads its output as a DataFrame."""

    def run_and_read(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        run("-o", output_path, *args)
        return spark.read.parquet(output_path)

    return run_and_read


@pytest.fixture
def loaded(run, tmp_path):
    """Load one account with an opening balance of 100 and a debit of 25 on January 1."""
    deliver(
        tmp_path,
        feeds.ACCOUNTS,
        jan(1),
        f"2018-01-01;2018-01-31;1;{ACCOUNT_NUMBER};А;34;810",
    )
    deliver(
        tmp_path,
        feeds.LEDGER_ACCOUNTS,
        jan(1),
        f"А;;;;;;;{ACCOUNT_NUMBER[:5]};;;2017-01-01;",
    )
    deliver(tmp_path, feeds.BALANCES, jan(1), "31.12.2017;1;34;100")
    deliver(tmp_path, feeds.POSTINGS, jan(2), "01.01.2018;9;1;25;25")
    run("load", tmp_path)


def test_legacy_jobs_use_standard_seed_for_opening_balances(run, warehouse, loaded):
    for flags in (["--legacy"], []):
        run("turnover", jan(1), jan(31), *flags)
        run("seed", jan(0), *flags)
        run("balances", jan(1), "--legacy")
        run("balances", jan(2), "--legacy")
        run("form101", jan(32), "--legacy")
        balances_df, report_df = (
            warehouse.table(get_legacy_spec(spec)).read()
            for spec in (schemas.BALANCE_MART, schemas.FORM_101)
        )
        assert to_multiset(balances_df, "oper_date", "balance_out") == to_multiset(
            [(jan(1), 125), (jan(2), 125)]
        )
        assert to_multiset(
            report_df, "balance_in_total", "balance_out_total"
        ) == to_multiset([(100, 125)])


def test_missing_balances_are_derived_by_queries_and_fail_jobs(
    run, result, warehouse, loaded
):
    assert to_multiset(
        result("query", "f101_rollup", warehouse.root), "balance_out_total"
    ) == {(125,): 3}
    averages_df = result("query", "average_daily_balance", warehouse.root)
    assert to_multiset(averages_df, "average_rub") == {(125,): 1}
    for args in (
        ("balances", jan(15)),
        ("reconcile", jan(31), "nowhere"),
        ("form101", jan(60)),
    ):
        with pytest.raises(BalancesNotComputedError):
            run(*args)


def test_close_fails_on_unparseable_postings_until_date_format_is_set(
    run, warehouse, tmp_path
):
    account_record = f"01.01.2018;31.01.2018;1;{ACCOUNT_NUMBER};А;34;810"
    deliver(tmp_path, feeds.ACCOUNTS, jan(1), account_record, encoding=CYRILLIC)
    deliver(tmp_path, feeds.POSTINGS, jan(2), "2018/01/01;9;1;25;25")
    with pytest.raises(ValueError, match="every delivered posting was rejected"):
        run("close", tmp_path, jan(32))
    assert not [name for name in warehouse.table_names() if name.startswith("dm.")]
    date_format_args = (
        "--dates",
        "ft_posting_f=yyyy/MM/dd",
        "--dates",
        "md_account_d=dd.MM.yyyy",
    )
    run("close", tmp_path, jan(32), *date_format_args, "--fallback", CYRILLIC)
    report_df = warehouse.table(schemas.FORM_101).read()
    assert to_multiset(report_df, "characteristic", "balance_out_total") == to_multiset(
        [("А", 25)]
    )


def test_strict_load_rejects_invalid_files_and_logs_run_time(
    result, warehouse, tmp_path
):
    deliver(tmp_path, feeds.POSTINGS, jan(2), *["01.01.2018;9;1;25;25"] * 2)
    deliver(
        tmp_path,
        feeds.POSTINGS,
        jan(3),
        "01.01.2018;9;1;25;25",
        '"31.02.2018;9;1;25;25',
    )
    deliver(tmp_path, feeds.BALANCES, jan(1), *["31.12.2017;1;34;100"] * 2)
    deliver(tmp_path, feeds.CURRENCIES, jan(1), *["1;2018-01-01;;008;ALL"] * 2)
    assert to_multiset(
        result("strict-load", tmp_path, "--run-time", 1517443260)
    ) == to_multiset(
        [
            ("ft_posting_f", jan(2), 2, 0, 0, 0, True, 2),
            ("ft_posting_f", jan(3), 2, 0, 1, 0, False, 2),
            ("ft_balance_f", jan(1), 2, 0, 0, 1, False, 0),
            ("md_currency_d", jan(1), 2, 0, 0, 0, True, 1),
        ]
    )
    assert to_multiset(warehouse.log.read(), "execution_datetime") == {
        (datetime(2018, 2, 1, 0, 1),): 4
    }


def test_quality_checks_report_issues_before_repair_and_pass_after(
    run, result, warehouse, frame
):
    deal_version = {"deal_rk": 1, "effective_from_date": jan(1)}
    rows_by_spec = {
        schemas.CLIENTS: [{"row_no": 1, "client_rk": 5}, {"row_no": 2, "client_rk": 5}],
        schemas.DAILY_SUMS: [(1, jan(1), 0, 50), (1, jan(2), 40, 60)],
        schemas.DEALS: [{**deal_version, "product_rk": 7}],
        schemas.HOLIDAYS: [deal_version],
        schemas.PRODUCTS: [],
    }
    for spec, rows in rows_by_spec.items():
        warehouse.table(spec).replace(frame(spec, *rows))
    run("loan-holiday-mart")
    assert to_multiset(result("check")) == to_multiset(
        [
            ("duplicate_client", 5, None, 1),
            ("opening_break", 1, jan(2), 1),
            ("product_date_missing", None, jan(1), 1),
            ("mart_without_product", 7, jan(1), 1),
        ]
    )
    gaps_df = result("query", "effective_period_gaps", warehouse.root).filter(
        "is_missing"
    )
    assert to_multiset(gaps_df, "table_name") == to_multiset([("rd_product_info",)])

    run("repair", "clients", "--keep")
    run("repair", "openings", "--keep", "--strict")
    warehouse.table(schemas.PRODUCTS).append(
        frame(schemas.PRODUCTS, (7, "Loan", jan(1), None))
    )
    run("loan-holiday-mart", "--second-copy")
    assert result("check", "--second-copy").isEmpty()
    assert result("query", "duplicate_keys", warehouse.root).isEmpty()
    continuity_df = result("query", "continuity_next_day", warehouse.root)
    assert to_multiset(continuity_df) == {(1, jan(1), 50, 50, 50): 1}
    assert result("show", schemas.DAILY_SUMS).columns == list(
        schemas.DAILY_SUMS.columns
    )


def test_daily_pipeline_runs_as_separate_commands(run, warehouse, tmp_path, capsys):
    deliver(
        tmp_path,
        feeds.ACCOUNTS,
        jan(1),
        f"2018-01-01;2018-01-31;1;{ACCOUNT_NUMBER};П;34;810",
    )
    deliver(tmp_path, feeds.BALANCES, jan(1), "31.12.2017;1;34;100")
    deliver(tmp_path, feeds.POSTINGS, jan(2), "01-01-2018;1;9;23.45;23.45")
    run("create-tables")
    run("load", tmp_path, "--posting-dates", "dd-MM-yyyy")
    run("turnover", jan(1))
    run("seed", jan(0))
    run("balances", jan(1), jan(2))
    run("show", schemas.BALANCE_MART)
    assert capsys.readouterr().out.count("|123.45 ") == 2
    run(
        "query",
        "currency_position_daily",
        warehouse.root,
        "period=2018-01-01..2018-01-02",
    )
    assert capsys.readouterr().out.count("|-123.45 ") == 2
    run("reset")
    run("unused-folders")
    assert f"{warehouse.root}/ds/ft_posting_f/data/" in capsys.readouterr().out


def test_repair_is_dry_run_without_keep_flag(run, warehouse, data_root):
    run("copy-extract", "dm_client", data_root / "sf0.001")
    clients_table = warehouse.table(schemas.CLIENTS)
    initial_count = clients_table.read().count()
    run("repair", "clients")
    assert clients_table.read().count() == initial_count
    run("repair", "clients", "--keep")
    assert 0 < clients_table.read().count() < initial_count
    run("truncate", schemas.CLIENTS)
    assert clients_table.read().isEmpty()


def test_stage_loads_every_csv_feed_in_directory(run, warehouse, tmp_path):
    write_file(tmp_path / "inbox" / "single.csv", "A;B", "1;x")
    write_file(tmp_path / "inbox" / "parts" / "1.csv", "C", "0.5")
    write_file(tmp_path / "inbox" / "notes.txt", "not a feed")
    run("stage", tmp_path / "inbox")
    assert {
        name: warehouse.open(name).read().dtypes for name in warehouse.table_names()
    } == {
        "stage.parts": [("c", "decimal(2,1)")],
        "stage.single": [("a", "bigint"), ("b", "string")],
    }


def test_query_accepts_parameters_and_writes_output(run, spark, data_root, tmp_path):
    output_path = str(tmp_path / "result")
    period_arg = "period=2018-01-09..2018-01-10"
    run("-o", output_path, "query", "period_book", data_root / "sf0.001", period_arg)
    assert set(to_multiset(spark.read.parquet(output_path), "oper_date")) == {
        (jan(9),),
        (jan(10),),
    }


def test_invalid_arguments_exit_with_error_message(run, spark):
    with pytest.raises(SystemExit, match="no query"):
        run("query", "nonsense", "anywhere")
    with pytest.raises(SystemExit, match="day_book takes day"):
        run("query", "day_book", "anywhere", "month=1")
    with pytest.raises(SystemExit):
        main(["reset"], spark)
