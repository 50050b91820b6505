"""Tests for loading CSV deliveries. All malformed records are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse import schemas
from tallyhouse.loads import feeds
from tallyhouse.loads.bank import DELIVERIES_PER_BATCH, LoadCounts, load_feed
from tallyhouse.loads.inference import stage_with_inferred_schema
from tallyhouse.loads.outcomes import summarize_posting_outcomes
from tallyhouse.loads.source_layer import append_deliveries, load_currency_names
from tallyhouse.loads.strict import load_feed_strict
from tallyhouse.sources.csv import CYRILLIC
from tallyhouse.sources.extracts import get_extract_columns
from tallyhouse.sources.tables import Table
from tests.rows import (
    ACCOUNT_NUMBER,
    SimulatedCrash,
    to_multiset,
    deliver,
    jan,
    inject_crash_before,
    write_file,
)

FIRST_BALANCE_DELIVERY = (
    "31.12.2017;1;34;10.00",
    "31.12.2017;1;34;10.0",
    "31.12.2017;2;34;20.00",
    "31.12.2017;3;34;30.00",
    ";4;34;40.00",
    "31.02.2017;5;34;50.00",
)
SECOND_BALANCE_DELIVERY = (
    "31.12.2017;1;;",
    "31.12.2017;2;34;21.00",
    "31.12.2017;2;34;22.00",
    "31.12.2017;6;34;sixty",
    "31.12.2017",
    "30.11.2017;3;34;29.00",
)
EXPECTED_BALANCES = [
    (jan(0), 1, None, None),
    (jan(0), 2, 34, 20),
    (jan(0), 3, 34, 30),
    (jan(-31), 3, 34, 29),
]


@pytest.fixture
def inbox(tmp_path):
    deliver(tmp_path / "inbox", feeds.BALANCES, jan(1), *FIRST_BALANCE_DELIVERY)
    deliver(tmp_path / "inbox", feeds.BALANCES, jan(11), *SECOND_BALANCE_DELIVERY)
    return tmp_path / "inbox"


def test_deliveries_are_staged_validated_quarantined_and_upserted(warehouse, inbox):
    assert load_feed(warehouse, feeds.BALANCES, str(inbox)) == LoadCounts(12, 1, 5)
    assert to_multiset(warehouse.table(schemas.BALANCES).read()) == to_multiset(
        EXPECTED_BALANCES
    )
    quarantine_df = warehouse.table(feeds.BALANCES.quarantine_table).read()
    assert to_multiset(
        quarantine_df, "load_date", "balance_out", "reason"
    ) == to_multiset(
        [
            (jan(1), "50.00", "date: on_date"),
            (jan(11), "21.00", "key: conflicting rows"),
            (jan(11), "22.00", "key: conflicting rows"),
            (jan(11), "sixty", "number: balance_out"),
            (jan(11), None, "malformed_record"),
        ]
    )
    assert to_multiset(
        warehouse.table(feeds.BALANCES.stage_table).read(), "load_date"
    ) == {(jan(11),): 6}
    audit_df = warehouse.audit.read().filter("column_name = 'currency_rk'")
    assert to_multiset(audit_df, "load_date", "row_count", "null_count") == to_multiset(
        [(jan(1), 6, 0), (jan(11), 6, 2)]
    )

    version_before_rerun = warehouse.table(schemas.BALANCES).current()
    assert load_feed(warehouse, feeds.BALANCES, str(inbox)) == LoadCounts(12, 1, 5)
    assert warehouse.table(schemas.BALANCES).current() == version_before_rerun


def test_load_recovers_from_crash_between_deliveries(warehouse, inbox, monkeypatch):
    inject_crash_before(
        monkeypatch, Table, "upsert", lambda table, *_: table.current().folders
    )
    with pytest.raises(SimulatedCrash):
        load_feed(warehouse, feeds.BALANCES, str(inbox))
    balances_df = warehouse.table(schemas.BALANCES).read()
    assert to_multiset(balances_df, "balance_out") == to_multiset([(10,), (20,), (30,)])
    assert load_feed(warehouse, feeds.BALANCES, str(inbox)) == LoadCounts(12, 1, 5)
    assert to_multiset(warehouse.table(schemas.BALANCES).read()) == to_multiset(
        EXPECTED_BALANCES
    )
    assert warehouse.table(feeds.BALANCES.quarantine_table).read().count() == 5


def test_multi_batch_backlog_with_empty_delivery_is_applied_in_order(
    warehouse, tmp_path
):
    for day in range(1, DELIVERIES_PER_BATCH + 2):
        deliver(tmp_path, feeds.CURRENCIES, jan(day), f"1;2018-01-01;;{day};ABC")
    deliver(tmp_path, feeds.CURRENCIES, jan(20))
    assert load_feed(warehouse, feeds.CURRENCIES, str(tmp_path)) == LoadCounts(
        day, 0, 0
    )
    assert to_multiset(
        warehouse.table(schemas.CURRENCIES).read(), "currency_code"
    ) == to_multiset([(str(day),)])


def test_late_arriving_delivery_does_not_overwrite_newer_rows(warehouse, tmp_path):
    inbox_dir = tmp_path / "inbox"
    other_dir = tmp_path / "elsewhere"
    deliver(inbox_dir, feeds.CURRENCIES, jan(11), "1;2018-01-01;;008;NEW")
    load_feed(warehouse, feeds.CURRENCIES, str(inbox_dir))
    for directory in (inbox_dir, other_dir):
        deliver(
            directory,
            feeds.CURRENCIES,
            jan(1),
            "1;2018-01-01;;008;OLD",
            "2;2018-01-01;;009;TWO",
        )
    with pytest.raises(ValueError, match="would overwrite newer rows"):
        load_feed(warehouse, feeds.CURRENCIES, str(other_dir))
    load_feed(warehouse, feeds.CURRENCIES, str(inbox_dir))
    currencies_df = warehouse.table(schemas.CURRENCIES).read()
    assert to_multiset(currencies_df, "code_iso_char") == to_multiset(
        [("NEW",), ("TWO",)]
    )


def test_modified_single_file_in_legacy_encoding_is_reloaded(warehouse, tmp_path):
    header = ";".join(feeds.ACCOUNTS.columns).upper()
    for currency_rk in (7, 77):
        record = f"2018-01-01;2018-01-31;1;{ACCOUNT_NUMBER};П;{currency_rk};008"
        write_file(tmp_path / "md_account_d.csv", header, record, encoding=CYRILLIC)
        load_feed(warehouse, feeds.ACCOUNTS, str(tmp_path), CYRILLIC)
        assert to_multiset(warehouse.table(schemas.ACCOUNTS).read()) == to_multiset(
            [(jan(1), jan(31), 1, ACCOUNT_NUMBER, "П", currency_rk, "008")]
        )


def test_latest_postings_delivery_overwrites_table_and_keeps_duplicates(
    warehouse, frame, tmp_path
):
    table = warehouse.table(schemas.POSTINGS)
    table.replace(frame(schemas.POSTINGS, (jan(1), 1, 2, 1, 1)))
    deliver(tmp_path, feeds.POSTINGS, jan(9), "08.01.2018;1;2;3.00;3.00")
    duplicates = ["09.01.2018;1;2;;-5.00"] * 2
    deliver(
        tmp_path, feeds.POSTINGS, jan(10), *duplicates, "09.01.2018;;2;1;1", ";1;2;1;1"
    )
    assert load_feed(warehouse, feeds.POSTINGS, str(tmp_path)) == LoadCounts(4, 1, 1)
    assert to_multiset(table.read()) == {(jan(9), 1, 2, None, -5): 2}
    assert (f"skip_ft_posting_f {jan(9)}",) in to_multiset(
        warehouse.log.read(), "event_name"
    )


def test_postings_are_staged_verbatim_and_sorted_by_account(warehouse, tmp_path):
    lines = [
        "09.01.2018;1;3;3.00;3.0",
        "09.01.2018;2;1;3.00;",
        "09.01.2018;1;1;3.00;3.00",
    ]
    deliver(tmp_path, feeds.POSTINGS, jan(10), *lines)
    load_feed(warehouse, feeds.POSTINGS, str(tmp_path))
    staged_df = (
        warehouse.table(feeds.POSTINGS.stage_table)
        .read()
        .select(*feeds.POSTINGS.columns)
    )
    assert [
        ";".join(value or "" for value in row) for row in staged_df.collect()
    ] == lines[::-1]


def test_unclosed_quote_quarantines_one_posting_and_preserves_parallelism(
    warehouse, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "8000"})
    lines = ["09.01.2018;1;2;3.00;3.00"] * 1000
    lines[10] = '"' + lines[10]
    deliver(tmp_path, feeds.POSTINGS, jan(10), *lines)
    assert load_feed(warehouse, feeds.POSTINGS, str(tmp_path)) == LoadCounts(1000, 0, 1)
    assert warehouse.table(schemas.POSTINGS).read().count() == 999
    assert len(warehouse.table(feeds.POSTINGS.stage_table).read().inputFiles()) > 1
    quarantine_df = warehouse.table(feeds.POSTINGS.quarantine_table).read()
    assert to_multiset(quarantine_df, "malformed_record") == to_multiset([(lines[10],)])


@pytest.mark.parametrize("open_quotes", [1, 2])
def test_unclosed_quote_fails_multiline_feed(warehouse, tmp_path, open_quotes):
    deliver(tmp_path, feeds.CURRENCIES, jan(1), "1;2018-01-01;;008;OLD")
    load_feed(warehouse, feeds.CURRENCIES, str(tmp_path))
    malformed_lines = ['2;2018-01-01;;009;"TWO', "1;2018-01-01;;008;NEW"] * open_quotes
    deliver(tmp_path, feeds.CURRENCIES, jan(2), *malformed_lines)
    with pytest.raises(Exception, match="never closed|FAILED_READ_FILE"):
        load_feed(warehouse, feeds.CURRENCIES, str(tmp_path))
    assert to_multiset(
        warehouse.table(schemas.CURRENCIES).read(), "code_iso_char"
    ) == to_multiset([("OLD",)])


def test_invalid_numbers_are_rejected_without_trimming_or_rounding(warehouse, tmp_path):
    bad_number_records = [
        "1;2;1.005;1",
        "1;2;1e3;1",
        " 1;2;1;1",
        "1.0;2;1;1",
        "1;2;.;1",
        ";2;1;1.005",
    ]
    other_records = ["1;2;-.5;+7", ";2;1;1", "1;2;1", '1;2;1;"1']
    dated_records = (
        f"09.01.2018;{fields}" for fields in bad_number_records + other_records
    )
    deliver(tmp_path, feeds.POSTINGS, jan(10), ";1;2;1;1", *dated_records)
    load_feed(warehouse, feeds.POSTINGS, str(tmp_path))
    excluded_counts = {
        "bad_number": len(bad_number_records),
        "dropped": 1,
        "malformed": 2,
        "bad_date": 1,
    }
    assert to_multiset(summarize_posting_outcomes(warehouse)) == to_multiset(
        [
            ("stored", jan(9), 1, 7, -0.5),
            *((k, None, n, None, None) for k, n in excluded_counts.items()),
        ]
    )


def test_upsert_preserves_manually_maintained_ledger_account_columns(
    warehouse, frame, tmp_path
):
    table = warehouse.table(schemas.LEDGER_ACCOUNTS)
    existing_row = {
        "ledger_account": 30102,
        "start_date": jan(1),
        "chapter": "А",
        "pair_account": "30103",
    }
    table.replace(frame(schemas.LEDGER_ACCOUNTS, existing_row))
    records = [
        f'Б;;;;;;;{number};" a;\n""b"" ";;2018-01-01;' for number in (30102, 30110)
    ]
    deliver(tmp_path, feeds.LEDGER_ACCOUNTS, jan(2), *records)
    load_feed(warehouse, feeds.LEDGER_ACCOUNTS, str(tmp_path))
    columns = "ledger_account", "chapter", "ledger_account_name", "pair_account"
    assert to_multiset(table.read(), *columns) == to_multiset(
        [(30102, "Б", ' a;\n"b" ', "30103"), (30110, "Б", ' a;\n"b" ', None)]
    )


def test_strict_load_rejects_entire_invalid_deliveries_and_continues(warehouse, frame):
    raw_df = frame(
        get_extract_columns(schemas.BALANCES),
        ("31.12.2017", 1, 34, 1, jan(1)),
        ("", 2, 34, 1, jan(1)),
        ("31.12.2017", 1, 34, 2, jan(2)),
        ("43115", 2, 34, 2, jan(2)),
        *[("31.12.2017", 1, 34, 3, jan(3))] * 2,
        ("31.12.2017", 2, 34, 4, jan(4)),
    )
    assert to_multiset(
        load_feed_strict(warehouse, feeds.BALANCES, raw_df)
    ) == to_multiset(
        [
            (jan(1), 2, 1, 0, 0, True, 1),
            (jan(2), 2, 0, 1, 0, False, 1),
            (jan(3), 2, 0, 0, 1, False, 1),
            (jan(4), 1, 0, 0, 0, True, 2),
        ]
    )
    assert to_multiset(
        warehouse.table(schemas.BALANCES).read(), "balance_out"
    ) == to_multiset([(1,), (4,)])


def test_append_deliveries_is_idempotent_unless_forced(
    warehouse, tmp_path, monkeypatch
):
    spec = schemas.PRODUCTS
    for day in (jan(1), jan(2)):
        path = tmp_path / spec.name / f"load_date={day}" / "rows.csv"
        write_file(
            path, ",".join(spec.columns), ",Кредит,,2999-12-31", encoding=CYRILLIC
        )
    inject_crash_before(
        monkeypatch, Table, "append", lambda table, *_: table.current().folders
    )
    with pytest.raises(SimulatedCrash):
        append_deliveries(warehouse, spec, str(tmp_path))
    append_deliveries(warehouse, spec, str(tmp_path))
    assert to_multiset(warehouse.table(spec).read()) == {
        (None, "Кредит", None, date(2999, 12, 31)): 2
    }
    write_file(path, ",".join(spec.columns), "1,,,")
    with pytest.raises(ValueError, match="has changed"):
        append_deliveries(warehouse, spec, str(tmp_path))
    append_deliveries(warehouse, spec, str(tmp_path), again=True)
    assert warehouse.table(spec).read().count() == 4


def test_load_currency_names_overwrites_lookup_table(warehouse, frame, tmp_path):
    spec = schemas.CURRENCY_NAMES
    warehouse.table(spec).replace(frame(spec, ("100", "OLD", None, None)))
    path = tmp_path / "names.csv"
    path.write_bytes(f"{','.join(spec.columns)}\r\n007,,2018-01-01,2018-02-30".encode())
    load_currency_names(warehouse, str(path))
    assert to_multiset(warehouse.table(spec).read()) == to_multiset(
        [("007", None, jan(1), None)]
    )


def test_schema_inference_preserves_precision_and_leading_zeros(warehouse, tmp_path):
    oversized_decimal = "1." + "1" * 40
    path = write_file(
        tmp_path / "feed.csv",
        "KEY;AMOUNT;CODE;NUMBER;WIDE;BLANK;ODD.NAME",
        f"-999999999999999999;123456789012345678;007;{ACCOUNT_NUMBER};{oversized_decimal};;1 ",
        "0;-0.00000001;810;1;2;;2",
    )
    profiles = stage_with_inferred_schema(warehouse, "feed", path, ";")
    assert [
        (p.inferred_type, p.sql_type, p.value_count, p.max_length) for p in profiles
    ] == [
        ("integer", "bigint", 2, 19),
        ("decimal", "decimal(26,8)", 2, 18),
        ("text", "string", 2, 3),
        ("text", "string", 2, 20),
        ("decimal", "string", 2, 42),
        ("text", "string", 0, 0),
        ("text", "string", 2, 2),
    ]
    assert to_multiset(warehouse.open("stage.feed").read()) == to_multiset(
        [
            (
                -999999999999999999,
                123456789012345678,
                "007",
                ACCOUNT_NUMBER,
                oversized_decimal,
                None,
                "1 ",
            ),
            (0, Decimal("-0.00000001"), "810", "1", "2", None, "2"),
        ]
    )
