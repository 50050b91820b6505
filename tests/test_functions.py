"""Tests for the date, period and money helpers."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.functions import named
from tallyhouse.functions.dates import DAY_FIRST_FORMAT, ISO_FORMAT, Period, parse_date
from tallyhouse.functions.money import (
    AMOUNT_TYPE,
    ROUBLES_TYPE,
    compact_sum,
    convert_to_roubles,
    combine_roubles,
    split_roubles,
    round_for_report,
)
from tests.rows import to_multiset, jan


@pytest.mark.parametrize(
    "mask, good, bad",
    [
        (
            DAY_FIRST_FORMAT,
            {"31.12.2017": date(2017, 12, 31), "29.02.2016": date(2016, 2, 29)},
            [
                "29.02.2018",
                "1.1.2018",
                "31-12-2017",
                "31.12.2017\n",
                "01.01.0000",
                "2017-12-31",
            ],
        ),
        (
            ISO_FORMAT,
            {"2999-12-31": date(2999, 12, 31), "0001-01-01": date(1, 1, 1)},
            [
                "0000-00-00",
                "2018-13-01",
                "2018-1-009",
                " 2018-01-9",
                "2018-01-09T",
                "43115",
            ],
        ),
    ],
)
def test_parse_date_accepts_only_valid_dates_in_exact_format(frame, mask, good, bad):
    expected = {**good, **dict.fromkeys([*bad, "", None])}
    df = frame("text string", *[(text,) for text in expected])
    assert dict(df.selectExpr("text", parse_date("text", mask)).collect()) == expected


@pytest.mark.parametrize(
    "run_date, first, last",
    [
        (date(2018, 2, 1), date(2018, 1, 1), date(2018, 1, 31)),
        (date(2018, 1, 15), date(2017, 12, 15), date(2018, 1, 14)),
        (date(2020, 3, 31), date(2020, 2, 29), date(2020, 3, 30)),
    ],
)
def test_reporting_period_covers_month_before_run_date(run_date, first, last):
    assert Period.reported_on(run_date) == Period(first, last)


def test_period_split_covers_each_day_exactly_once():
    period = Period(jan(1), jan(31))
    assert [len(chunk) for chunk in period.split(14)] == [14, 14, 3]
    assert [day for chunk in period.split(14) for day in chunk] == list(period)


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period(jan(2), jan(1))


def test_convert_to_roubles_preserves_precision(frame):
    df = frame(
        "amount decimal(18,2), reduced_cource decimal(14,8)",
        ("999999999999999.99", "1.00000001"),
        ("0.01", None),
        (None, "2"),
    )
    assert [
        value for (value,) in df.selectExpr(convert_to_roubles("amount")).collect()
    ] == [
        Decimal("1000000009999999.9899999999"),
        Decimal("0.01"),
        None,
    ]


def test_round_for_report_rounds_half_away_from_zero(frame):
    df = frame("value decimal(28,10)", ("2.5",), ("-2.5",), ("0.4999999999",))
    assert [
        value for (value,) in df.selectExpr(round_for_report("value")).collect()
    ] == [3, -3, 0]


def test_compact_sum_is_exact_and_returns_null_for_all_null_group(frame):
    groups = [
        ["999999.99"] * 2,
        ["1000000", "-0.01", None],
        ["-9999999999999999.99"] * 20,
        ["0"],
    ]
    rows = [(key, amount) for key, amounts in enumerate(groups) for amount in amounts]
    amounts_df = frame({"k": "int", "amount": AMOUNT_TYPE}, (None, None), *rows)
    actual = dict(
        amounts_df.groupBy("k").agg(*named(total=compact_sum("amount"))).collect()
    )
    expected = {
        key: sum(map(Decimal, filter(None, group))) for key, group in enumerate(groups)
    }
    assert actual == {None: None, **expected}


def test_split_and_combine_roubles_preserves_precision(frame):
    max_value = f"{'9' * 18}.{'9' * 10}"
    values = ["1.25", "-0.0000005", "0.0000000001", "999999999999.9999995", max_value]
    df = frame({"value": ROUBLES_TYPE}, (None,), *zip(values))
    combined_df = df.select(*named(**split_roubles("x", "value"))).selectExpr(
        combine_roubles("x")
    )
    assert to_multiset(combined_df) == to_multiset(zip(map(Decimal, ["0", *values])))
