"""Test data repairs and the quality checks whose implementation differs most from their specification."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path

import pytest

from tallyhouse import schemas
from tallyhouse.operators.dedupe import repeated_keys
from tallyhouse.quality import repairs
from tallyhouse.quality.postings import match_reversals
from tests.rows import to_multiset, jan


@pytest.fixture
def clients(warehouse, frame):
    rows = [
        (5, 1, "later"),
        (2, 1, None),
        (7, None, "no key"),
        (8, None, "no key either"),
    ]
    table = warehouse.table(schemas.CLIENTS)
    table.replace(frame("row_no bigint, client_rk bigint, address string", *rows))
    return table


def test_repair_is_visible_only_after_commit(warehouse, clients):
    repair = repairs.propose_client_dedupe(warehouse)
    assert to_multiset(repair.changes()) == to_multiset([(4, 2, 0, 2)])
    assert clients.read().count() == 4
    repair.keep()
    assert to_multiset(clients.read(), "row_no", "address") == to_multiset(
        [(2, None), (7, "no key")]
    )
    assert repeated_keys(clients.read(), schemas.CLIENTS.key).isEmpty()
    with pytest.raises(RuntimeError, match="already"):
        repair.discard()


def test_repair_can_only_be_discarded_after_concurrent_write(warehouse, clients):
    repair = repairs.propose_client_dedupe(warehouse)
    clients.append(clients.read())
    with pytest.raises(RuntimeError, match="has changed"):
        repair.keep()
    repair.discard()
    assert clients.read().count() == 8 and not Path(repair.draft.folder).exists()


def test_opening_balance_repair_requires_unambiguous_previous_day_closing(
    warehouse, frame
):
    daily_rows = [(1, 0, 50), (2, 40, 60), (2, None, 61), (3, 40, 70)]
    daily_rows += [(5, 40, 80), (5, 40, None), (6, 1, 0)]
    table = warehouse.table(schemas.DAILY_SUMS)
    table.replace(
        frame(schemas.DAILY_SUMS, *[(1, jan(day), *sums) for day, *sums in daily_rows])
    )
    with pytest.raises(
        Exception, match="account 1 has several closing sums before 2018-01-03"
    ):
        repairs.propose_opening_repair(warehouse, strict=True)
    repaired_df = repairs.propose_opening_repair(warehouse).keep()
    assert to_multiset(
        repaired_df.filter("repaired"), "effective_date", "account_in_sum"
    ) == to_multiset([(jan(2), 50), (jan(6), 80)])
    assert to_multiset(
        warehouse.table(repairs.UNREPAIRABLE_SUMS).read()
    ) == to_multiset([(1, jan(3), 40, 70)])
    assert to_multiset(
        repairs.propose_opening_repair(warehouse).changes()
    ) == to_multiset([(7, 7, 0, 0)])


def test_match_reversals_pairs_duplicate_postings_in_date_order(frame):
    rng = random.Random(8)
    postings = [
        (jan(rng.randint(1, 6)), *rng.choices([1, 2, 3], k=2), *amounts)
        for amounts in rng.choices([(5, 5), (5, 7), (7, 5), (0, 0), (None, 5)], k=900)
    ]
    days_by_key = defaultdict(list)
    for day, credit_rk, debit_rk, credit_amount, debit_amount in sorted(
        postings, key=lambda posting: posting[0]
    ):
        if credit_rk != debit_rk and credit_amount and debit_amount:
            days_by_key[debit_rk, credit_rk, debit_amount, credit_amount].append(day)
    expected = [
        (
            day,
            debit_rk,
            credit_rk,
            debit_amount,
            credit_amount,
            reversal_day,
            (reversal_day - day).days,
        )
        for (
            debit_rk,
            credit_rk,
            debit_amount,
            credit_amount,
        ), days in days_by_key.items()
        for day, reversal_day in zip(
            days,
            days_by_key.get((credit_rk, debit_rk, credit_amount, debit_amount), []),
        )
        if (day, debit_rk) < (reversal_day, credit_rk)
    ]
    assert to_multiset(
        match_reversals(frame(schemas.POSTINGS, *postings))
    ) == to_multiset(expected)
