"""Row builders and an in-memory ledger for small tests with hand-calculated results."""

from __future__ import annotations

from tallyhouse import schemas
from tallyhouse.books import Books
from tallyhouse.functions.accounts import ACTIVE
from tests.rows import jan

ROUBLE, DOLLAR = 34, 35
CURRENCY_CODES = {ROUBLE: "643", DOLLAR: "840"}
EXTERNAL_ACCOUNT = 999


def account(key, starts=1, ends=31, kind=ACTIVE, currency=ROUBLE, ledger=30102):
    return (
        jan(starts),
        jan(ends),
        key,
        f"{ledger}{key:015d}",
        kind,
        currency,
        CURRENCY_CODES[currency],
    )


def debit(key, day, amount):
    return jan(day), EXTERNAL_ACCOUNT, key, None, amount


def credit(key, day, amount):
    return jan(day), key, EXTERNAL_ACCOUNT, amount, None


def opening(key, amount, currency=ROUBLE):
    return jan(0), key, currency, amount


def rate(starts, ends, value):
    return jan(starts), None if ends is None else jan(ends), DOLLAR, value, "840"


def make_ledger_version(ledger_account=30102, starts=-100, chapter="А"):
    return {
        "ledger_account": ledger_account,
        "start_date": jan(starts),
        "chapter": chapter,
    }


class InMemoryBooks(Books):
    def __init__(
        self, frame, *, accounts=(), postings=(), snapshots=(), rates=(), chart=()
    ):
        self._frame = frame
        self._rows = {
            schemas.ACCOUNTS: accounts,
            schemas.POSTINGS: postings,
            schemas.BALANCES: snapshots,
            schemas.RATES: rates,
            schemas.LEDGER_ACCOUNTS: chart,
        }

    def detail(self, feed):
        return self._frame(feed.table, *self._rows[feed.table])
