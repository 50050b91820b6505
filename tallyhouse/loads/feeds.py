"""Definitions and validation rules for the six bank feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from tallyhouse import schemas
from tallyhouse.functions.dates import DAY_FIRST_FORMAT, ISO_FORMAT
from tallyhouse.schemas import DATE, FLAG, TEXT, TableSpec
from tallyhouse.sources.csv import MALFORMED

SEPARATOR = ";"


@dataclass(frozen=True, eq=False)
class Feed:
    """Load configuration for a feed: upsert if its detail table has a key, otherwise full reload.

    A row with a null in `dropped_if_null` is dropped and only counted. A row is rejected and
    quarantined if it has a null in `rejected_if_null`, an unparseable date or number, a string
    longer than `max_length` characters or a string that does not match its `patterns` entry.

    Unless `spans_lines` allows multiline values, each line is a row and malformed ones are
    rejected. Each task sorts its staged rows by `staging_order`, which clusters similar rows for
    better compression.
    """

    table: TableSpec
    date_mask: str
    dropped_if_null: tuple[str, ...] = ()
    rejected_if_null: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    patterns: Mapping[str, str] = field(default_factory=dict)
    undelivered: tuple[str, ...] = ()
    spans_lines: bool = True
    staging_order: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The feed name, which is also its table name in every layer."""
        return self.table.name

    @property
    def key(self) -> tuple[str, ...]:
        """The detail table's key columns; empty for a full-reload feed."""
        return self.table.key

    @property
    def columns(self) -> dict[str, str]:
        """The delivered columns, in file order, with their types in the detail table."""
        return {
            name: sql_type
            for name, sql_type in self.table.columns.items()
            if name not in self.undelivered
        }

    @property
    def text_columns(self) -> dict[str, str]:
        """The read schema: all strings, to preserve precision and leading zeros."""
        return dict.fromkeys(self.columns, TEXT)

    @property
    def stage_table(self) -> TableSpec:
        """The staging table, with the latest delivery's raw rows and their validation results."""
        columns = {**self.quarantine_table.columns, "dropped": FLAG}
        repeats = self.table.repeats
        return TableSpec(
            "stage", self.name, columns, sliced_by="load_date", repeats=repeats
        )

    @property
    def quarantine_table(self) -> TableSpec:
        """The quarantine table, with every delivery's raw rejected rows and rejection reasons."""
        columns = {
            **self.text_columns,
            MALFORMED: TEXT,
            "load_date": DATE,
            "reason": TEXT,
        }
        return TableSpec("quarantine", self.name, columns, sliced_by="load_date")


POSTINGS = Feed(
    schemas.POSTINGS,
    DAY_FIRST_FORMAT,
    dropped_if_null=("credit_account_rk", "debet_account_rk"),
    rejected_if_null=("oper_date",),
    spans_lines=False,
    staging_order=("debet_account_rk", "credit_account_rk"),
)

BALANCES = Feed(
    schemas.BALANCES,
    DAY_FIRST_FORMAT,
    dropped_if_null=schemas.BALANCES.key,
    spans_lines=False,
)

ACCOUNTS = Feed(
    schemas.ACCOUNTS,
    ISO_FORMAT,
    dropped_if_null=tuple(schemas.ACCOUNTS.columns),
    max_length={"account_number": 20, "char_type": 1, "currency_code": 3},
    patterns={"account_number": "[0-9]{20}"},
)

CURRENCIES = Feed(
    schemas.CURRENCIES,
    ISO_FORMAT,
    dropped_if_null=schemas.CURRENCIES.key,
    max_length={"currency_code": 25, "code_iso_char": 3},
)

RATES = Feed(
    schemas.RATES,
    ISO_FORMAT,
    rejected_if_null=schemas.RATES.key,
    max_length={"code_iso_num": 3},
)

LEDGER_ACCOUNTS = Feed(
    schemas.LEDGER_ACCOUNTS,
    ISO_FORMAT,
    dropped_if_null=schemas.LEDGER_ACCOUNTS.key,
    # String column widths in the chart of accounts, in characters.
    max_length={
        "chapter": 1,
        "chapter_name": 16,
        "section_name": 22,
        "subsection_name": 21,
        "ledger1_account_name": 47,
        "ledger_account_name": 153,
        "characteristic": 1,
    },
    undelivered=tuple(schemas.LEDGER_ANNOTATIONS),
)

BANK_FEEDS = (POSTINGS, BALANCES, ACCOUNTS, CURRENCIES, RATES, LEDGER_ACCOUNTS)


def with_date_masks(date_masks: Mapping[str, str]) -> list[Feed]:
    """Return the bank feeds, overriding the date format of those named in `date_masks`."""
    if unknown_feeds := date_masks.keys() - {feed.name for feed in BANK_FEEDS}:
        raise ValueError(f"there is no feed {', '.join(sorted(unknown_feeds))}")
    return [
        replace(feed, date_mask=date_masks.get(feed.name, feed.date_mask))
        for feed in BANK_FEEDS
    ]
