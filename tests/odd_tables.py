"""Build a copy of the sample tables with edge-case rows added. All added rows are synthetic."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_DAY_FIRST_DATES = [
    "09.01.2018\n",
    " 09.01.2018",
    "9.1.2018",
    "٠٩.٠١.٢٠١٨",
    "01.01.0000",
    "29.02.2016",
]
EDGE_CASE_ISO_DATES = [
    "2018-01-09 ",
    "2018-1-9",
    "2018-01-09T00",
    "0001-01-01",
    "2018-01-15",
    "2018-01-20",
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "\n",
    "\r",
    '"',
    ",",
    ";",
    "\\",
    "#",
    'a\r\n"b";\\"',
    "😀",
    "NULL",
]
EDGE_CASE_KEYS = [0, -1, 2**63 - 1, -(2**63)]
EDGE_CASE_AMOUNTS = [
    Decimal(text)
    for text in ("0.00", "-0.01", "98765432109876.54", "-1234567890123.45")
]
EDGE_CASE_DATES = [date(1900, 1, 1), date(2023, 7, 31), date(2023, 9, 30)]

# The key column to skew in each table: 10% of the added rows share a single value.
SKEWED_KEY_COLUMNS = {
    "ft_posting_f": "credit_account_rk",
    "ft_balance_f": "account_rk",
    "md_account_d": "account_rk",
    "md_currency_d": "currency_rk",
    "md_exchange_rate_d": "currency_rk",
    "md_ledger_account_s": "ledger_account",
    "rd_deal_info": "agreement_rk",
    "rd_product_info": "product_rk",
    "rd_loan_holiday": "deal_rk",
    "dm_client": "client_rk",
    "rd_account": "account_rk",
    "rd_account_balance": "account_rk",
    "ft_posting_f_feb": "credit_account_rk",
    "md_account_d_feb": "account_rk",
    "md_exchange_rate_d_feb": "currency_rk",
}
NON_NULL_COLUMNS = ("load_date", "row_no")


def _get_edge_case_values(table_name: str, field: pa.Field) -> list:
    if pa.types.is_string(field.type) and field.name.endswith("date"):
        return (
            EDGE_CASE_DAY_FIRST_DATES
            if table_name.startswith("ft_")
            else EDGE_CASE_ISO_DATES
        )
    if pa.types.is_string(field.type):
        return EDGE_CASE_STRINGS
    if pa.types.is_date(field.type):
        return EDGE_CASE_DATES
    if field.type == pa.decimal128(18, 2):
        return EDGE_CASE_AMOUNTS
    return EDGE_CASE_KEYS if field.type == pa.int64() else [None]


def write_fuzzed_copy(source_dir: Path, target_dir: Path, seed: int = 1) -> str:
    """Copy each table with up to 50% more rows: duplicates with a value nulled, swapped or set to an edge case."""
    rng = random.Random(seed)
    for table_name, skewed_column in SKEWED_KEY_COLUMNS.items():
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = table.to_pylist()
        nullable_fields = [
            field for field in table.schema if field.name not in NON_NULL_COLUMNS
        ]
        fuzzed_rows = [
            dict(row) for row in rng.choices(rows, k=min(len(rows) // 2, 3000))
        ]
        for i, row in enumerate(fuzzed_rows):
            field, other_row = rng.choice(nullable_fields), rng.choice(rows)
            edge_value = rng.choice(_get_edge_case_values(table_name, field))
            row[field.name] = rng.choice(
                [row[field.name], None, other_row[field.name], edge_value]
            )
            if i % 10 == 0:
                row[skewed_column] = rows[0][skewed_column]
            if "load_date" in row:
                row["load_date"] = rng.choice([row["load_date"], rows[-1]["load_date"]])
            if "row_no" in row:
                row["row_no"] = rng.choice([-1, 1]) * (10**12 + i)
        pq.write_table(
            pa.Table.from_pylist(rows + fuzzed_rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)
