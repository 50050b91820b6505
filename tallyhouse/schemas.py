"""Warehouse table definitions: layers, schemas, keys and partitioning.

Layers: `stage` holds raw deliveries, `quarantine` rejected records, `ds` typed detail data,
`rd` the loan and balance sources, and `dm` the data marts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from tallyhouse.functions import quoted
from tallyhouse.functions.money import (
    AMOUNT_TYPE,
    RATE_TYPE,
    ROUBLES_TYPE,
    TOTAL_TYPE,
    report_type,
)

KEY = "bigint"
COUNT = "bigint"
DATE = "date"
TEXT = "string"
INT = "int"
FLAG = "boolean"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition. `sliced_by` is the partition column, used for partial overwrites.

    `repeats` maps a column to another that it usually equals. The former is stored only for rows
    where the two differ.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    sliced_by: str | None = None
    repeats: Mapping[str, str] = field(default_factory=dict)

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


POSTINGS = TableSpec(
    "ds",
    "ft_posting_f",
    {
        "oper_date": DATE,
        "credit_account_rk": KEY,
        "debet_account_rk": KEY,
        "credit_amount": AMOUNT_TYPE,
        "debet_amount": AMOUNT_TYPE,
    },
    sliced_by="oper_date",
    repeats={"debet_amount": "credit_amount"},
)

BALANCES = TableSpec(
    "ds",
    "ft_balance_f",
    {
        "on_date": DATE,
        "account_rk": KEY,
        "currency_rk": KEY,
        "balance_out": AMOUNT_TYPE,
    },
    key=("on_date", "account_rk"),
    sliced_by="on_date",
)

ACCOUNTS = TableSpec(
    "ds",
    "md_account_d",
    {
        "data_actual_date": DATE,
        "data_actual_end_date": DATE,
        "account_rk": KEY,
        "account_number": TEXT,
        "char_type": TEXT,
        "currency_rk": KEY,
        "currency_code": TEXT,
    },
    key=("data_actual_date", "account_rk"),
)

CURRENCIES = TableSpec(
    "ds",
    "md_currency_d",
    {
        "currency_rk": KEY,
        "data_actual_date": DATE,
        "data_actual_end_date": DATE,
        "currency_code": TEXT,
        "code_iso_char": TEXT,
    },
    key=("currency_rk", "data_actual_date"),
)

RATES = TableSpec(
    "ds",
    "md_exchange_rate_d",
    {
        "data_actual_date": DATE,
        "data_actual_end_date": DATE,
        "currency_rk": KEY,
        "reduced_cource": RATE_TYPE,
        "code_iso_num": TEXT,
    },
    key=("data_actual_date", "currency_rk"),
)

# Manually maintained ledger account attributes that are not part of any feed.
LEDGER_ANNOTATIONS = {
    "is_resident": INT,
    "is_reserve": INT,
    "is_reserved": INT,
    "is_loan": INT,
    "is_reserved_assets": INT,
    "is_overdue": INT,
    "is_interest": INT,
    "pair_account": TEXT,
    "is_rub_only": INT,
    "min_term": TEXT,
    "min_term_measure": TEXT,
    "max_term": TEXT,
    "max_term_measure": TEXT,
    "ledger_acc_full_name_translit": TEXT,
    "is_revaluation": TEXT,
    "is_correct": TEXT,
}

LEDGER_ACCOUNTS = TableSpec(
    "ds",
    "md_ledger_account_s",
    {
        "chapter": TEXT,
        "chapter_name": TEXT,
        "section_number": INT,
        "section_name": TEXT,
        "subsection_name": TEXT,
        "ledger1_account": INT,
        "ledger1_account_name": TEXT,
        "ledger_account": INT,
        "ledger_account_name": TEXT,
        "characteristic": TEXT,
        "start_date": DATE,
        "end_date": DATE,
        **LEDGER_ANNOTATIONS,
    },
    key=("ledger_account", "start_date"),
)

DETAIL_TABLES = (POSTINGS, BALANCES, ACCOUNTS, CURRENCIES, RATES, LEDGER_ACCOUNTS)

EFFECTIVE_DATES = {"effective_from_date": DATE, "effective_to_date": DATE}

DEALS = TableSpec(
    "rd",
    "rd_deal_info",
    {
        "deal_rk": KEY,
        "deal_num": TEXT,
        "deal_name": TEXT,
        "deal_sum": AMOUNT_TYPE,
        "client_rk": KEY,
        "agreement_rk": KEY,
        "deal_start_date": DATE,
        "department_rk": KEY,
        "product_rk": KEY,
        "deal_type_cd": TEXT,
        **EFFECTIVE_DATES,
    },
    sliced_by="effective_from_date",
)

PRODUCTS = TableSpec(
    "rd",
    "rd_product_info",
    {"product_rk": KEY, "product_name": TEXT, **EFFECTIVE_DATES},
)

HOLIDAY_TERMS = {
    "loan_holiday_type_cd": TEXT,
    "loan_holiday_start_date": DATE,
    "loan_holiday_finish_date": DATE,
    "loan_holiday_fact_finish_date": DATE,
    "loan_holiday_finish_flg": FLAG,
    "loan_holiday_last_possible_date": DATE,
}

HOLIDAYS = TableSpec(
    "rd", "rd_loan_holiday", {"deal_rk": KEY, **HOLIDAY_TERMS, **EFFECTIVE_DATES}
)

BRANCH_ACCOUNTS = TableSpec(
    "rd", "rd_account", {"account_rk": KEY, "department_rk": KEY, "currency_cd": TEXT}
)

CURRENCY_NAMES = TableSpec(
    "rd",
    "dict_currency",
    {"currency_cd": TEXT, "currency_name": TEXT, **EFFECTIVE_DATES},
)

DAILY_SUMS = TableSpec(
    "rd",
    "rd_account_balance",
    {
        "account_rk": KEY,
        "effective_date": DATE,
        "account_in_sum": AMOUNT_TYPE,
        "account_out_sum": AMOUNT_TYPE,
    },
)

CLIENTS = TableSpec(
    "dm",
    "dm_client",
    {
        "row_no": KEY,
        "client_rk": KEY,
        **EFFECTIVE_DATES,
        "client_name": TEXT,
        "client_type_cd": TEXT,
        "department_rk": KEY,
        "address": TEXT,
    },
    key=("client_rk", "effective_from_date"),
)

# Tables owned by upstream systems and copied into the warehouse unchanged.
COPIED_TABLES = (HOLIDAYS, BRANCH_ACCOUNTS, DAILY_SUMS, CLIENTS)

TURNOVER_MART = TableSpec(
    "dm",
    "dm_account_turnover_f",
    {
        "oper_date": DATE,
        "account_rk": KEY,
        "debet_amount": TOTAL_TYPE,
        "reduced_cource_debet": ROUBLES_TYPE,
        "credit_amount": TOTAL_TYPE,
        "reduced_cource_credit": ROUBLES_TYPE,
    },
    key=("oper_date", "account_rk"),
    sliced_by="oper_date",
    repeats={
        "reduced_cource_debet": "debet_amount",
        "reduced_cource_credit": "credit_amount",
    },
)

BALANCE_MART = TableSpec(
    "dm",
    "dm_account_balance_f",
    {
        "oper_date": DATE,
        "account_rk": KEY,
        "currency_rk": KEY,
        "balance_out": TOTAL_TYPE,
        "balance_out_rub": ROUBLES_TYPE,
    },
    key=("oper_date", "account_rk"),
    sliced_by="oper_date",
    repeats={"balance_out_rub": "balance_out"},
)

# Daily closing balances reconciled against a delivered snapshot, with any discrepancies.
RECONCILED_BALANCES = TableSpec(
    "dm",
    "settled_balance",
    {
        **BALANCE_MART.columns,
        "status": TEXT,
        **dict.fromkeys(
            ("computed_balance", "delivered_balance", "difference"), TOTAL_TYPE
        ),
    },
    key=BALANCE_MART.key,
    sliced_by="oper_date",
)

# Form 101 reports four measures, each split into rouble, foreign currency and total figures.
FORM_101_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
FORM_101_SPLITS = ("rub", "val", "total")
FORM_101_FIGURES = tuple(
    f"{measure}_{split}" for measure in FORM_101_MEASURES for split in FORM_101_SPLITS
)
FORM_101_LABELS = {
    "from_date": DATE,
    "to_date": DATE,
    "chapter": TEXT,
    "ledger_account": TEXT,
    "characteristic": TEXT,
}


def _form_101_columns(scale: int) -> dict[str, str]:
    """Return the filing schema, in which each figure is followed by a reserved `r_` column."""
    figure_cols = (
        name for figure in FORM_101_FIGURES for name in (figure, f"r_{figure}")
    )
    return {**FORM_101_LABELS, **dict.fromkeys(figure_cols, report_type(scale))}


FORM_101 = TableSpec("dm", "dm_f101_round_f", _form_101_columns(0), sliced_by="to_date")
FORM_101_COPY = TableSpec("dm", "dm_f101_round_f_v2", _form_101_columns(1))

LOAN_HOLIDAY_COLUMNS = {
    "deal_rk": KEY,
    **EFFECTIVE_DATES,
    "agreement_rk": KEY,
    "client_rk": KEY,
    "department_rk": KEY,
    "product_rk": KEY,
    "product_name": TEXT,
    "deal_type_cd": TEXT,
    "deal_start_date": DATE,
    "deal_name": TEXT,
    "deal_number": TEXT,
    "deal_sum": AMOUNT_TYPE,
    **HOLIDAY_TERMS,
}

LOAN_HOLIDAY_MART = TableSpec(
    "dm",
    "loan_holiday_info",
    {**LOAN_HOLIDAY_COLUMNS, "deal_effective_date": DATE},
    sliced_by="deal_effective_date",
)

BALANCE_TURNOVER_MART = TableSpec(
    "dm",
    "account_balance_turnover",
    {
        "account_rk": KEY,
        "currency_name": TEXT,
        "department_rk": KEY,
        "effective_date": DATE,
        "account_in_sum": AMOUNT_TYPE,
        "account_out_sum": AMOUNT_TYPE,
    },
)

MART_TABLES = (
    TURNOVER_MART,
    BALANCE_MART,
    FORM_101,
    FORM_101_COPY,
    LOAN_HOLIDAY_MART,
    BALANCE_TURNOVER_MART,
)
