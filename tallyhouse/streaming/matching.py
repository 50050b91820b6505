"""Stream-stream joins in which either side of a match may arrive first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import named
from tallyhouse.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from tallyhouse.marts.loan_holidays import DEAL_VERSION_KEY
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.skew import join_skewed
from tallyhouse.quality.continuity import ACCOUNT_DAY_KEY, NEXT_DAY_EXPR
from tallyhouse.schemas import DATE, KEY, TEXT, TableSpec
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import MicroBatch, start_stream

DAILY_SUM_STATE = TableSpec(
    "stage",
    "seen_daily_sum",
    {
        "account_rk": KEY,
        "effective_date": DATE,
        "week": DATE,
        "left": f"struct<account_in_sum: {AMOUNT_TYPE}>",
        "right": f"struct<previous_out_sum: {AMOUNT_TYPE}>",
    },
    sliced_by="week",
)
CONTINUITY_ALERTS = TableSpec(
    "dm",
    "continuity_alert",
    {
        "account_rk": KEY,
        "effective_date": DATE,
        "account_in_sum": AMOUNT_TYPE,
        "previous_out_sum": AMOUNT_TYPE,
        "difference": TOTAL_TYPE,
    },
)

LOAN_ROW_STATE = TableSpec(
    "stage",
    "seen_loan_row",
    {
        "deal_rk": KEY,
        "effective_from_date": DATE,
        "left": f"struct<loan_holiday_type_cd: {TEXT}, loan_holiday_start_date: {DATE}>",
        "right": f"struct<client_rk: {KEY}, deal_sum: {AMOUNT_TYPE}>",
    },
    sliced_by="effective_from_date",
)
HOLIDAY_MATCHES = TableSpec(
    "dm",
    "holiday_match",
    {
        "deal_rk": KEY,
        "effective_from_date": DATE,
        "loan_holiday_type_cd": TEXT,
        "loan_holiday_start_date": DATE,
        "client_rk": KEY,
        "deal_sum": AMOUNT_TYPE,
    },
)


def _find_continuity_breaks(pairs: DataFrame) -> DataFrame:
    diff_df = pairs.select("*", *named(difference="account_in_sum - previous_out_sum"))
    return diff_df.filter("difference <> 0")


def raise_continuity_alerts(
    warehouse: Warehouse, daily_sums: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append to `CONTINUITY_ALERTS` when an opening balance differs from the prior day's close."""
    state_table, alerts_table = map(
        warehouse.table, (DAILY_SUM_STATE, CONTINUITY_ALERTS)
    )

    def process_batch(batch: MicroBatch) -> None:
        valid_df = batch.rows.dropna(subset=ACCOUNT_DAY_KEY)
        opening_df = valid_df.filter("account_in_sum IS NOT NULL").selectExpr(
            *ACCOUNT_DAY_KEY, "struct(account_in_sum) AS left"
        )
        closing_df = valid_df.filter("account_out_sum IS NOT NULL").selectExpr(
            "account_rk",
            NEXT_DAY_EXPR,
            "struct(account_out_sum AS previous_out_sum) AS right",
        )
        week_expr = "trunc(effective_date, 'week') AS week"
        balances_df = union_all([opening_df, closing_df]).selectExpr("*", week_expr)
        batch.pair_up(
            state_table,
            balances_df,
            [*ACCOUNT_DAY_KEY, "week"],
            alerts_table,
            _find_continuity_breaks,
        )

    return start_stream(
        warehouse, "continuity_alerts", daily_sums, process_batch, every
    )


def match_holidays(
    warehouse: Warehouse,
    deals: DataFrame,
    holidays: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Join loan holidays to deal versions, appending to `HOLIDAY_MATCHES` once both have arrived."""
    state_table, matches_table = map(warehouse.table, (LOAN_ROW_STATE, HOLIDAY_MATCHES))
    holiday_expr = "struct(loan_holiday_type_cd, loan_holiday_start_date) AS left"
    deal_expr = "struct(client_rk, deal_sum) AS right"
    combined_df = union_all(
        [
            holidays.selectExpr(*DEAL_VERSION_KEY, holiday_expr),
            deals.selectExpr(*DEAL_VERSION_KEY, deal_expr),
        ]
    ).dropna(subset=DEAL_VERSION_KEY)

    def process_batch(batch: MicroBatch) -> None:
        batch.pair_up(
            state_table,
            batch.rows,
            DEAL_VERSION_KEY,
            matches_table,
            lambda pairs: pairs,
        )

    return start_stream(warehouse, "holiday_match", combined_df, process_batch, every)


def get_holiday_match_status(warehouse: Warehouse) -> DataFrame:
    """Return all matches so far, plus holidays that have no deal yet with `matched` set to false."""
    state_df = warehouse.table(LOAN_ROW_STATE).read()
    holidays = state_df.filter("left IS NOT NULL").select(*DEAL_VERSION_KEY, "left.*")
    deal_keys_df = (
        state_df.filter("right IS NOT NULL").select(*DEAL_VERSION_KEY).distinct()
    )
    unmatched_df = join_skewed(holidays, deal_keys_df, DEAL_VERSION_KEY, "left_anti")
    matched_df = warehouse.table(HOLIDAY_MATCHES).read()
    return union_all(
        [
            matched_df.selectExpr("*", "true AS matched"),
            unmatched_df.selectExpr("*", "false AS matched"),
        ]
    )
