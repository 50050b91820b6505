"""Approximate aggregates from mergeable sketches, where exact ones would shuffle every posting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.marts.conversion import ACCOUNT_VERSIONS
from tallyhouse.marts.turnover import explode_posting_legs
from tallyhouse.operators.skew import join_skewed
from tallyhouse.operators.validity import join_as_of, collect_distinct_months
from tallyhouse.schemas import COUNT, DATE, TableSpec
from tallyhouse.sources.warehouse import Warehouse

# HyperLogLog sizes, as powers of two; their standard errors are about 0.8% and 2.3%.
DAILY_SKETCH_BITS = 14
ACCOUNT_SKETCH_BITS = 11

PERCENTILES = (25, 50, 75, 95, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 4000
# Amounts below this magnitude round-trip through a double with cent precision.
MAX_EXACT_DOUBLE_AMOUNT = 10**13

MIN_POSTING_SHARE = 0.001

DAILY_ACTIVITY = TableSpec(
    "dm",
    "daily_activity",
    {
        "oper_date": DATE,
        "posting_count": COUNT,
        "accounts": "binary",
        "pairs": "binary",
    },
    key=("oper_date",),
)


def store_daily_activity(warehouse: Warehouse, postings: DataFrame) -> DataFrame:
    """Upsert daily sketches and return all stored days. `postings` must contain complete days."""

    def build_sketch_expr(value_expr: str) -> str:
        return f"hll_sketch_agg({value_expr}, {DAILY_SKETCH_BITS})"

    daily_sketches = postings.groupBy("oper_date").agg(
        *named(
            posting_count="count(*)",
            accounts=f"hll_union({build_sketch_expr('debet_account_rk')}, {build_sketch_expr('credit_account_rk')})",
            pairs=build_sketch_expr("xxhash64(debet_account_rk, credit_account_rk)"),
        )
    )
    table = warehouse.table(DAILY_ACTIVITY)
    table.upsert(daily_sketches)
    return table.read()


def estimate_activity(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts and account pairs per day and month from daily sketches alone."""
    periods_expr = "stack(2, 'day', oper_date, 'month', trunc(oper_date, 'month'))"
    return (
        daily_sketches.selectExpr("*", f"{periods_expr} AS (level_name, period_start)")
        .groupBy("level_name", "period_start")
        .agg(
            *named(
                posting_count="sum(posting_count)",
                active_accounts="hll_sketch_estimate(hll_union_agg(accounts))",
                account_pairs="hll_sketch_estimate(hll_union_agg(pairs))",
            )
        )
    )


def estimate_counterparties(postings: DataFrame) -> DataFrame:
    """Return exact debit and credit counts and estimated distinct payees and payers per account."""

    def build_approx_distinct_expr(condition: str) -> str:
        sketch_expr = f"hll_sketch_agg(if({condition}, counterparty_rk, NULL), {ACCOUNT_SKETCH_BITS})"
        return f"hll_sketch_estimate({sketch_expr})"

    return (
        explode_posting_legs(postings)
        .groupBy("account_rk")
        .agg(
            *named(
                debit_count="count_if(is_debit)",
                credit_count="count_if(NOT is_debit)",
                payees=build_approx_distinct_expr("is_debit"),
                payers=build_approx_distinct_expr("NOT is_debit"),
            )
        )
    )


def estimate_amount_percentiles(
    postings: DataFrame, accounts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate debit amount percentiles per currency. Each result is an amount in the input."""
    debits_df = postings.filter("debet_amount IS NOT NULL")
    with_currency_df = join_as_of(
        debits_df,
        ACCOUNT_VERSIONS.narrow(accounts, "currency_rk"),
        ACCOUNT_VERSIONS,
        "oper_date",
        collect_distinct_months(debits_df, "oper_date"),
        on="debet_account_rk",
    )
    quantiles = ", ".join(f"{pct} / 100" for pct in percentiles)
    percentile_expr = f"approx_percentile(double(debet_amount), array({quantiles}), {PERCENTILE_ACCURACY})"
    labelled_expr = f"arrays_zip(array({', '.join(map(str, percentiles))}), estimates)"
    estimates_df = (
        with_currency_df.groupBy("currency_rk")
        .agg(*named(posting_count="count(*)", estimates=percentile_expr))
        .selectExpr(
            "currency_rk",
            "posting_count",
            f"inline({labelled_expr}) AS (pct, estimate)",
        )
    )
    # The sketch stores doubles, so join very large estimates back to recover an exact amount.
    large_amounts_df = (
        with_currency_df.filter(
            f"debet_amount NOT BETWEEN -{MAX_EXACT_DOUBLE_AMOUNT} AND {MAX_EXACT_DOUBLE_AMOUNT}"
        )
        .groupBy("currency_rk", *named(estimate="double(debet_amount)"))
        .agg(*named(exact="min(debet_amount)"))
    )
    joined_df = join_skewed(
        estimates_df, large_amounts_df, ["currency_rk", "estimate"], nulls_match=True
    )
    return joined_df.selectExpr(
        "currency_rk",
        "pct",
        "posting_count",
        f"coalesce(exact, try_cast(estimate AS {AMOUNT_TYPE})) AS amount",
    )


def find_busiest_accounts(
    postings: DataFrame, share: float = MIN_POSTING_SHARE
) -> DataFrame:
    """Return the accounts with at least `share` of all posting legs.

    A frequent-items sketch yields at most 2 / `share` candidates with no false negatives. A
    second pass counts only those candidates, which avoids a shuffle over all accounts.
    """
    legs_df = explode_posting_legs(postings).select("account_rk")
    (candidates,) = legs_df.freqItems(["account_rk"], share / 2).first()
    is_candidate = f"account_rk IN ({', '.join(map(str, candidates)) or 'NULL'})"
    return (
        legs_df.groupBy(*named(account_rk=f"if({is_candidate}, account_rk, NULL)"))
        .agg(*named(leg_estimate="count(*)"))
        .agg(*named(counted="collect_list(struct(*))", total_legs="sum(leg_estimate)"))
        .selectExpr("inline(counted)", "total_legs")
        .filter(f"account_rk IS NOT NULL AND leg_estimate >= {share} * total_legs")
    )
