"""Reconcile every line of the loaded posting delivery by outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.functions.money import sum_total
from tallyhouse.loads.feeds import POSTINGS
from tallyhouse.operators.merge import union_all
from tallyhouse.sources.csv import MALFORMED
from tallyhouse.sources.warehouse import Warehouse

REJECTION_CATEGORY_EXPR = f"""CASE
    WHEN reason = '{MALFORMED}' THEN 'malformed'
    WHEN startswith(reason, 'number') THEN 'bad_number'
    ELSE 'bad_date'
END"""


def summarize_posting_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return dropped and quarantined line counts, plus daily counts and totals of stored lines."""
    stage_table = warehouse.table(POSTINGS.stage_table)
    rejected_df = warehouse.table(POSTINGS.quarantine_table).read(
        stage_table.slices_of(stage_table.read())
    )
    dropped_df = (
        stage_table.read().filter("dropped").select(*named(outcome="'dropped'"))
    )
    excluded_df = dropped_df.unionByName(
        rejected_df.select(*named(outcome=REJECTION_CATEGORY_EXPR))
    )
    line_count = named(line_count="count(*)")
    totals = named(
        debet_total=sum_total("debet_amount"), credit_total=sum_total("credit_amount")
    )
    stored_by_date = (
        warehouse.table(POSTINGS.table)
        .read()
        .groupBy(*named(outcome="'stored'"), "oper_date")
    )
    return union_all(
        [
            stored_by_date.agg(*line_count, *totals),
            excluded_df.groupBy("outcome").agg(*line_count),
        ]
    )
