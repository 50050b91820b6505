"""Compare each built-in query that has an exact result with its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import tallyhouse
from tallyhouse.catalog import discover_queries
from tallyhouse.expected import load_expected_sql
from tallyhouse.functions import named
from tallyhouse.loads.feeds import BANK_FEEDS
from tests.comparison import assert_matches_sql
from tests.plans import get_physical_plan, written_plans

QUERIES = discover_queries()
SQL_QUERY_NAMES = {
    file.stem for file in Path(tallyhouse.__file__).parent.rglob("*.sql")
}
DETAIL_FEEDS = dict(
    zip(
        ("postings", "balances", "accounts", "currencies", "rates", "chart"), BANK_FEEDS
    )
)

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def plans():
    """Collect the physical plans of query writes and results that no test has checked yet."""
    with written_plans() as captured_plans:
        yield captured_plans


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, plans):
    """Compare the selected queries in a thread pool, since each spends most of its time in query planning."""

    def compare_with_sql(name):
        result_df = QUERIES[name](spark, odd_dir)
        row_count = assert_matches_sql(result_df, load_expected_sql(name), odd_dir)
        plans.append(get_physical_plan(result_df))
        return row_count

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = [
        item.callspec.params["name"]
        for item in module_items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare_with_sql, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def test_rejection_summary_totals_match_rejected_row_counts(spark, odd_dir):
    summary_df = QUERIES["rejection_summary"](spark, odd_dir)
    totals_df = summary_df.groupBy("table_name", "load_date").agg(
        *named(row_count="sum(row_count)")
    )
    assert (
        assert_matches_sql(totals_df, load_expected_sql("rejected_row_counts"), odd_dir)
        > 0
    )
