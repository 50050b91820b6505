"""Test the physical plan properties that determine whether a job scales on a large cluster."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse import schemas
from tallyhouse.books import ExtractLedger, WarehouseLedger
from tallyhouse.defaults import MONTH
from tallyhouse.functions.dates import Period, get_month_starts
from tallyhouse.marts.conversion import ACCOUNT_VERSIONS, with_day_rate
from tallyhouse.marts.jobs import fill_turnover
from tallyhouse.marts.queries import balance_seed, turnover_day
from tallyhouse.marts.turnover import compute_daily_totals
from tallyhouse.operators.merge import upsert
from tallyhouse.operators.ordering import top_per_group
from tallyhouse.operators.skew import TILE_ROWS, join_many_to_many, join_skewed
from tallyhouse.operators.validity import join_as_of
from tallyhouse.quality.continuity import join_consecutive_days
from tallyhouse.sources import tables
from tallyhouse.views.selections import day_book
from tests.plans import get_physical_plan, written_plans
from tests.rows import to_multiset, jan
from tests.small_books import DOLLAR, InMemoryBooks, account, debit, rate

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def count_rows_per_partition(df) -> list[int]:
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def find_downstream_shuffles(plan: str, node: str) -> list[str]:
    """Return the arguments of each hash exchange between the first operator containing `node` and the plan root."""
    shuffles, min_indent = [], len(plan)
    for line in reversed(plan[: plan.index(node) + len(node)].splitlines()):
        if (indent := re.search("[A-Za-z]", line).start()) < min_indent:
            min_indent = indent
            shuffles += re.findall(r"Exchange hashpartitioning\((.*)", line)
    return shuffles


@pytest.fixture
def books(spark, data_root, settings):
    settings(LARGE_TABLE_CONF)
    return ExtractLedger(spark, str(data_root / "sf0.001"))


@pytest.fixture
def skewed(spark, settings):
    """Return a skewed DataFrame in which half of the rows belong to one account."""
    settings(LARGE_TABLE_CONF)
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 1, id) AS account_rk", "DATE '2018-01-09' AS oper_date"
    )


def test_join_skewed_splits_hot_key_when_lookup_is_grouped_by_join_key(skewed):
    joined_df = join_skewed(
        skewed, skewed.groupBy("account_rk").count(), ["account_rk"]
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_left_join_spreads_high_fanout_row_across_partitions(spark, skewed):
    accounts_df = spark.range(60_000).toDF("account_rk")
    joined_df = join_many_to_many(accounts_df, skewed, ["account_rk"])
    assert Counter(row.id is None for row in joined_df.collect()) == {
        False: 60_000,
        True: 30_000,
    }
    assert (
        max(count_rows_per_partition(joined_df.filter("account_rk = 1"))) < 30_000 / 4
    )


@pytest.mark.parametrize("closing", ["id", "0"])
def test_join_consecutive_days_spreads_hot_key_across_tasks_with_default_config(
    spark, closing
):
    rows_per_day = 4 * TILE_ROWS
    daily_sums_df = spark.range(2 * rows_per_day).selectExpr(
        f"id div {2 * rows_per_day} AS account_rk",
        "date_from_unix_date(int(id % 2)) AS effective_date",
        f"{closing} AS account_in_sum",
        f"{closing} AS account_out_sum",
    )
    pairs_df = join_consecutive_days(daily_sums_df)
    partition_sizes = count_rows_per_partition(pairs_df)
    assert (
        sum(partition_sizes) == rows_per_day**2
        and max(partition_sizes) < rows_per_day**2 / 3
    )
    checksum = pairs_df.selectExpr("sum(account_in_sum * previous_out_sum)").first()[0]
    assert checksum == (rows_per_day**3 * (rows_per_day - 1) if closing == "id" else 0)


def test_with_day_rate_handles_skew_in_account_and_currency_joins(skewed, frame):
    ledger = InMemoryBooks(
        frame, accounts=[account(1, currency=DOLLAR)], rates=[rate(1, 31, 2)]
    )
    with_rate_df = with_day_rate(skewed, ledger.accounts, ledger.rates, [jan(1)])
    assert sum(row.reduced_cource or 0 for row in with_rate_df.collect()) == 2 * 30_001
    assert get_physical_plan(with_rate_df).count("skew=true") == 2


def test_join_as_of_does_not_broadcast_versions_exploded_over_years(spark, frame):
    facts_df = spark.range(10**9).selectExpr(
        "id AS account_rk", "date_from_unix_date(int(id)) AS day"
    )
    versions_df = frame(schemas.ACCOUNTS, account(1, ends=9000))
    for num_days, expect_broadcast in [(31, True), (3650, False)]:
        months = get_month_starts(Period(jan(1), jan(num_days)))
        plan = get_physical_plan(
            join_as_of(facts_df, versions_df, ACCOUNT_VERSIONS, "day", months)
        )
        assert ("Broadcast" in plan) == expect_broadcast


def test_form_101_scans_postings_once_without_forcing_broadcast(books):
    plan = get_physical_plan(books.form_101(MONTH))
    assert len(re.findall(r"FileScan parquet \[oper_date", plan)) == 1
    assert "Broadcast" not in plan and "SinglePartition" not in plan


def test_form_101_shuffles_daily_account_rows_twice(books):
    shuffles = find_downstream_shuffles(
        get_physical_plan(books.account_totals(MONTH)), "FileScan parquet [oper_date"
    )
    shuffle_keys = [re.findall(r"(\w+)#", shuffle) for shuffle in shuffles]
    assert shuffle_keys == [["oper_date", "account_rk"], ["account_rk"]]


def test_daily_balances_has_no_shuffle_sort_or_join_after_explode(books):
    downstream, _, upstream = get_physical_plan(books.daily_balances(MONTH)).partition(
        "Generate explode"
    )
    assert "Window" in upstream and not re.search("Exchange|Sort|Join", downstream)


def test_fill_turnover_shuffles_a_month_of_aggregates_once(warehouse, books):
    with written_plans() as plans:
        stored_df = fill_turnover(warehouse, books, MONTH)
    shuffles = find_downstream_shuffles(plans[0], "FileScan parquet [oper_date")
    assert [re.findall(r"(\w+)#", shuffle) for shuffle in shuffles] == [
        ["oper_date", "account_rk"]
    ]
    assert to_multiset(stored_df) == to_multiset(books.turnover(MONTH))


def test_date_filter_is_pushed_down_to_extract_scan(spark, data_root, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    data_dir = str(data_root / "sf0.001")
    with written_plans() as plans:
        turnover_day(spark, data_dir)
        balance_seed(spark, data_dir)
    filters = ["oper_date,09.01.2018", "on_date,31.12.2017", "oper_date,09.01.2018"]
    for plan, pushed_filter in zip(
        [*plans, get_physical_plan(day_book(spark, data_dir))], filters, strict=True
    ):
        assert re.search(rf"PushedFilters: \[[^]]*EqualTo\({pushed_filter}\)", plan)


def test_daily_turnover_prunes_postings_partitions(warehouse, frame):
    table = warehouse.table(schemas.POSTINGS)
    table.replace(frame(schemas.POSTINGS, debit(1, 9, 1), debit(1, 10, 1)))
    plan = get_physical_plan(compute_daily_totals(table.read(), [jan(9)]))
    assert re.search(r"PartitionFilters: \[[^]]*2018-01-09", plan)


def test_date_partition_is_read_by_fewest_tasks_for_its_size(
    spark, warehouse, monkeypatch
):
    postings_df = spark.range(4000, numPartitions=4).selectExpr(
        "date_add(DATE '2018-01-01', int(if(id = 0, 0, 1 + id % 3))) AS oper_date",
        "id AS debet_account_rk",
    )
    table = warehouse.table(schemas.POSTINGS)
    table.replace(table.draft(postings_df, slice_count=4, bulk=True))
    monkeypatch.setattr(tables, "OWN_SCAN_BYTES", 1)
    month_df = WarehouseLedger(warehouse).postings_on(MONTH)
    assert to_multiset(month_df) == to_multiset(table.read())
    assert sorted(count_rows_per_partition(month_df)) == [1, 1333, 1333, 1333]
    monkeypatch.setattr(tables, "TASK_BYTES", 1000)
    assert (
        max(count_rows_per_partition(WarehouseLedger(warehouse).postings_on(MONTH)))
        < 1333
    )


def test_top_per_group_applies_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_per_group(skewed, "account_rk", "id", 10))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_small_upsert_does_not_shuffle_large_target_table(spark, frame):
    target_df = spark.range(10**10).selectExpr("id AS k", "id AS v")
    plan = get_physical_plan(
        upsert(target_df, frame("k bigint, v bigint", (1, 2)), ["k"])
    )
    assert "hashpartitioning" not in plan
