"""Test that larger inputs increase the task count rather than the task size, without affecting results."""

from __future__ import annotations

import re

import pytest

from tallyhouse import schemas
from tallyhouse.books import WarehouseLedger
from tallyhouse.defaults import MONTH, RUN_DATE
from tallyhouse.loads import feeds
from tallyhouse.loads.bank import load_feed
from tallyhouse.marts import jobs
from tallyhouse.operators import sizing
from tests.plans import written_plans
from tests.rows import to_multiset, deliver, jan
from tests.small_books import EXTERNAL_ACCOUNT, account


def test_large_input_file_is_staged_in_small_splits(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "SPLIT_BYTES", 10_000)
    account_keys = range(1000, 3000)
    deliver(
        tmp_path / "inbox",
        feeds.POSTINGS,
        jan(32),
        *(f"09-01-2018;9;{k};1;1" for k in account_keys),
    )
    postings_feed, *_ = feeds.with_date_masks({feeds.POSTINGS.name: "dd-MM-yyyy"})
    load_feed(warehouse, postings_feed, str(tmp_path / "inbox"))
    staged_df = warehouse.table(postings_feed.stage_table).read()
    assert max(to_multiset(staged_df.selectExpr("input_file_name()")).values()) < 500
    stored_df = warehouse.table(schemas.POSTINGS).read()
    assert to_multiset(stored_df, "oper_date", "debet_account_rk") == to_multiset(
        (jan(9), key) for key in account_keys
    )


def test_mart_shuffle_partitions_scale_with_input_size(
    spark, warehouse, frame, settings, monkeypatch
):
    settings({sizing.SHUFFLE_PARTITIONS_CONF: "2"})
    monkeypatch.setattr(sizing, "PARTITION_BYTES", 20_000)
    warehouse.table(schemas.ACCOUNTS).replace(frame(schemas.ACCOUNTS, account(1)))
    jobs.seed_balances(warehouse, WarehouseLedger(warehouse), MONTH.eve)

    def measure_shuffle_partitions(posting_count: int) -> list[int]:
        postings_df = spark.range(1, posting_count + 1, numPartitions=1).selectExpr(
            "DATE '2018-01-09' AS oper_date",
            f"{-EXTERNAL_ACCOUNT} AS credit_account_rk",
            "id AS debet_account_rk",
            "if(id = 1, 5, hash(id)) AS debet_amount",
        )
        warehouse.table(schemas.POSTINGS).replace(postings_df)
        ledger = WarehouseLedger(warehouse)
        with written_plans() as plans:
            turnover_df = jobs.fill_turnover(warehouse, ledger, MONTH)
            balances_df = jobs.fill_balances(warehouse, ledger, MONTH)
            report_df = jobs.fill_form_101(warehouse, ledger, RUN_DATE)
        assert turnover_df.count() == posting_count + 1
        assert to_multiset(balances_df, "balance_out") == {(0,): 8, (5,): 23}
        assert to_multiset(report_df, "balance_out_total") == {(5,): 1}
        counts_per_plan = (
            re.findall(r"account_rk#\d+L, (\d+)\), ENSURE", plan) for plan in plans
        )
        return [min(map(int, counts)) for counts in counts_per_plan if counts]

    assert measure_shuffle_partitions(10) == [2, 2, 2]
    turnover_partitions, balance_partitions, report_partitions = (
        measure_shuffle_partitions(40_000)
    )
    assert min(turnover_partitions, balance_partitions, report_partitions) >= 8
    assert spark.conf.get(sizing.SHUFFLE_PARTITIONS_CONF) == "2"


@pytest.mark.parametrize(("chosen", "split", "merged"), [("1g", 32, 16), ("8m", 8, 8)])
def test_partition_size_configs_are_only_lowered_and_are_restored_on_exit(
    spark, settings, chosen, split, merged
):
    conf_keys = sizing.MAX_PARTITION_BYTES_CONF, sizing.ADVISORY_PARTITION_SIZE_CONF
    settings(dict.fromkeys(conf_keys, chosen))
    with sizing.limit_split_size(spark), sizing.scale_shuffle_partitions(
        spark.range(1)
    ):
        assert [int(spark.conf.get(key)) for key in conf_keys] == [
            split << 20,
            merged << 20,
        ]
    assert [spark.conf.get(key) for key in conf_keys] == [chosen, chosen]


def test_estimate_input_bytes_ignores_sources_of_unknown_size(spark):
    sized_df = spark.range(1000)
    unsized_df = spark.createDataFrame([(1,)], "id bigint")
    assert (
        sizing.estimate_input_bytes(sized_df.join(unsized_df, "id"))
        == sizing.estimate_input_bytes(sized_df)
        == 8000
    )
