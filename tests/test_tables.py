"""Tests for warehouse tables, the event log and the shared scratch directory."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse import schemas
from tallyhouse.schemas import TableSpec
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.scratch import get_shared_dir, snapshot
from tallyhouse.sources.tables import BULK_PARTITION_COUNT, MAX_WRITERS_CONFIG_KEY
from tallyhouse.sources.warehouse import Warehouse
from tests.plans import written_plans
from tests.rows import SimulatedCrash, to_multiset, jan, inject_crash_before

PARTITIONED_SPEC = TableSpec(
    "dm", "daily", {"day": "date", "k": "int", "v": "int"}, ("day", "k"), "day"
)
UNPARTITIONED_SPEC = TableSpec("dm", "plain", {"k": "int", "v": "int"}, ("k",))


def test_partition_overwrite_clears_empty_targets_and_preserves_other_partitions(
    warehouse, frame
):
    table = warehouse.table(PARTITIONED_SPEC)
    table.replace(
        frame(
            PARTITIONED_SPEC,
            (jan(1), 1, 1),
            (jan(2), 1, 2),
            (jan(3), 1, 3),
            (None, 1, 4),
        )
    )
    table.replace_slices(
        frame(PARTITIONED_SPEC, (jan(2), 9, 9), (None, 8, 8)), [jan(2), jan(3), None]
    )
    assert to_multiset(table.read()) == to_multiset(
        [(jan(1), 1, 1), (jan(2), 9, 9), (None, 8, 8)]
    )
    assert sorted(Path(directory).name for directory in table.unused_folders()) == [
        "day=2018-01-02",
        "day=2018-01-03",
        "day=__HIVE_DEFAULT_PARTITION__",
    ]


def test_bulk_write_uses_zstd_and_shuffles_only_for_high_partition_counts(
    warehouse, frame
):
    table = warehouse.table(PARTITIONED_SPEC)
    rows = [(jan(day), 1, day) for day in range(1, 32)]
    with written_plans() as plans:
        table.replace(
            table.draft(frame(PARTITIONED_SPEC, *rows), slice_count=31, bulk=True)
        )
        table.draft(frame(PARTITIONED_SPEC, *rows), slice_count=3650, bulk=True)
    assert ["Exchange" in plan for plan in plans] == [False, True]
    assert to_multiset(table.read()) == to_multiset(rows)
    assert all(file.endswith(".zstd.parquet") for file in table.read().inputFiles())


def test_bulk_write_never_lowers_or_overrides_max_concurrent_writers(
    warehouse, frame, settings
):
    table = warehouse.table(PARTITIONED_SPEC)
    rows = [(jan(day % 5), day, 0) for day in range(99)]
    table.draft(frame(PARTITIONED_SPEC, *rows), slice_count=5, bulk=True)
    assert int(warehouse.spark.conf.get(MAX_WRITERS_CONFIG_KEY)) > BULK_PARTITION_COUNT
    settings({MAX_WRITERS_CONFIG_KEY: "2"})
    write_result = table.draft(frame(PARTITIONED_SPEC, *rows), slice_count=5, bulk=True)
    assert warehouse.spark.conf.get(MAX_WRITERS_CONFIG_KEY) == "2" and to_multiset(
        write_result.rows
    ) == to_multiset(rows)


def test_value_duplicated_across_columns_is_stored_once_and_restored_on_read(
    warehouse, frame
):
    spec = schemas.BALANCE_MART
    large_amount = "9" * 21
    amounts = [
        ("1.25", "1.25"),
        (1, "1.0000000001"),
        (large_amount, None),
        (None, 2),
        (None, None),
    ]
    df = frame(spec, *((jan(1), key, 34, *pair) for key, pair in enumerate(amounts)))
    table = warehouse.table(spec)
    write_result = table.replace(table.draft(df, {"filled": "count(balance_out_rub)"}))
    assert (
        to_multiset(write_result.rows)
        == to_multiset(warehouse.open(str(spec)).read())
        == to_multiset(df)
    )
    assert write_result.rows.dtypes == table.read().dtypes == df.dtypes
    assert write_result.figures["filled"] == 3
    raw_df = warehouse.spark.read.parquet(write_result.folder).filter(
        "balance_out_rub IS NOT NULL"
    )
    assert to_multiset(raw_df, "account_rk") == to_multiset([(1,), (3,)])


def test_table_reads_files_written_with_and_without_column_deduplication(
    warehouse, frame
):
    no_dedup_spec = replace(schemas.POSTINGS, repeats={})
    rows = [(jan(1), 1, 2, 3, 3), (jan(1), 1, 2, 3, None)]
    for write_count, spec in enumerate(
        [no_dedup_spec, schemas.POSTINGS, no_dedup_spec], 1
    ):
        warehouse.table(spec).append(frame(spec, *rows))
        assert to_multiset(warehouse.table(spec).read()) == to_multiset(
            rows * write_count
        )


def test_partition_overwrite_rejects_rows_outside_target_partitions(warehouse, frame):
    table = warehouse.table(PARTITIONED_SPEC)
    with pytest.raises(ValueError, match="outside the slices"):
        table.replace_slices(frame(PARTITIONED_SPEC, (jan(1), 1, 1)), [jan(2)])
    assert table.read().isEmpty()


def test_upsert_rewrites_only_affected_partitions(warehouse, frame):
    table = warehouse.table(PARTITIONED_SPEC)
    table.upsert(
        frame(PARTITIONED_SPEC, (jan(1), 1, 1), (jan(2), 1, 2), (jan(2), 2, 2))
    )
    unaffected_files = table.read([jan(1)]).inputFiles()
    table.upsert(frame(PARTITIONED_SPEC, (jan(2), 1, None)))
    assert to_multiset(table.read()) == to_multiset(
        [(jan(1), 1, 1), (jan(2), 1, None), (jan(2), 2, 2)]
    )
    assert table.read([jan(1)]).inputFiles() == unaffected_files


def test_failed_or_interrupted_write_leaves_table_unchanged(
    warehouse, frame, monkeypatch
):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.replace(frame(UNPARTITIONED_SPEC, (1, 1), (2, 2)))
    with pytest.raises(Exception, match="task failed on purpose"):
        failing_expr = "if(k = 2, raise_error('task failed on purpose'), 0) AS v"
        table.replace(table.read().selectExpr("k", failing_expr))
    inject_crash_before(monkeypatch, HadoopFileSystem, "create_text", lambda *_: True)
    with pytest.raises(SimulatedCrash):
        table.append(frame(UNPARTITIONED_SPEC, (3, 3)))
    assert to_multiset(warehouse.table(UNPARTITIONED_SPEC).read()) == to_multiset(
        [(1, 1), (2, 2)]
    )


def test_reads_are_isolated_from_later_writes(warehouse, frame):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.replace(frame(UNPARTITIONED_SPEC, (1, 1)))
    original_df = table.read()
    warehouse.table(UNPARTITIONED_SPEC).replace(
        original_df.selectExpr("k", "v + 1 AS v")
    )
    assert (to_multiset(original_df), to_multiset(table.read())) == (
        to_multiset([(1, 1)]),
        to_multiset([(1, 2)]),
    )


def test_new_reader_resolves_latest_table_version(warehouse):
    writer = warehouse.table(UNPARTITIONED_SPEC)
    for version in range(1, 20):
        writer.set_marks({"count": version})
        assert warehouse.table(UNPARTITIONED_SPEC).mark("count") == version


def test_table_can_be_opened_by_name(warehouse, frame):
    warehouse.table(PARTITIONED_SPEC).replace(frame(PARTITIONED_SPEC, (jan(1), 1, 1)))
    assert warehouse.table_names() == ["dm.daily"]
    assert to_multiset(warehouse.open("dm.daily").read([jan(1)])) == to_multiset(
        [(jan(1), 1, 1)]
    )
    with pytest.raises(LookupError):
        warehouse.open("dm.absent")


def test_create_tables_is_idempotent_and_reset_preserves_schema_and_log(
    warehouse, frame
):
    warehouse.create_tables()
    balances = warehouse.table(schemas.BALANCES)
    balances.replace(
        frame(schemas.BALANCES, (jan(0), 1, 1, 5)), {"deliveries": ["first"]}
    )
    warehouse.log.record(warehouse.now(), "loaded")
    warehouse.create_tables()
    assert balances.read().count() == 1
    warehouse.reset_detail()
    assert balances.read().isEmpty() and balances.mark("deliveries") is None
    assert dict(balances.read().dtypes) == schemas.BALANCES.columns
    assert to_multiset(warehouse.log.read(), "event_name") == to_multiset(
        [("loaded",), ("reset_detail",)]
    )


def test_log_records_actual_start_and_end_times(spark, tmp_path):
    start_time = datetime(2018, 2, 1, 12)
    ticks = count()
    warehouse = Warehouse(
        spark, tmp_path, lambda: start_time + timedelta(microseconds=next(ticks))
    )
    warehouse.log.record(warehouse.now(), "step", rows_written=3)
    assert to_multiset(warehouse.log.read()) == to_multiset(
        [(start_time, start_time + timedelta(microseconds=1), "step", 3)]
    )


def test_snapshot_is_written_to_shared_dir_and_can_be_discarded(spark, frame):
    write_result = snapshot(
        frame(UNPARTITIONED_SPEC, (1, 2), (2, 3)), {"total": "sum(v)"}
    )
    assert write_result.folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert write_result.figures == {"row_count": 2, "total": 5}
    write_result.discard()
    assert not Path(write_result.folder).exists()


def test_shared_dir_must_be_configured_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
