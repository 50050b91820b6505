"""Tests for streaming jobs, including recovery from a crash during the second micro-batch."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import schemas
from tallyhouse.functions.accounts import PASSIVE
from tallyhouse.loads import feeds
from tallyhouse.sources.extracts import get_extract_columns, stream_extracts
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.streaming import keyed, live, matching, postings
from tallyhouse.streaming.batches import MicroBatch
from tests.rows import SimulatedCrash, to_multiset, jan
from tests.small_books import DOLLAR, InMemoryBooks, account, opening, rate

POSTING_BATCHES = (
    [("09.01.2018", 2, 1, 10, 10, jan(10)), ("09.01.2018", None, 1, 5, 5, jan(10))],
    [("09.01.2018", 2, 1, 10, 10, jan(20)), ("31.02.2018", 2, 1, 5, 5, jan(10))],
    [("31.12.2017", 1, 2, None, 1, jan(20))],
)


@pytest.fixture
def arriving(spark, frame, tmp_path):
    """Return a factory that builds a file stream with one micro-batch per list of rows."""

    def build_stream(spec, *batches):
        source_dir = tmp_path / spec.name
        source_dir.mkdir()
        for batch_id, rows in enumerate(batches):
            path = source_dir / f"{batch_id}.parquet"
            pq.write_table(frame(get_extract_columns(spec), *rows).toArrow(), path)
            os.utime(path, (batch_id, batch_id))
        return stream_extracts(spark, str(source_dir), spec, files_per_batch=1)

    return build_stream


@pytest.fixture
def run_with_restart(monkeypatch):
    """Return a runner that crashes a query after its second batch's first commit and restarts it."""
    original_create_text = HadoopFileSystem.create_text
    crashed_paths = []

    def create_text_then_crash(fs, path, text):
        original_create_text(fs, path, text)
        if '"batch": 1}' in text and not crashed_paths:
            crashed_paths.append(path)
            raise SimulatedCrash("stopped on purpose")

    def run(start_query):
        monkeypatch.setattr(HadoopFileSystem, "create_text", create_text_then_crash)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_ingest_stores_quarantines_and_counts_exactly_once(
    warehouse, arriving, run_with_restart
):
    stream = arriving(schemas.POSTINGS, *POSTING_BATCHES)
    run_with_restart(lambda: postings.ingest_postings(warehouse, stream))
    assert to_multiset(warehouse.table(postings.INGEST_COUNTS).read()) == to_multiset(
        [(jan(10), 3, 1, 1, 1, 0, 1), (jan(20), 2, 0, 0, 2, 2, 20)]
    )
    stored_df = warehouse.table(schemas.POSTINGS).read()
    assert to_multiset(stored_df, "oper_date") == {(jan(9),): 2, (jan(0),): 1}
    quarantine_df = warehouse.table(feeds.POSTINGS.quarantine_table).read()
    assert to_multiset(quarantine_df, "oper_date", "reason") == to_multiset(
        [("31.02.2018", "date: oper_date")]
    )


def test_backdated_postings_aggregate_by_operation_date(
    warehouse, frame, arriving, run_with_restart
):
    books = InMemoryBooks(
        frame, accounts=[account(1, currency=DOLLAR)], rates=[rate(1, 31, 3)]
    )
    stream = arriving(schemas.POSTINGS, *POSTING_BATCHES)
    run_with_restart(
        lambda: postings.maintain_turnover(
            warehouse, stream, books.accounts, books.rates
        )
    )
    assert to_multiset(postings.LIVE_TURNOVER.read(warehouse)) == to_multiset(
        [
            (jan(9), 1, 20, 60, None, None),
            (jan(9), 2, None, None, 20, 20),
            (jan(0), 1, None, None, None, None),
            (jan(0), 2, 1, 1, None, None),
        ]
    )


def test_live_balances_cover_known_accounts_only(
    warehouse, frame, arriving, run_with_restart
):
    account_versions = [account(1), account(1, 40, 50, PASSIVE), account(3)]
    books = InMemoryBooks(frame, accounts=account_versions, snapshots=[opening(1, 100)])
    stream = arriving(schemas.POSTINGS, *POSTING_BATCHES)
    run_with_restart(
        lambda: postings.maintain_live_balances(
            warehouse, stream, books.accounts, books.snapshots, jan(0)
        )
    )
    assert to_multiset(postings.LIVE_BALANCES.read(warehouse)) == to_multiset(
        [(1, 80, 2, jan(9)), (3, 0, 0, None)]
    )


def test_late_conflict_falls_back_to_older_balance(
    warehouse, arriving, run_with_restart
):
    def make_balance_row(account_rk, amount, load_day):
        return "31.12.2017", account_rk, 34, amount, jan(load_day)

    stream = arriving(
        schemas.BALANCES,
        [
            make_balance_row(1, 12, 11),
            make_balance_row(2, None, 11),
            make_balance_row(3, 30, 1),
        ],
        [
            make_balance_row(1, 10, 1),
            make_balance_row(1, 13, 11),
            make_balance_row(2, 20, 1),
            make_balance_row(3, None, 1),
        ],
        [make_balance_row(1, 12, 11)],
    )
    run_with_restart(lambda: keyed.upsert_balances(warehouse, stream))
    assert to_multiset(keyed.CURRENT_BALANCES.read(warehouse)) == to_multiset(
        [(jan(0), 1, 34, 10, jan(1)), (jan(0), 2, 34, None, jan(11))]
    )


def test_dedupe_keeps_lowest_row_number_even_if_it_arrives_late(
    warehouse, arriving, run_with_restart
):
    def make_client_row(row_no, client_rk, address):
        return {"row_no": row_no, "client_rk": client_rk, "address": address}

    stream = arriving(
        schemas.CLIENTS,
        [make_client_row(5, 1, "b"), make_client_row(6, None, "c")],
        [make_client_row(2, 1, None), make_client_row(9, None, "d")],
    )
    run_with_restart(lambda: keyed.dedupe_clients(warehouse, stream))
    deduplicated_df = keyed.UNIQUE_CLIENTS.read(warehouse)
    assert to_multiset(
        deduplicated_df, "row_no", "address", "rows_seen"
    ) == to_multiset([(2, None, 2), (6, "c", 2)])


def test_continuity_alerts_are_raised_once_regardless_of_arrival_order(
    warehouse, arriving, run_with_restart
):
    stream = arriving(
        schemas.DAILY_SUMS,
        [(1, jan(2), 40, 60)],
        [
            (1, jan(1), 0, 50),
            (1, jan(3), 61, 70),
            (1, jan(4), 71, None),
            (1, jan(5), 1, 1),
        ],
        [
            (1, jan(1), 9, 50),
            (1, jan(1), 0, 40),
            (1, jan(1), 0, 55),
            (None, jan(2), 1, 1),
        ],
    )
    run_with_restart(lambda: matching.raise_continuity_alerts(warehouse, stream))
    alerts_df = warehouse.table(matching.CONTINUITY_ALERTS).read()
    assert to_multiset(alerts_df, "effective_date", "difference") == to_multiset(
        [(jan(2), -10), (jan(2), -15), (jan(3), 1), (jan(4), 1)]
    )


def test_holidays_stay_unmatched_until_their_deal_arrives(
    warehouse, arriving, run_with_restart
):
    def make_version(deal_rk, **extra_fields):
        return {"deal_rk": deal_rk, "effective_from_date": jan(1), **extra_fields}

    deals_stream = arriving(
        schemas.DEALS,
        [make_version(1, client_rk=7)],
        [make_version(2), make_version(1, client_rk=7), make_version(4)],
    )
    holidays_stream = arriving(
        schemas.HOLIDAYS,
        [make_version(2), make_version(3)],
        [make_version(1), make_version(None)],
    )
    run_with_restart(
        lambda: matching.match_holidays(warehouse, deals_stream, holidays_stream)
    )
    assert to_multiset(
        matching.get_holiday_match_status(warehouse), "deal_rk", "client_rk", "matched"
    ) == to_multiset([(1, 7, True), (2, None, True), (3, None, False)])


def test_append_raises_after_checkpoint_loss(warehouse, frame):
    table = warehouse.table(schemas.POSTINGS)
    df = frame(schemas.POSTINGS)
    table.set_marks(MicroBatch(df, "ingest", "first checkpoint", 4).marks)
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        MicroBatch(df, "ingest", "second checkpoint", 0).append(table, df)


def rows_written(warehouse) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(warehouse.root).rglob("*.parquet")
    )


@pytest.mark.parametrize(
    "name", ["clients", "balances", "turnover", "live", "holidays"]
)
def test_small_batch_does_not_rewrite_large_state(
    spark, warehouse, frame, arriving, name
):
    books = InMemoryBooks(frame, accounts=map(account, range(2000)))
    effective_from = {"effective_from_date": jan(1)}
    posting_source = schemas.POSTINGS, lambda key, n: (
        "09.01.2018",
        key,
        key,
        n,
        n,
        jan(10),
    )
    (spec, make_row), start_query, *extra_args = {
        "clients": (
            (schemas.CLIENTS, lambda key, n: {"row_no": n, "client_rk": key}),
            keyed.dedupe_clients,
        ),
        "balances": (
            (schemas.BALANCES, lambda key, n: ("31.12.2017", key, 34, n, jan(n))),
            keyed.upsert_balances,
        ),
        "turnover": (
            posting_source,
            postings.maintain_turnover,
            books.accounts,
            books.rates,
        ),
        "live": (
            posting_source,
            postings.maintain_live_balances,
            books.accounts,
            books.snapshots,
            jan(0),
        ),
        "holidays": (
            (
                schemas.DEALS,
                lambda key, n: {"deal_rk": key, "deal_sum": n, **effective_from},
            ),
            matching.match_holidays,
            arriving(schemas.HOLIDAYS),
        ),
    }[name]
    source_dir = f"{warehouse.root}-arrivals"
    cumulative_counts = []
    for batch_size in (2000, 20):
        batch_df = frame(
            get_extract_columns(spec),
            *(make_row(key, batch_size) for key in range(batch_size)),
        )
        batch_df.write.parquet(source_dir, mode="append")
        start_query(
            warehouse, stream_extracts(spark, source_dir, spec, 100), *extra_args
        ).awaitTermination()
        cumulative_counts.append(rows_written(warehouse))
    assert (
        cumulative_counts[0] >= 2000
        and cumulative_counts[1] - cumulative_counts[0] == 20
    )


def test_deltas_are_compacted_before_full_table_compaction(
    warehouse, frame, monkeypatch
):
    monkeypatch.setattr(live, "MAX_PARTS", 2)
    clients, row_counts = keyed.UNIQUE_CLIENTS, []
    table = clients.stored(warehouse)
    schema = "row_no bigint, client_rk bigint, rows_seen bigint"
    clients.open(warehouse, frame(schema, *((key, key, 1) for key in range(3))), {})
    for batch_id, key in enumerate([0, 0, 1, 7]):
        batch_df = frame(schema, (-batch_id, key, 1))
        clients.add(
            warehouse, MicroBatch(batch_df, "clients", "checkpoint", batch_id), batch_df
        )
        row_counts.append(
            (table.read([live.SETTLED]).count(), table.read([live.RECENT]).count())
        )
    assert row_counts == [(3, 1), (3, 1), (3, 2), (4, 0)]
    assert to_multiset(
        clients.read(warehouse), "client_rk", "row_no", "rows_seen"
    ) == to_multiset([(0, -1, 3), (1, -2, 2), (2, 2, 1), (7, -3, 1)])
