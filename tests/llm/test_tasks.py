"""Tests for task memory usage and cleanup of worker memory and session settings."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from tallyhouse.llm import packets, tasks
from tallyhouse.llm.tasks import STORE_SETTINGS, map_batches, store
from tallyhouse.session import using_settings


def test_rebatching_holds_one_batch_in_memory_at_a_time():
    batch_size, n_processed = 100_000, 0
    chunks = (np.arange(start, start + 700) for start in range(0, 350_000, 700))
    tracemalloc.start()
    try:
        for batch in packets._rebatch_entries(chunks, batch_size):
            assert (batch[0], batch[-1]) == (
                n_processed,
                min(n_processed + batch_size, 350_000) - 1,
            )
            assert (batch[1:] > batch[:-1]).all()
            n_processed += len(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_processed == 350_000 and peak_bytes < 1.5 * 8 * batch_size


def test_map_batches_limits_batch_size_for_long_texts(spark):
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    sizes_df = map_batches(
        texts_df, lambda batches: ({"n": [b.nbytes]} for b in batches), "n long"
    )
    metrics = store(sizes_df, largest="max(n)", total="sum(n)").figures
    assert metrics["total"] >= 20_000_000 and metrics["largest"] < 5_000_000


def test_memory_is_released_after_each_group(monkeypatch):
    calls, group = [], pa.table({"n": [1]})
    monkeypatch.setattr(tasks, "release_memory", lambda: calls.append("release"))

    def process_group(table):
        calls.append("work")
        return {"n": table["n"]}

    assert tasks._apply_to_groups(process_group, group.schema, group) == group
    assert calls == ["work", "release"]


def test_overlapping_jobs_restore_session_settings(spark):
    def get_settings():
        return {name: spark.conf.get(name, None) for name in STORE_SETTINGS}

    original_settings = get_settings()
    first, second = (using_settings(spark, STORE_SETTINGS) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert get_settings() == STORE_SETTINGS
    assert get_settings() == original_settings
