"""SparkSession setup, config overrides and concurrency helpers."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6

# These only affect performance and housekeeping; all jobs are correct under Spark's defaults.
PREFERRED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to (number of jobs using the override, original value).
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**PREFERRED_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, which must not affect query results.

    Overrides are reference-counted: the last concurrent job to exit restores the original values.
    """
    with _overrides_lock:
        for key, value in settings.items():
            ref_count, original = _active_overrides.get((spark, key)) or (
                0,
                spark.conf.get(key, None),
            )
            spark.conf.set(key, value)
            _active_overrides[spark, key] = ref_count + 1, original
    try:
        yield
    finally:
        with _overrides_lock:
            for key in settings:
                ref_count, original = _active_overrides.pop((spark, key))
                if ref_count > 1:
                    _active_overrides[spark, key] = ref_count - 1, original
                elif original is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item in a thread pool and return the results in input order.

    Small independent jobs leave most executors idle when run sequentially. The threads
    inherit the caller's job group, so cancelling the group also cancels their jobs.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent zero-argument callables using `map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)


def create_summary_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
