"""Append-only event logs for job runs."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timezone
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import TEXT, to_ddl
from tallyhouse.sources.files import HadoopFileSystem

Clock = Callable[[], datetime]

EVENT_COLUMNS = {
    "execution_datetime": "timestamp_ntz",
    "event_datetime": "timestamp_ntz",
    "event_name": TEXT,
}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


class EventLog:
    """A table of events with start (`execution_datetime`) and end (`event_datetime`) times.

    Each append writes a new JSON Lines file from the driver. Jobs can therefore log concurrently,
    never modify earlier entries, and can still log when no executors are available.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        detail_columns: Mapping[str, str],
        clock: Clock,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._columns = {**EVENT_COLUMNS, **detail_columns}
        self._clock = clock
        self._files = HadoopFileSystem(spark, folder)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self._files.exists(self._folder):
            self.record_all(self._clock(), [])

    def record(self, started_at: datetime, event_name: str, **details: Any) -> None:
        """Append an event that began at `started_at`, using the current time as its end time."""
        self.record_all(started_at, [{"event_name": event_name, **details}])

    def record_all(
        self, started_at: datetime, events: Iterable[Mapping[str, Any]]
    ) -> None:
        """Atomically append a batch of events that share the same start and end times."""
        ended_at = max(started_at, self._clock())
        times = {
            "execution_datetime": started_at.isoformat(),
            "event_datetime": ended_at.isoformat(),
        }
        lines = "".join(
            json.dumps({**times, **event}, default=str) + "\n" for event in events
        )
        self._files.create_text(
            f"{self._folder}/{ended_at:%Y%m%dT%H%M%S}-{uuid4().hex}.json", lines
        )

    def read(self) -> DataFrame:
        """Read all logged events."""
        self.create()
        return self._spark.read.schema(to_ddl(self._columns)).json(
            self._folder, mode="FAILFAST"
        )
