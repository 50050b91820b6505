"""Discover a feed's CSV deliveries in an input directory.

Dated deliveries are stored as any number of files in `<input_dir>/<feed>/load_date=yyyy-MM-dd/`.
A feed may instead be a single file, `<input_dir>/<feed>.csv`, dated by its modification time.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from tallyhouse.sources.files import FileEntry, HadoopFileSystem

FOLDER_PREFIX = "load_date="


@dataclass(frozen=True, order=True)
class Delivery:
    """A feed's files for one load date. `fingerprint` changes when any file is redelivered."""

    load_date: date
    path: str
    fingerprint: str


def _compute_fingerprint(files: list[FileEntry]) -> str:
    manifest = "\n".join(f"{file.name} {file.size} {file.modified}" for file in files)
    return hashlib.sha256(manifest.encode()).hexdigest()[:16]


def find_deliveries(
    spark: SparkSession, input_dir: str, feed_name: str
) -> list[Delivery]:
    """Return the feed's deliveries, oldest first."""
    fs = HadoopFileSystem(spark, input_dir)
    if not fs.exists(input_dir):
        raise FileNotFoundError(f"the input folder {input_dir} does not exist")
    feed_path = f"{input_dir}/{feed_name}"
    deliveries = []
    for entry in fs.entries(feed_path):
        path = f"{feed_path}/{entry.name}"
        if not (entry.is_folder and entry.name.startswith(FOLDER_PREFIX)):
            raise ValueError(f"{path} is not a folder named {FOLDER_PREFIX}yyyy-MM-dd")
        load_date = date.fromisoformat(entry.name.removeprefix(FOLDER_PREFIX))
        if part_files := fs.entries(path):
            deliveries.append(
                Delivery(load_date, path, _compute_fingerprint(part_files))
            )
    if csv_entries := fs.entries(f"{feed_path}.csv"):
        if deliveries:
            raise ValueError(
                f"{feed_name} came both as a single file and in dated folders"
            )
        mtime = datetime.fromtimestamp(csv_entries[-1].modified / 1000, timezone.utc)
        deliveries.append(
            Delivery(
                mtime.date(), f"{feed_path}.csv", _compute_fingerprint(csv_entries)
            )
        )
    return sorted(deliveries)
