"""Read and write database tables over named JDBC connections defined in the Spark config.

For example, connection `core` is configured by `spark.tallyhouse.jdbc.core.<option>`: `url`, plus
any other Spark JDBC option, such as `user`, `password` or `numPartitions`.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

SETTING_PREFIX = "spark.tallyhouse.jdbc"

# `numPartitions` also caps the number of concurrent database connections per job.
DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}


class UnknownConnectionError(LookupError):
    """Raised when no URL is configured for a connection name."""


@dataclass(frozen=True)
class Connection:
    """A database connection. `options` is excluded from the repr as it may contain a password."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> Connection:
        """Return the connection configured under `name` in the session config."""
        prefix = f"{SETTING_PREFIX}.{name}."
        options = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if "url" not in options:
            raise UnknownConnectionError(f"set {prefix}url to use connection '{name}'")
        return cls(spark, {**DEFAULT_OPTIONS, **options})

    @classmethod
    def embedded(cls, spark: SparkSession) -> Connection:
        """Return an in-memory Derby connection for local mode; other processes cannot access it."""
        java_system = getattr(spark._jvm, "java.lang.System")
        if java_system.getProperty("derby.stream.error.file") is None:
            java_system.setProperty("derby.stream.error.file", os.devnull)
        return cls(
            spark,
            {**DEFAULT_OPTIONS, "url": "jdbc:derby:memory:tallyhouse;create=true"},
        )

    def replace(self, df: DataFrame, table: str) -> None:
        """Drop and recreate the database table with the rows of `df`."""
        self._write(df, table, "overwrite", rows_kept=0)

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to an existing database table, which must have no concurrent writers."""
        self._write(df, table, "append", rows_kept=self.count(table))

    def count(self, table: str) -> int:
        """Return the table's row count, pushing the aggregation down to the database."""
        return int(
            self.read(f"(SELECT count(*) AS row_total FROM {table}) counted").first()[0]
        )

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, optionally range-partitioned on the numeric or date column `split_by`.

        The outer ranges are unbounded and the first includes nulls, so each row is read once.
        """
        reader = self.spark.read.format("jdbc").options(**self.options, dbtable=table)
        if split_by is None:
            return reader.load()
        column = self._quoted(split_by)
        bounds_query = f"(SELECT min({column}) AS low, max({column}) AS high FROM {table}) extremes"
        low, high = self.read(bounds_query).first()
        if low == high:
            return reader.load()
        return reader.load(
            partitionColumn=split_by, lowerBound=str(low), upperBound=str(high)
        )

    def _write(self, df: DataFrame, table: str, mode: str, rows_kept: int) -> None:
        """Write `df` and verify the table's row count.

        Tasks commit independently, so a task retried after its commit would write duplicates.
        """
        df.write.format("jdbc").options(**self.options, dbtable=table).mode(mode).save()
        actual = self.count(table)
        expected = rows_kept + df.count()
        if actual != expected:
            raise RuntimeError(
                f"{table} has {actual} rows instead of {expected}; replace it anew"
            )

    def _quoted(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.options["url"]).quoteIdentifier(column)
