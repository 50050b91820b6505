"""Tests for JDBC reads and writes against an embedded in-memory database."""

from __future__ import annotations

import pytest

from tallyhouse import schemas
from tallyhouse.sources.jdbc import Connection, UnknownConnectionError
from tests.rows import to_multiset, jan


@pytest.fixture
def database(spark, settings):
    options = {"url": Connection.embedded(spark).options["url"], "numPartitions": "3"}
    settings(
        {f"spark.tallyhouse.jdbc.core.{name}": value for name, value in options.items()}
    )
    return Connection.named(spark, "core")


def test_read_returns_each_row_once_for_any_partition_column(database, frame):
    initial_df = frame(schemas.DAILY_SUMS, (2**62, jan(1), "9999999999999999.99", None))
    appended_df = frame(
        schemas.DAILY_SUMS, (None, None, 0, "-0.01"), *[(-5, jan(30), 1, 2)] * 2
    )
    database.replace(appended_df, "sums")
    database.replace(initial_df, "sums")
    database.append(appended_df, "sums")
    for partition_column in (None, "account_rk", "effective_date"):
        assert to_multiset(database.read("sums", partition_column)) == to_multiset(
            initial_df
        ) + to_multiset(appended_df)
    assert database.read("sums", "effective_date").rdd.getNumPartitions() == 3


def test_partitioned_read_handles_empty_table(database, frame):
    database.replace(frame(schemas.DAILY_SUMS), "sums")
    assert database.read("sums", "account_rk").isEmpty()


def test_unknown_connection_error_names_missing_config_key(spark):
    with pytest.raises(
        UnknownConnectionError, match="spark.tallyhouse.jdbc.absent.url"
    ):
        Connection.named(spark, "absent")


def test_connection_repr_hides_password(spark):
    # Dummy password, used only in this test.
    assert "not-a-real-one" not in repr(
        Connection(spark, {"password": "not-a-real-one"})
    )
