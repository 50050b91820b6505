"""Helpers for comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect(config={"memory_limit": "6GB", "temp_directory": ""})
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB and return all rows."""
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows (in any order) match; return the row count."""
    connection = connect_duckdb(data_dir)
    connection.register("spark_result", actual_df.toArrow())
    connection.execute("CREATE TABLE actual AS FROM spark_result")
    connection.execute(f"CREATE TABLE wanted AS {sql}")

    def get_schema(table: str) -> dict[str, str]:
        return {
            row[0]: row[1] for row in connection.execute(f"DESCRIBE {table}").fetchall()
        }

    schema_diff = get_schema("actual").items() ^ get_schema("wanted").items()
    assert not schema_diff, f"columns differ: {sorted(schema_diff)}"
    float_columns = [
        name for name, sql_type in get_schema("actual").items() if sql_type == "DOUBLE"
    ]
    exact_columns = ", ".join(
        f'"{name}"' for name in actual_df.columns if name not in float_columns
    )

    def sample_extra_rows(left: str, right: str) -> list[tuple]:
        diff_sql = f"SELECT {exact_columns} FROM {left} EXCEPT ALL SELECT {exact_columns} FROM {right}"
        return connection.execute(f"FROM ({diff_sql}) ORDER BY ALL LIMIT 3").fetchall()

    unexpected = sample_extra_rows("actual", "wanted")
    missing = sample_extra_rows("wanted", "actual")
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"
    for name in float_columns:
        actual, expected = (
            pa.table(
                connection.sql(
                    f"SELECT {name} FROM {table} ORDER BY {exact_columns}, {name}"
                )
            )[0]
            for table in ("actual", "wanted")
        )
        np.testing.assert_allclose(actual.to_numpy(), expected.to_numpy(), rtol=1e-9)
    return connection.execute("SELECT count(*) FROM actual").fetchall()[0][0]
