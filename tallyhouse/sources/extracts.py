"""Parquet extracts: raw tables stored as `<folder>/<table>.parquet`.

A feed's extract contains all of its deliveries, identified by `load_date`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse import schemas
from tallyhouse.schemas import DATE, TEXT, TableSpec, to_ddl

DELIVERED_TABLES = (*schemas.DETAIL_TABLES, schemas.DEALS, schemas.PRODUCTS)


def get_extract_columns(table: TableSpec) -> dict[str, str]:
    """Return the schema of a table's extract. Bank feed extracts store source dates as strings."""
    columns = dict(table.columns)
    if table in schemas.DETAIL_TABLES:
        columns = {
            name: TEXT if sql_type == DATE else sql_type
            for name, sql_type in columns.items()
            if name not in schemas.LEDGER_ANNOTATIONS
        }
    return {**columns, "load_date": DATE} if table in DELIVERED_TABLES else columns


def read_extract(
    spark: SparkSession, folder: str, table: TableSpec, suffix: str = ""
) -> DataFrame:
    """Read a table's extract, or an additional extract whose name ends in `suffix`."""
    path = f"{folder}/{table.name}{suffix}.parquet"
    return spark.read.schema(to_ddl(get_extract_columns(table))).parquet(path)


def stream_extracts(
    spark: SparkSession, folder: str, table: TableSpec, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in `folder`, using the table's extract schema."""
    reader = spark.readStream.schema(to_ddl(get_extract_columns(table)))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def collect_load_dates(extract_df: DataFrame) -> list[date]:
    """Return a feed's distinct load dates in ascending order."""
    return sorted(row[0] for row in extract_df.select("load_date").distinct().collect())


def get_latest_delivery(extract_df: DataFrame) -> DataFrame:
    """Return the rows with the latest load date."""
    return extract_df.filter(
        col("load_date") == extract_df.select(F.max("load_date")).scalar()
    )


def split_first_delivery(extract_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an extract into its first delivery and all later deliveries."""
    is_first = col("load_date") == lit(extract_df.select(F.min("load_date")).first()[0])
    return extract_df.filter(is_first), extract_df.filter(~is_first)
