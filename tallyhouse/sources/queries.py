"""Queries that write or export a directory of Parquet extracts and read the result back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.books import ExtractLedger
from tallyhouse.defaults import MIRROR_APPEND_FROM, MONTH, RUN_DATE
from tallyhouse.functions.dates import Period, literal
from tallyhouse.loads import feeds
from tallyhouse.loads.screening import compute_loaded_rows
from tallyhouse.operators.merge import union_all
from tallyhouse.session import map_concurrently
from tallyhouse.sources.csv import csv_writer
from tallyhouse.sources.extracts import read_extract, split_first_delivery
from tallyhouse.sources.jdbc import Connection, UnknownConnectionError
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.warehouse import Warehouse


def provisioned_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the copied source tables, rerun the creation, and return their row counts."""
    warehouse = Warehouse.scratch(spark)
    specs = schemas.COPIED_TABLES

    def load_table(spec: schemas.TableSpec) -> None:
        warehouse.table(spec).append(read_extract(spark, data_dir, spec))

    warehouse.create_tables(specs)
    map_concurrently(spark, load_table, specs)
    warehouse.create_tables(specs)
    return union_all(
        warehouse.open(name)
        .read()
        .selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name in warehouse.table_names()
    )


def restarted_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first deal delivery, truncate the table, then append the later deliveries."""
    table = Warehouse.scratch(spark).table(schemas.DEALS)
    first_df, later_df = split_first_delivery(
        read_extract(spark, data_dir, schemas.DEALS)
    )
    table.append(first_df)
    table.truncate()
    table.append(later_df)
    return table.read()


def accumulated_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first deal delivery, then append the later deliveries without deduplicating."""
    table = Warehouse.scratch(spark).table(schemas.DEALS)
    for batch_df in split_first_delivery(read_extract(spark, data_dir, schemas.DEALS)):
        table.append(batch_df)
    return table.read()


def reloaded_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deal table, then overwrite it with its own rows, dropping exact duplicates."""
    table = Warehouse.scratch(spark).table(schemas.DEALS)
    table.replace(read_extract(spark, data_dir, schemas.DEALS))
    table.replace(table.read().distinct())
    return table.read()


def corrected_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first balance delivery, then upsert all later corrections."""
    table = Warehouse.scratch(spark).table(schemas.BALANCES)
    for batch_df in split_first_delivery(
        read_extract(spark, data_dir, schemas.BALANCES)
    ):
        table.upsert(compute_loaded_rows(batch_df, feeds.BALANCES))
    return table.read()


def restated_postings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load postings as of `run_date`, then refresh only the reporting month's partitions."""
    table = Warehouse.scratch(spark).table(schemas.POSTINGS)
    period = Period.reported_on(run_date)
    table.replace(ExtractLedger(spark, data_dir, {feeds.POSTINGS: run_date}).postings)
    current_df = ExtractLedger(spark, data_dir).postings
    table.replace_slices(current_df.filter(period.holds("oper_date")), period)
    return table.read()


def stored_period_book(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Write all postings and read back one period, pruning all other partitions."""
    table = Warehouse.scratch(spark).table(schemas.POSTINGS)
    table.replace(ExtractLedger(spark, data_dir).postings)
    return table.read(period)


def exported_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all postings to CSV and return the non-header lines in a `line` column."""
    postings_df = ExtractLedger(spark, data_dir).postings
    output_dir = new_scratch_path(spark, "postings")
    csv_writer(postings_df).save(output_dir)
    return (
        spark.read.text(output_dir)
        .toDF("line")
        .filter(f"line <> '{','.join(postings_df.columns)}'")
    )


def jdbc_roundtrip(
    spark: SparkSession,
    data_dir: str,
    connection: str = "mirror",
    append_from: date = MIRROR_APPEND_FROM,
) -> DataFrame:
    """Write historical daily sums to a database, append the remaining rows, and read them back.

    In local mode, falls back to an in-memory database if the connection is not configured.
    """
    try:
        database = Connection.named(spark, connection)
    except UnknownConnectionError:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise
        database = Connection.embedded(spark)
    table_name = schemas.DAILY_SUMS.name
    daily_sums_df = read_extract(spark, data_dir, schemas.DAILY_SUMS)
    is_historical = f"effective_date < {literal(append_from)}"
    database.replace(daily_sums_df.filter(is_historical), table_name)
    database.append(daily_sums_df.filter(f"({is_historical}) IS NOT TRUE"), table_name)
    return database.read(table_name, split_by="effective_date")
