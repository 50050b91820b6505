"""Export marts to CSV and import an edited Form 101."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.functions.dates import ISO_FORMAT, parse_date
from tallyhouse.operators.ordering import add_global_row_number
from tallyhouse.schemas import DATE, TEXT, TableSpec
from tallyhouse.sources.csv import csv_writer, read_csv, write_report_file
from tallyhouse.sources.warehouse import Warehouse

# Maximum lengths of the report's text columns; longer values are truncated on import.
LABEL_WIDTHS = {"chapter": 1, "ledger_account": 5, "characteristic": 1}

STAGED_FORM_101 = TableSpec(
    "stage", schemas.FORM_101.name, dict.fromkeys(schemas.FORM_101.columns, TEXT)
)


def export_path(warehouse: Warehouse) -> str:
    """Return the path of the Form 101 export within the warehouse."""
    return f"{warehouse.root}/exports/{schemas.FORM_101.name}.csv"


def export_form_101(warehouse: Warehouse, path: str) -> None:
    """Export the Form 101 table to the file at `path`, overwriting any previous export."""
    started_at = warehouse.now()
    report_df = warehouse.table(schemas.FORM_101).read()
    write_report_file(report_df, path, order_by=list(schemas.FORM_101_LABELS))
    warehouse.log.record(
        started_at, f"extract_{schemas.FORM_101}", rows_written=report_df.count()
    )


def _import_column_expr(name: str, sql_type: str) -> str:
    if sql_type == TEXT:
        return f"substr({name}, 1, {LABEL_WIDTHS[name]}) AS {name}"
    parse_expr = (
        parse_date(name, ISO_FORMAT)
        if sql_type == DATE
        else f"try_cast({name} AS {sql_type})"
    )
    error_expr = f"raise_error(concat('unreadable {name}: ', {name}))"
    return f"if({name} IS NULL, NULL, coalesce({parse_expr}, {error_expr})) AS {name}"


def import_form_101(warehouse: Warehouse, path: str) -> DataFrame:
    """Load an exported, possibly hand-edited report into `FORM_101_COPY`, and return its rows.

    Labels are truncated, figures are rounded to one decimal place, and rows are deduplicated.
    An unparseable date or figure fails the import and leaves the table unchanged. Totals and
    ledger numbers are not validated, since users are expected to edit them.
    """
    started_at = warehouse.now()
    raw_df = read_csv(warehouse.spark, path, STAGED_FORM_101.columns)
    staging_result = warehouse.table(STAGED_FORM_101).replace(raw_df)
    warehouse.log.record(
        started_at, f"import_{STAGED_FORM_101}", rows_written=staging_result.row_count
    )

    started_at = warehouse.now()
    spec = schemas.FORM_101_COPY
    typed_df = staging_result.rows.selectExpr(
        *(_import_column_expr(*column) for column in spec.columns.items())
    )
    result = warehouse.table(spec).replace(typed_df.distinct())
    warehouse.log.record(started_at, f"import_{spec}", rows_written=result.row_count)
    return result.rows


def export_statement(daily_sums: DataFrame, folder: str) -> DataFrame:
    """Export daily balances as CSV to a new folder, sorted by account and date, with `line_no`.

    The files are written in parallel; reading them in filename order preserves the global sort.
    """
    columns = list(schemas.DAILY_SUMS.columns)
    statement_df = add_global_row_number(
        daily_sums.select(*columns), columns, "line_no"
    )
    csv_writer(statement_df).save(folder)
    return statement_df
