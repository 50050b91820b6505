"""Infer schemas for CSV files and load them into staging tables.

Spark's built-in inference would parse monetary amounts as doubles and strip leading zeros from
codes. Here a column is numeric only if every value converts without losing a digit.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from itertools import chain

from pyspark.sql import DataFrame

from tallyhouse.functions import quoted
from tallyhouse.functions.text import matches
from tallyhouse.schemas import TEXT, TableSpec
from tallyhouse.session import map_concurrently, create_summary_df
from tallyhouse.sources.csv import WESTERN, read_csv
from tallyhouse.sources.files import FileEntry, HadoopFileSystem
from tallyhouse.sources.warehouse import Warehouse

# At most 18 integer digits and no leading zero, so account numbers and codes like 007 stay strings.
NUMBER_PATTERN = "-?(?:0|[1-9][0-9]{0,17})(?:[.][0-9]+)?"
MAX_DECIMAL_DIGITS = 38

PROFILE_SCHEMA = (
    "table_name string, column_name string, inferred_type string, value_count bigint, "
    "max_length int"
)


@dataclass(frozen=True)
class ColumnProfile:
    """Summary statistics of a string column, used to infer its type."""

    column_name: str
    value_count: int
    max_length: int
    all_numbers: bool
    whole_digits: int
    decimals: int

    @property
    def inferred_type(self) -> str:
        """The logical type: 'integer', 'decimal' or 'text'."""
        if not self.all_numbers:
            return "text"
        return "decimal" if self.decimals else "integer"

    @property
    def sql_type(self) -> str:
        """The storage type. Numbers exceeding Spark's decimal precision are stored as strings."""
        precision = self.whole_digits + self.decimals
        if not self.all_numbers or precision > MAX_DECIMAL_DIGITS:
            return TEXT
        return f"decimal({precision},{self.decimals})" if self.decimals else "bigint"


def _profile_expr(column: str) -> str:
    point_position = f"instr({column}, '.')"
    integer_length = (
        f"if({point_position} > 0, {point_position} - 1, octet_length({column}))"
    )
    return f"""struct(
        count({column}),
        coalesce(max(length({column})), 0),
        coalesce(every({matches(column, NUMBER_PATTERN)}), false),
        coalesce(max({integer_length} - if(startswith({column}, '-'), 1, 0)), 0),
        coalesce(max(if({point_position} > 0, octet_length({column}) - {point_position}, 0)), 0)
    ) AS {column}"""


def profile_columns(raw_df: DataFrame) -> list[ColumnProfile]:
    """Profile every column over all rows, in a single aggregation."""
    stats = raw_df.selectExpr(
        *(_profile_expr(quoted(name)) for name in raw_df.columns)
    ).first()
    return [ColumnProfile(name, *values) for name, values in zip(raw_df.columns, stats)]


def stage_with_inferred_schema(
    warehouse: Warehouse,
    table_name: str,
    path: str,
    separator: str,
    fallback_encoding: str = WESTERN,
) -> list[ColumnProfile]:
    """Recreate a staging table from CSVs with headers, lowercasing names and inferring types."""
    started_at = warehouse.now()
    raw_df = read_csv(
        warehouse.spark, path, separator=separator, fallback=fallback_encoding
    )
    raw_df = raw_df.toDF(*(column.lower() for column in raw_df.columns))
    profiles = profile_columns(raw_df)
    spec = TableSpec(
        "stage",
        table_name,
        {profile.column_name: profile.sql_type for profile in profiles},
    )
    written = warehouse.table(spec).replace(raw_df)
    warehouse.log.record(
        started_at, f"stage_{table_name}", rows_written=written.row_count
    )
    for profile in profiles:
        if profile.all_numbers and profile.sql_type == TEXT:
            warehouse.log.record(
                started_at, f"stage_{table_name} {profile.column_name} stored as text"
            )
    return profiles


def stage_folder(
    warehouse: Warehouse, folder: str, separator: str, fallback_encoding: str = WESTERN
) -> DataFrame:
    """Stage each CSV file or subfolder as a table of the same name and return column profiles."""

    def stage_entry(entry: FileEntry) -> list[dict[str, object]]:
        table_name = entry.name.removesuffix(".csv")
        path = f"{folder}/{entry.name}"
        return [
            {
                "table_name": table_name,
                "inferred_type": profile.inferred_type,
                **asdict(profile),
            }
            for profile in stage_with_inferred_schema(
                warehouse, table_name, path, separator, fallback_encoding
            )
        ]

    entries = HadoopFileSystem(warehouse.spark, folder).entries(folder)
    feed_entries = [
        entry for entry in entries if entry.is_folder or entry.name.endswith(".csv")
    ]
    profile_rows = chain.from_iterable(
        map_concurrently(warehouse.spark, stage_entry, feed_entries)
    )
    return create_summary_df(warehouse.spark, profile_rows, PROFILE_SCHEMA)
