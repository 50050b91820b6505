"""Access to the tables and logs of all warehouse layers under one root directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

from tallyhouse import schemas
from tallyhouse.schemas import COUNT, DATE, TEXT, TableSpec
from tallyhouse.session import map_concurrently
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.journal import Clock, EventLog, utc_now
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import Table

LOG_DETAIL_COLUMNS = {"rows_written": COUNT}
AUDIT_DETAIL_COLUMNS = {
    "table_name": TEXT,
    "load_date": DATE,
    "column_name": TEXT,
    "row_count": COUNT,
    "null_count": COUNT,
}


class Warehouse:
    """A catalog of the tables under `root`, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str, clock: Clock = utc_now) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.now = clock
        self.log = EventLog(spark, f"{self.root}/log/logt", LOG_DETAIL_COLUMNS, clock)
        self.audit = EventLog(
            spark, f"{self.root}/log/load_audit", AUDIT_DETAIL_COLUMNS, clock
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared directory for one-off runs."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`. It reads as empty until the first write."""
        return Table(self.spark, f"{self.root}/{spec.layer}/{spec.name}", spec)

    def open(self, name: str) -> Table:
        """Open an existing table by its `layer.name`, using its stored schema."""
        layer, _, table_name = name.partition(".")
        version = self.table(TableSpec(layer, table_name, {})).current()
        if version.number == 0:
            raise LookupError(f"there is no table {name} in {self.root}")
        return self.table(
            TableSpec(layer, table_name, version.columns, sliced_by=version.sliced_by)
        )

    def table_names(self) -> list[str]:
        """List existing tables as `layer.name`, excluding the two event logs."""
        fs = HadoopFileSystem(self.spark, self.root)
        specs = (
            TableSpec(layer.name, table.name, {})
            for layer in fs.entries(self.root)
            for table in fs.entries(f"{self.root}/{layer.name}")
            if table.is_folder
        )
        return [str(spec) for spec in specs if self.table(spec).exists()]

    def row_counts(self, specs: Sequence[TableSpec]) -> dict[TableSpec, int]:
        """Return the row count of each given table."""
        counts = map_concurrently(
            self.spark, lambda spec: self.table(spec).read().count(), specs
        )
        return dict(zip(specs, counts))

    def create_tables(
        self, specs: Iterable[TableSpec] = schemas.DETAIL_TABLES + schemas.MART_TABLES
    ) -> None:
        """Create the log and the given tables if they do not exist."""
        self.log.create()
        for spec in specs:
            self.table(spec).create()

    def reset_detail(self) -> None:
        """Truncate the detail tables and the derived turnover mart before a full reload."""
        started_at = self.now()
        for spec in (*schemas.DETAIL_TABLES, schemas.TURNOVER_MART):
            self.table(spec).truncate()
        self.log.record(started_at, "reset_detail")
