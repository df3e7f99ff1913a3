"""Read the input tables in a data directory with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mealmart.schemas import (
    CUSTOMERS,
    DATED_LINE_SCHEMA,
    HELD_ORDER_SCHEMA,
    LINE_SCHEMA,
    MART_TABLES,
    ORDERS,
    RECORD_SCHEMA,
    RESTAURANTS,
    RIDERS,
    Table,
)
from mealmart.sources.csv_files import read_lines
from mealmart.sources.folders import Folder

RECORD_LOG = "order_records"
RELAY_LOG = "relay_records"
HELD_ORDERS = "reviewed_orders"
RESTAURANT_EXPORTS = "restaurant_exports"
# Pass this prefix plus a name instead of a directory to read from that catalog namespace.
NAMESPACE_PREFIX = "namespace:"

# A table with this many bytes per core has enough row groups to use every core.
_ROW_GROUP_BYTES = 32 << 20
_MIN_TASK_BYTES = 128 << 10


class Inputs:
    """Reader for the mart tables and the record log, each stored as ``<name>.parquet``.

    A catalog namespace (see ``NAMESPACE_PREFIX``) provides only the four mart tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, data_dir)
        is_namespace = self._folder.path.startswith(NAMESPACE_PREFIX)
        self._namespace = (
            self._folder.path.removeprefix(NAMESPACE_PREFIX) if is_namespace else None
        )

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS)

    @property
    def orders_to_rewrite(self) -> DataFrame:
        """The fact table, repartitioned if it has too few splits to use the available cores."""
        return self._spread(self.orders, ORDERS.name)

    @property
    def held_orders(self) -> DataFrame:
        """The orders held for abuse review, which are in neither the log nor the fact table."""
        return self._read(HELD_ORDERS, HELD_ORDER_SCHEMA)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    @property
    def restaurants(self) -> DataFrame:
        return self.table(RESTAURANTS)

    @property
    def riders(self) -> DataFrame:
        return self.table(RIDERS)

    @property
    def records(self) -> DataFrame:
        return self._read(RECORD_LOG, RECORD_SCHEMA)

    @property
    def records_to_decode(self) -> DataFrame:
        """The record log, repartitioned if it has too few splits to use the available cores."""
        return self._spread(self.records, RECORD_LOG, "sequence_number")

    @property
    def relayed_records(self) -> DataFrame:
        """The records written to the same log by a second producer."""
        return self._read(RELAY_LOG, RECORD_SCHEMA)

    @property
    def restaurant_exports(self) -> DataFrame:
        """The lines of all historical restaurant exports, each with its ``export_date``."""
        lines = self._read(RESTAURANT_EXPORTS, DATED_LINE_SCHEMA)
        return self._spread(lines, RESTAURANT_EXPORTS, "line_no")

    def table(self, table: Table) -> DataFrame:
        return self._read(table.name, table.schema)

    def export(self, dimension: Table) -> DataFrame:
        """Read a dimension's export as numbered lines.

        The export is the file ``<export>.csv``, a directory ``<export>`` of CSV files, or a table
        ``<export>.parquet`` that already holds one row per line.
        """
        for csv_location in (
            self._child(f"{dimension.export}.csv"),
            self._child(dimension.export),
        ):
            if csv_location.exists():
                return read_lines(self.spark, csv_location.path)
        return self._spread(
            self._read(dimension.export, LINE_SCHEMA), dimension.export, "line_no"
        )

    def location(self, name: str) -> Folder:
        """Return the location of table ``name``, either a Parquet file or a directory."""
        return self._child(f"{name}.parquet")

    def _child(self, name: str) -> Folder:
        if self._namespace:
            raise ValueError(
                f"this job needs a data folder with {name}, not a namespace"
            )
        return self._folder / name

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if self._namespace and name in (table.name for table in MART_TABLES):
            self.spark.catalog.refreshTable(f"`{self._namespace}`.{name}")
            return self.spark.table(f"`{self._namespace}`.{name}").select(
                schema.fieldNames()
            )
        return self.spark.read.schema(schema).parquet(self.location(name).path)

    def _spread(self, df: DataFrame, name: str, *partition_cols: str) -> DataFrame:
        """Repartition a table with too few input splits before expensive per-row processing.

        A large table already has enough splits and is returned unchanged, without a shuffle.
        """
        if self._namespace:
            return df
        cores = self.spark.sparkContext.defaultParallelism
        size_bytes = self.location(name).size()
        num_tasks = min(cores, size_bytes // _MIN_TASK_BYTES)
        if (
            size_bytes < cores * _ROW_GROUP_BYTES
            and self.location(name).file_count() < num_tasks
        ):
            return df.repartition(num_tasks, *partition_cols)
        return df
