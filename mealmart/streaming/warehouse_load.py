"""Append a stream of orders to a relational warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mealmart.functions import payloads
from mealmart.schemas import ORDERS
from mealmart.sources.batch_table import BatchTable
from mealmart.sources.inputs import Inputs
from mealmart.sources.warehouse import WarehouseTable
from mealmart.sources.workspace import materialize, new_output_path, get_shared_folder
from mealmart.streaming.job import TRIGGER_INTERVAL, Batch, start_query

# Spark config keys with this prefix are the JDBC options of the default warehouse.
WAREHOUSE_CONFIG_PREFIX = "spark.mealmart.warehouse."


class WarehouseLoad:
    """Appends batches of orders to a warehouse table; invalid rows go to ``quarantine_table``."""

    def __init__(self, table: WarehouseTable, quarantine_table: BatchTable) -> None:
        self._table = table.create_if_missing()
        self._set_aside = quarantine_table

    def start(
        self,
        orders: DataFrame,
        checkpoint: str,
        trigger_interval: timedelta | None = TRIGGER_INTERVAL,
    ) -> StreamingQuery:
        """Start appending the ``orders`` stream; with no trigger interval, stop once caught up."""
        return start_query(orders, self.process, checkpoint, trigger_interval)

    def process(self, batch: Batch) -> None:
        orders = batch.cache(batch.rows)
        status_too_long = F.coalesce(
            payloads.is_status_too_long(F.col("order_status")), F.lit(False)
        )
        is_invalid = F.isnull("order_id") | status_too_long
        self._set_aside.append(orders.where(is_invalid), batch.key)
        self._table.append(orders.where(~is_invalid), batch.key)


def build_embedded_jdbc_options(spark: SparkSession) -> dict[str, str]:
    """Build JDBC options for a new in-memory Derby database, reachable only in local mode."""
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return {"url": f"jdbc:derby:memory:mealmart_{uuid.uuid4().hex};create=true"}


@contextmanager
def chosen_database(
    spark: SparkSession, options: Mapping[str, str] | None
) -> Iterator[Mapping[str, str]]:
    """Yield the JDBC ``options``, falling back to the ``spark.mealmart.warehouse.*`` config.

    If neither is set, yield options for an embedded database that is dropped on exit.
    """
    if configured_options := options or _get_warehouse_options(spark):
        yield configured_options
        return
    embedded_options = build_embedded_jdbc_options(spark)
    try:
        yield embedded_options
    finally:
        # Derby raises an exception to signal that the database was dropped successfully.
        with suppress(Py4JJavaError):
            drop_url = embedded_options["url"].replace(";create=", ";drop=")
            spark._jvm.java.sql.DriverManager.getConnection(drop_url)


def run_warehouse_append(
    spark: SparkSession,
    data_dir: str,
    options: Mapping[str, str] | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Stream the fact table into a warehouse table, and read that table back.

    The first batch is processed twice to simulate a replay after a crash, but is written only
    once. See :func:`chosen_database` for how the database is selected.
    """
    root = new_output_path(spark, "warehouse-load")
    with chosen_database(spark, options) as jdbc_options:
        table = WarehouseTable(
            spark, table_name or f"orders_{uuid.uuid4().hex[:12]}", jdbc_options
        )
        loader = WarehouseLoad(table, BatchTable(spark, f"{root}/set_aside"))

        def process_with_replay(batch: Batch) -> None:
            loader.process(batch)
            if batch.number == 0:
                loader.process(batch)

        orders = _stream_in_batches(Inputs(spark, data_dir))
        start_query(
            orders, process_with_replay, f"{root}/checkpoint", None
        ).awaitTermination()
        return materialize(table.read(), "warehouse-rows")


def _get_warehouse_options(spark: SparkSession) -> dict[str, str]:
    return {
        key.removeprefix(WAREHOUSE_CONFIG_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(WAREHOUSE_CONFIG_PREFIX)
    }


def _stream_in_batches(inputs: Inputs) -> DataFrame:
    """Read the fact table as a stream of at least two batches, each up to one file per core."""
    spark = inputs.spark
    parallelism = spark.sparkContext.defaultParallelism
    path = inputs.location(ORDERS.name).path
    if len(inputs.orders.inputFiles()) <= parallelism:
        path = (get_shared_folder(spark).temporary_child("order-files") / "orders").path
        inputs.orders.repartition(2 * parallelism).write.parquet(path)
    reader = spark.readStream.schema(ORDERS.schema).option(
        "maxFilesPerTrigger", parallelism
    )
    return reader.parquet(path)
