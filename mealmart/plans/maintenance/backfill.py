"""Backfill orders missing from the fact table because of late records or lost batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealmart.plans.log.reprocess import extract_logged_orders
from mealmart.schemas import ORDERS
from mealmart.sources.batch_table import BatchTable
from mealmart.sources.inputs import Inputs
from mealmart.sources.workspace import new_output_path


def backfill(fact_table: BatchTable, records: DataFrame) -> DataFrame:
    """Insert logged orders whose ids are missing from the fact table, and return the new rows.

    Existing rows are not modified. The insert is atomic, so a rerun creates no duplicates.
    """
    batch_key = fact_table.insert_missing(
        extract_logged_orders(records).select(ORDERS.columns), "order_id"
    )
    return fact_table.read(ORDERS.schema, batch_key)


def run_backfill_missing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing orders from the log into a copy of the fact table."""
    inputs = Inputs(spark, data_dir)
    fact_table = BatchTable(spark, new_output_path(spark, "backfilled-facts"))
    fact_table.append(inputs.orders, "copy")
    return backfill(fact_table, inputs.records_to_decode)
