"""Compact a fact table containing replayed batches: deduplicate orders and partition by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions.orders import order_day
from mealmart.operators.dedup import deduplicate_by_key
from mealmart.schemas import ORDERS
from mealmart.sources.inputs import Inputs
from mealmart.sources.versioned_table import VersionedTable, publish
from mealmart.sources.workspace import new_output_path


class RowCountError(RuntimeError):
    """Raised when the compacted table does not account for every input row."""


def one_row_per_order(orders: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the row that sorts first; ``source_rows`` counts rows per id."""
    return deduplicate_by_key(
        orders.select(ORDERS.columns), "order_id", source_rows=F.count("*")
    )


def compact(orders: DataFrame, target: str, quarantine_path: str) -> DataFrame:
    """Publish the compacted orders to ``target`` and rows with a null id to ``quarantine_path``.

    The written files replace an existing table only if their row counts reconcile with the input.
    """
    null_id_orders = publish(orders.where("order_id IS NULL"), quarantine_path)

    def check_row_counts(compacted: DataFrame) -> None:
        source_row_count = compacted.agg(F.zeroifnull(F.sum("source_rows"))).first()[0]
        actual_count = source_row_count + null_id_orders.count()
        expected_count = orders.count()
        if actual_count != expected_count:
            raise RowCountError(
                f"compaction accounts for {actual_count} of {expected_count} rows"
            )

    deduplicated = one_row_per_order(orders).withColumn("order_day", order_day())
    table = VersionedTable(orders.sparkSession, target, partition_by="order_day")
    return table.replace(deduplicated, check=check_row_counts).read()


def run_fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fact table deduplicated by order id and partitioned by day."""
    root = new_output_path(spark, "compacted-facts")
    compacted = compact(
        Inputs(spark, data_dir).orders, f"{root}/orders", f"{root}/without_id"
    )
    return compacted.drop("order_day")
