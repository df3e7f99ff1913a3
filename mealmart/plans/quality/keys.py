"""Check the mart's primary and foreign keys, which its tables declare but cannot enforce."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.operators.frames import union_all, filter_not_null
from mealmart.operators.joins import join_lookup
from mealmart.operators.neighbours import find_adjacent_pairs
from mealmart.schemas import DIMENSIONS, MART_TABLES, Table
from mealmart.session import run_concurrently
from mealmart.sources.inputs import Inputs
from mealmart.sources.workspace import materialize

# Ids are compared within blocks of 2^16, then 2^32 and 2^48, limiting each sort to 65,536 rows.
_ID_BLOCK_BITS = (16, 32, 48)


def primary_key_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Return null and duplicate primary keys. ``distinct_rows`` above 1 means the rows conflict.

    Counts are computed on the key column alone; full rows are compared only for violating keys.
    """
    duplicate_keys = (
        filter_not_null(rows, table.key).groupBy(table.key).count().where("count > 1")
    )
    flagged = join_lookup(rows, materialize(duplicate_keys, "repeated-keys"), table.key)
    return (
        flagged.where(F.isnull(table.key) | F.isnotnull("count"))
        .groupBy(table.columns)
        .count()
        .groupBy(F.col(table.key).alias("key_value"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .select(F.lit(table.name).alias("table_name"), "*")
    )


def foreign_key_orphans(
    orders: DataFrame, dimension_rows: DataFrame, key: str
) -> DataFrame:
    """Return the orders whose non-null ``key`` has no matching dimension row."""
    references = filter_not_null(orders, key).select("order_id", "order_date", key)
    return join_lookup(
        references, dimension_rows.select(key).distinct(), key, "anti"
    ).select(
        "order_id",
        "order_date",
        F.lit(key).alias("key_column"),
        F.col(key).alias("missing_id"),
    )


def order_id_gaps(orders: DataFrame) -> DataFrame:
    """Return the ranges of missing ids between the minimum and maximum order id."""
    block_columns = {
        f"block_{bits}": F.shiftright("order_id", bits) for bits in _ID_BLOCK_BITS
    }
    ids = filter_not_null(orders, "order_id").withColumns(block_columns)
    gap_size = F.col("gap_end").cast("decimal(20,0)") - F.col("gap_start") + 1
    return (
        find_adjacent_pairs(ids, [], F.col("order_id"), list(block_columns))
        .selectExpr("earlier + 1 AS gap_start", "later - 1 AS gap_end")
        .where("gap_start <= gap_end")
        .withColumn("missing_ids", gap_size.cast("decimal(20,0)"))
    )


def run_primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys in all four mart tables."""
    inputs = Inputs(spark, data_dir)
    checks = [
        partial(primary_key_violations, inputs.table(table), table)
        for table in MART_TABLES
    ]
    return union_all(run_concurrently(spark, checks))


def run_foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose customer, restaurant or rider is missing from its dimension."""
    inputs = Inputs(spark, data_dir)
    orders = inputs.orders
    return union_all(
        foreign_key_orphans(orders, inputs.table(dimension), dimension.key)
        for dimension in DIMENSIONS
    )


def run_order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the order id sequence to help trace lost batches and dropped orders."""
    return order_id_gaps(Inputs(spark, data_dir).orders)
