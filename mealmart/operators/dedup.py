"""Deduplicate rows by key.

Each operator is an aggregate, so duplicates of a hot key are combined map-side before the shuffle,
and the result does not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.operators.frames import filter_not_null
from mealmart.schemas import ARRIVAL_ORDER


def deduplicate_by_key(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Keep the first row per non-null ``key``, ordered by the other columns with nulls last.

    ``aggregates`` are computed over all rows of the key and added as columns.
    """
    value_cols = [name for name in df.columns if name != key]
    sort_key = ", ".join(f"`{name}` IS NULL, `{name}`" for name in value_cols)
    return (
        filter_not_null(df, key)
        .groupBy(key)
        .agg(
            F.expr(f"min(struct({sort_key})) AS kept"),
            *(column.alias(name) for name, column in aggregates.items()),
        )
        .select(key, *(f"kept.`{name}`" for name in value_cols), *aggregates)
    )


def get_first_record_per_order(records: DataFrame) -> DataFrame:
    """Return the first record to arrive for each order, with all its columns."""
    first = F.min(arrival_order_struct(records)).alias("record")
    return records.groupBy("order_id").agg(first).select("order_id", "record.*")


def get_latest_record_per_order(records: DataFrame) -> DataFrame:
    """Return the latest record to arrive for each order, with all its columns."""
    latest = F.max(arrival_order_struct(records)).alias("record")
    return records.groupBy("order_id").agg(latest).select("order_id", "record.*")


def arrival_order_struct(records: DataFrame) -> Column:
    """Return a struct of all columns except ``order_id`` that sorts in arrival order."""
    value_cols = [
        name for name in records.columns if name not in (*ARRIVAL_ORDER, "order_id")
    ]
    return F.struct(*ARRIVAL_ORDER, *value_cols)
