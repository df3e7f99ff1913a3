"""Distributed prefix sums for sequences too large for one task.

A plain window sorts all rows of a key in a single task. Here the caller splits each sequence into
chunks using ``CHUNK_COLUMN``, which must be non-decreasing in the sort order. Chunk totals are
accumulated first to give one offset row per chunk. Each chunk is then summed independently,
starting from its offset. A key whose ``CHUNK_COLUMN`` is always null is processed as one chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmart.operators.frames import union_all, filter_not_null
from mealmart.sources.workspace import materialize

CHUNK_COLUMN = "chunk"

# Keys with at least this many rows are worth splitting. A key outside the largest MAX_HOT_KEYS
# keys can hold at most 1 / MAX_HOT_KEYS of the rows.
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 10_000


def add_exclusive_prefix_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    num_partitions: int | None = None,
    **values: Column,
) -> DataFrame:
    """Add the sum of each value over the key's preceding rows, or 0 for its first row.

    Input already partitioned by key and chunk into ``num_partitions`` is not reshuffled.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    offset_window = (
        Window.partitionBy(*keys).orderBy(CHUNK_COLUMN).rowsBetween(*preceding_frame)
    )
    chunk_window = (
        Window.partitionBy(*keys, CHUNK_COLUMN)
        .orderBy("is_row", *order_by)
        .rowsBetween(*preceding_frame)
    )
    data_rows = rows.withColumns({**values, "is_row": F.lit(True)})
    chunk_offsets = (
        filter_not_null(data_rows, CHUNK_COLUMN)
        .groupBy(*keys, CHUNK_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in values))
        .withColumns({name: F.sum(name).over(offset_window) for name in values})
        .withColumn("is_row", F.lit(False))
    )
    if num_partitions:
        chunk_offsets = chunk_offsets.repartition(num_partitions, *keys, CHUNK_COLUMN)
    return (
        union_all([data_rows, chunk_offsets])
        .withColumns(
            {name: F.zeroifnull(F.sum(name).over(chunk_window)) for name in values}
        )
        .where("is_row")
        .drop("is_row", CHUNK_COLUMN)
    )


def find_hot_keys(rows: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` of the most frequent keys with at least ``min_rows`` rows."""
    counts = rows.groupBy(key).count().where(F.col("count") >= min_rows)
    return counts.orderBy(F.desc("count"), key).limit(MAX_HOT_KEYS).select(key)


def chunk_hot_keys(rows: DataFrame, hot_keys: DataFrame, chunk: Column) -> DataFrame:
    """Set ``CHUNK_COLUMN`` to ``chunk`` for keys from :func:`find_hot_keys`, otherwise to null."""
    flagged = rows.join(
        F.broadcast(hot_keys.withColumn("is_hot", F.lit(True))),
        hot_keys.columns,
        "left",
    )
    return flagged.withColumn(CHUNK_COLUMN, F.when(F.col("is_hot"), chunk)).drop(
        "is_hot"
    )


def chunk_by_range(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into balanced chunks when ``order_by`` has no natural bucket size.

    Range boundaries are sampled, so the result is materialized to keep chunk ids stable.
    """
    chunked = rows.repartitionByRange(*order_by).withColumn(
        CHUNK_COLUMN, F.spark_partition_id()
    )
    return materialize(chunked, "ranges")
