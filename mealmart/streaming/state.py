"""State that a streaming job persists between micro-batches.

Per-order state is kept in Spark's state store; see :func:`get_first_records`. The small amount of
cross-order state, such as a clock or pending deadlines, is stored as Parquet in the checkpoint
directory. A batch reads only the previous batch's snapshot, so a replay sees exactly the same state
as the first attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.operators.dedup import arrival_order_struct
from mealmart.operators.frames import create_empty_df
from mealmart.sources.folders import Folder
from mealmart.streaming.job import Batch

BATCH_TIME_COLUMN = "batch_time"
RETAINED_BATCHES = 100


def with_batch_time(orders: DataFrame) -> DataFrame:
    """Add the batch start timestamp to streaming rows; Spark reuses the same value on replay."""
    return orders.withColumn(BATCH_TIME_COLUMN, F.current_timestamp())


def single_batch_time(condition: Column) -> Column:
    """Aggregate to the batch time shared by all rows matching ``condition``, otherwise null."""
    batch_time = F.when(condition, F.col(BATCH_TIME_COLUMN))
    return F.when(F.min(batch_time) == F.max(batch_time), F.min(batch_time))


def is_current_batch(timestamp_column: str) -> Column:
    """Return whether ``timestamp_column`` equals the current batch's timestamp."""
    return F.col(timestamp_column) == F.current_timestamp()


def get_first_records(orders: DataFrame) -> DataFrame:
    """Return each order's first record, emitted once by the first batch containing the order.

    ``dropDuplicates`` would keep an arbitrary record from the batch and shuffle every duplicate of
    a hot key to one task. An aggregation keeps the earliest record and combines duplicates before
    the shuffle. The query must run in update mode.
    """
    return (
        with_batch_time(orders)
        .groupBy("order_id")
        .agg(
            F.min(arrival_order_struct(orders)).alias("first"),
            single_batch_time(F.lit(True)).alias("seen"),
        )
        .where(is_current_batch("seen"))
        .select("order_id", "first.*")
    )


class BatchStateTable:
    """A small state table where each batch writes a full snapshot for the next batch to read."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._folder = Folder(spark, path)
        self._schema = schema
        self._written: dict[int, Folder] = {}

    def before(self, batch: Batch) -> DataFrame:
        """Read the snapshot saved by the previous batch."""
        spark = batch.rows.sparkSession
        if batch.number == 0:
            return create_empty_df(spark, self._schema)
        return spark.read.schema(self._schema).parquet(
            self._part(batch.number - 1).path
        )

    def has(self, batch: Batch) -> bool:
        """Return whether a snapshot exists for the batch."""
        return self._part(batch.number).exists()

    def save(self, batch: Batch, df: DataFrame) -> None:
        """Write the batch's snapshot and delete this run's expired ones, which no replay needs."""
        snapshot_dir = self._part(batch.number)
        if not snapshot_dir.exists():
            with snapshot_dir.draft() as staging_dir:
                df.write.parquet(staging_dir.path)
            self._written[batch.number] = snapshot_dir
        if expired_dir := self._written.pop(batch.number - RETAINED_BATCHES, None):
            expired_dir.discard()

    def _part(self, batch_id: int) -> Folder:
        return self._folder / f"{batch_id:010d}"
