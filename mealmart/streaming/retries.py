"""Deduplicate producer retries in the stream using bounded state."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealmart.functions import times
from mealmart.operators.dedup import arrival_order_struct
from mealmart.operators.frames import union_all
from mealmart.schemas import ORDER_DDL
from mealmart.session import run_concurrently
from mealmart.sources.batch_table import BatchTable
from mealmart.streaming.archive import run_over_archive
from mealmart.streaming.job import Batch, StreamJob
from mealmart.streaming.state import BatchStateTable

DEDUP_INACTIVITY_GAP = timedelta(minutes=10)

_EMITTED_RECORD_SCHEMA = (
    "shard_id string, sequence_number bigint, arrival_ts timestamp_ntz"
)


class RetryDeduplicator(StreamJob):
    """Emits a record only if its order ID was not seen within the preceding ``quiet_period``.

    The state holds only the IDs seen within the last quiet period. This differs from Spark's
    ``dropDuplicatesWithinWatermark``, which measures expiry from an ID's first record rather than
    its last, and evicts state only between batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        checkpoint: str,
        quiet_period: timedelta = DEDUP_INACTIVITY_GAP,
    ) -> None:
        super().__init__(spark, target, checkpoint)
        self._quiet_period = quiet_period
        self._table = BatchTable(spark, target)
        self._recent = BatchStateTable(
            spark,
            f"{checkpoint}/recent_ids",
            "order_id bigint, last_heard timestamp_ntz",
        )

    def process(self, batch: Batch) -> None:
        # In a time bucket one quiet period long, only an order's first record can be emitted.
        time_bucket = times.period_number(
            F.col("arrival_ts"), self._quiet_period
        ).alias("span")
        batch_activity = batch.rows.groupBy("order_id", time_bucket).agg(
            F.min(arrival_order_struct(batch.rows)).alias("first"),
            F.max("arrival_ts").alias("last_heard"),
        )
        activity = batch.cache(union_all([batch_activity, self._recent.before(batch)]))

        gap = times.interval(self._quiet_period)
        previous_arrival = F.lag("last_heard").over(
            Window.partitionBy("order_id").orderBy("last_heard")
        )
        deduplicated = (
            activity.withColumn("muted_until", previous_arrival + gap)
            .where(
                "first IS NOT NULL AND coalesce(first.arrival_ts > muted_until, true)"
            )
            .select("order_id", "first.*")
        )
        max_arrival = activity.select(F.max("last_heard")).scalar()
        recent_ids = activity.where(F.col("last_heard") + gap >= max_arrival).select(
            "order_id", "last_heard"
        )
        run_concurrently(
            self.spark,
            [
                partial(self._table.append, deduplicated, batch.key),
                partial(self._recent.save, batch, recent_ids),
            ],
        )

    def read(self) -> DataFrame:
        return self._table.read(f"{_EMITTED_RECORD_SCHEMA}, {ORDER_DDL}")


def run_stream_dedup_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the record log, dropping records within ten minutes of their order's previous one."""
    return run_over_archive(RetryDeduplicator, spark, data_dir)
