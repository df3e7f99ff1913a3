"""Track order delivery: measure pickup-to-drop-off time and alert on stuck orders."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions import times
from mealmart.functions.orders import is_delivered
from mealmart.operators import codec
from mealmart.operators.frames import union_all
from mealmart.operators.joins import join_lookup
from mealmart.schemas import ARRIVAL_ORDER, FINAL_STATUSES, ON_THE_WAY, OPEN_STATUSES
from mealmart.session import run_concurrently
from mealmart.sources.batch_table import BatchTable
from mealmart.streaming.archive import run_over_archive
from mealmart.streaming.job import Batch, StreamJob
from mealmart.streaming.state import (
    BatchStateTable,
    get_first_records,
    is_current_batch,
    single_batch_time,
    with_batch_time,
)

MAX_RIDE_DURATION = timedelta(hours=2)
ORDER_COMPLETION_TIMEOUT = timedelta(minutes=80)

_RIDE_SCHEMA = (
    "order_id bigint, rider_id bigint, "
    "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, road_seconds double"
)
_ALERT_SCHEMA = "order_id bigint, restaurant_id bigint, deadline_ts timestamp_ntz, last_status string"


class RideTimes(StreamJob):
    """Matches each order's first pickup record with its first drop-off record.

    Both are tracked in the state store. A ride is appended by the batch that completes the pair,
    if the drop-off arrived at most ``MAX_RIDE_DURATION`` after the pickup.
    """

    output_mode = "update"
    uses_state_store = True

    def transform(self, records: DataFrame) -> DataFrame:
        is_pickup = F.col("order_status") == ON_THE_WAY
        is_dropoff = is_delivered()
        return (
            with_batch_time(
                codec.select_valid_orders(records).where(is_pickup | is_dropoff)
            )
            .groupBy("order_id")
            .agg(
                F.min(F.when(is_pickup, F.col("arrival_ts"))).alias("pickup_ts"),
                F.min(F.when(is_dropoff, F.struct(*ARRIVAL_ORDER, "rider_id"))).alias(
                    "dropoff"
                ),
                single_batch_time(is_pickup).alias("pickup_seen"),
                single_batch_time(is_dropoff).alias("dropoff_seen"),
            )
            .where(is_current_batch("pickup_seen") | is_current_batch("dropoff_seen"))
            .withColumn("dropoff_ts", F.col("dropoff.arrival_ts"))
            .select("order_id", "dropoff.rider_id", "pickup_ts", "dropoff_ts")
        )

    def process(self, batch: Batch) -> None:
        duration_seconds = times.seconds_between(
            F.col("pickup_ts"), F.col("dropoff_ts")
        )
        rides = batch.rows.withColumn("road_seconds", duration_seconds)
        valid_rides = rides.where(
            F.col("road_seconds").between(0, MAX_RIDE_DURATION.total_seconds())
        )
        BatchTable(self.spark, self.target).append(valid_rides, batch.key)

    def read(self) -> DataFrame:
        return BatchTable(self.spark, self.target).read(_RIDE_SCHEMA)


class StuckOrderAlerts(StreamJob):
    """Alerts once per order that is first seen open and reaches no final status by its deadline.

    Deadlines are compared with the stream's latest arrival time, so an order with no further
    records still times out. Only orders that are not yet overdue stay pending between batches.
    """

    output_mode = "update"
    uses_state_store = True

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        checkpoint: str,
        time_to_finish: timedelta = ORDER_COMPLETION_TIMEOUT,
    ) -> None:
        super().__init__(spark, target, checkpoint)
        self._time_to_finish = time_to_finish
        self._alerts = BatchTable(spark, target)
        self._pending = BatchStateTable(spark, f"{checkpoint}/pending", _ALERT_SCHEMA)

    def transform(self, records: DataFrame) -> DataFrame:
        """Return all valid records, plus a copy of each order's first with ``is_first`` set."""
        orders = codec.select_valid_orders(records)
        orders = orders.select(
            "order_id", *ARRIVAL_ORDER, "restaurant_id", "order_status"
        )
        return union_all(
            [orders, get_first_records(orders).withColumn("is_first", F.lit(True))]
        )

    def process(self, batch: Batch) -> None:
        records = batch.rows
        new_orders = batch.rows.where("is_first")
        new_open_orders = new_orders.where(
            F.col("order_status").isin(*OPEN_STATUSES)
        ).select(
            "order_id",
            "restaurant_id",
            (F.col("arrival_ts") + times.interval(self._time_to_finish)).alias(
                "deadline_ts"
            ),
            F.col("order_status").alias("last_status"),
        )
        tracked_orders = new_open_orders.unionByName(self._pending.before(batch))
        open_orders = batch.cache(_filter_open_orders(tracked_orders, records))
        max_arrival_ts = records.select(F.max("arrival_ts")).scalar()
        is_overdue = F.coalesce(F.col("deadline_ts") < max_arrival_ts, F.lit(False))
        run_concurrently(
            self.spark,
            [
                partial(self._alerts.append, open_orders.where(is_overdue), batch.key),
                partial(self._pending.save, batch, open_orders.where(~is_overdue)),
            ],
        )

    def read(self) -> DataFrame:
        return self._alerts.read(_ALERT_SCHEMA)


def run_stream_pickup_to_door(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and measure each order's time from pickup to drop-off."""
    return run_over_archive(RideTimes, spark, data_dir)


def run_stream_stuck_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and alert on orders still open 80 minutes after they were first seen."""
    return run_over_archive(StuckOrderAlerts, spark, data_dir)


def _filter_open_orders(tracked_orders: DataFrame, records: DataFrame) -> DataFrame:
    """Return orders with no final status by their deadline, with their latest status as of then."""
    status_updates = (
        join_lookup(
            records, tracked_orders.select("order_id", "deadline_ts"), "order_id"
        )
        .where("arrival_ts <= deadline_ts")
        .groupBy("order_id")
        .agg(
            F.bool_or(F.col("order_status").isin(*FINAL_STATUSES)).alias("ended"),
            F.max(F.struct(*ARRIVAL_ORDER, "order_status")).alias("last"),
        )
    )
    return (
        tracked_orders.join(status_updates, "order_id", "left")
        .where("ended IS NOT TRUE")
        .withColumn("last_status", F.expr("nvl2(last, last.order_status, last_status)"))
        .select(tracked_orders.columns)
    )
