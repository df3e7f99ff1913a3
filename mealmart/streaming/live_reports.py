"""Dashboard tables that are updated incrementally after every micro-batch.

Late orders are never dropped: each one updates the time window it belongs to, and only the
partitions affected by a batch are rewritten.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions import times
from mealmart.functions.orders import (
    MONEY_TOTALS,
    is_delivered,
    money_totals,
    order_hour,
)
from mealmart.operators import codec
from mealmart.operators.frames import create_empty_df, filter_not_null
from mealmart.operators.ranking import top_n_per_group
from mealmart.operators.star import with_vehicle
from mealmart.operators.totals import make_additive_merge
from mealmart.schemas import ARRIVAL_ORDER, ORDERS
from mealmart.sources.inputs import Inputs
from mealmart.sources.versioned_table import VersionedTable
from mealmart.streaming.archive import run_over_archive
from mealmart.streaming.job import Batch, StreamJob
from mealmart.streaming.state import get_first_records

TREND_WINDOW = timedelta(minutes=10)
TRENDING_WINDOW = timedelta(minutes=60)
TRENDING_SLIDE_INTERVAL = timedelta(minutes=15)
TRENDING_TOP_N = 3
SLOW_DELIVERY_MINUTES = 60

_WINDOW_COLUMN = "period"


class LiveReport(StreamJob):
    """Deduplicates orders to their first record and merges them into an aggregate table.

    Per-order state holds only the columns listed in ``reads``. Measures are grouped by ``keys``
    and summed, except for those in ``maxima``, which keep their maximum.
    """

    output_mode = "update"
    uses_state_store = True
    reads: tuple[str, ...]
    keys: tuple[str, ...]
    maxima: tuple[str, ...] = ()

    def transform(self, records: DataFrame) -> DataFrame:
        eligible_orders = codec.select_valid_orders(records).where(self.counts())
        return get_first_records(
            eligible_orders.select("order_id", *ARRIVAL_ORDER, *self.reads)
        )

    def counts(self) -> Column:
        """Return the filter condition applied to records before deduplication."""
        return F.lit(True)

    @abstractmethod
    def summarize(self, orders: DataFrame) -> DataFrame:
        """Aggregate ``orders`` into the report's measures, grouped by ``keys``."""

    def period(self) -> Column:
        """Return the partition value: the first key, a timestamp, truncated to the week."""
        return F.trunc(F.col(self.keys[0]).cast("date"), "week")

    def process(self, batch: Batch) -> None:
        merge_fn = make_additive_merge(*self.keys, _WINDOW_COLUMN, maxima=self.maxima)
        self._table.merge(self._changes(batch.rows), merge_fn, batch.key)

    def read(self) -> DataFrame:
        return self._table.read().drop(_WINDOW_COLUMN)

    @cached_property
    def _table(self) -> VersionedTable:
        table = VersionedTable(self.spark, self.target, partition_by=_WINDOW_COLUMN)
        return table.create_if_missing(
            self._changes(create_empty_df(self.spark, ORDERS.schema)).schema
        )

    def _changes(self, orders: DataFrame) -> DataFrame:
        return self.summarize(orders).withColumn(_WINDOW_COLUMN, self.period())


class LiveOrderTrends(LiveReport):
    """Order count, value, fees and tips per ten-minute window and status."""

    reads = ("order_date", "order_status", *MONEY_TOTALS.values())
    keys = ("window_start", "order_status")

    def summarize(self, orders: DataFrame) -> DataFrame:
        window_start = times.floor_to(F.col("order_date"), TREND_WINDOW).alias(
            "window_start"
        )
        return (
            filter_not_null(orders, "order_date")
            .groupBy(window_start, "order_status")
            .agg(F.count("*").alias("order_count"), *money_totals())
        )


class TrendingRestaurants(LiveReport):
    """Order count per restaurant and one-hour sliding window; ``read`` returns each top three."""

    reads = ("order_date", "restaurant_id")
    keys = ("window_start", "restaurant_id")

    def summarize(self, orders: DataFrame) -> DataFrame:
        slide_index = times.period_number(F.col("order_date"), TRENDING_SLIDE_INTERVAL)
        windows = F.sequence(
            slide_index - (TRENDING_WINDOW // TRENDING_SLIDE_INTERVAL - 1), slide_index
        )
        window_start = times.period_start(
            F.col("first_step"), TRENDING_SLIDE_INTERVAL
        ).alias("window_start")
        return (
            filter_not_null(orders, "order_date", "restaurant_id")
            .withColumn("first_step", F.explode(windows))
            .groupBy(window_start, "restaurant_id")
            .agg(F.count("*").alias("order_count"))
        )

    def period(self) -> Column:
        """Partition by day, since this table grows with the number of restaurants."""
        return F.col("window_start").cast("date")

    def read(self) -> DataFrame:
        rank_order = [F.desc("order_count"), "restaurant_id"]
        top_restaurants = top_n_per_group(
            super().read(),
            ["window_start"],
            rank_order,
            TRENDING_TOP_N,
            rank="trend_rank",
        )
        return top_restaurants.select(
            "window_start", "trend_rank", "restaurant_id", "order_count"
        )


class LiveDeliveryTimes(LiveReport):
    """Delivery time metrics per hour and vehicle, from each order's first delivered record."""

    reads = ("order_date", "rider_id", "delivery_time")
    keys = ("order_hour", "vehicle")
    maxima = ("max_minutes",)

    def __init__(
        self, spark: SparkSession, target: str, checkpoint: str, riders: DataFrame
    ) -> None:
        super().__init__(spark, target, checkpoint)
        self._riders = riders

    def counts(self) -> Column:
        return is_delivered()

    def summarize(self, orders: DataFrame) -> DataFrame:
        return (
            with_vehicle(
                filter_not_null(orders, "order_date", "delivery_time"), self._riders
            )
            .groupBy(order_hour().alias("order_hour"), "vehicle")
            .agg(
                F.count("*").alias("deliveries"),
                F.sum("delivery_time").alias("total_minutes"),
                F.max("delivery_time").alias("max_minutes"),
                F.count_if(F.col("delivery_time") > SLOW_DELIVERY_MINUTES).alias(
                    "over_an_hour"
                ),
            )
        )

    def read(self) -> DataFrame:
        mean_minutes = F.expr("total_minutes / deliveries AS mean_minutes")
        return (
            super()
            .read()
            .select(
                *self.keys, "deliveries", mean_minutes, "max_minutes", "over_an_hour"
            )
        )


def run_stream_order_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the record log into the live dashboard's ten-minute totals."""
    return run_over_archive(LiveOrderTrends, spark, data_dir)


def run_stream_trending_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the record log and rank the top three restaurants per hour, sliding by 15 minutes."""
    return run_over_archive(TrendingRestaurants, spark, data_dir)


def run_stream_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the record log into the live dashboard's hourly delivery times per vehicle type."""
    riders = Inputs(spark, data_dir).riders
    return run_over_archive(LiveDeliveryTimes, spark, data_dir, riders=riders)
