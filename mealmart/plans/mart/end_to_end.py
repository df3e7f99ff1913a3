"""End-to-end pipeline from raw files to dashboard: rebuild the mart, ingest the log and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions.orders import is_delivered, money_sum, order_day
from mealmart.operators.star import with_cuisine
from mealmart.plans.mart.bootstrap import rebuild_mart
from mealmart.plans.mart.catalog import Mart
from mealmart.plans.mart.facts import ingest_paths
from mealmart.schemas import ORDERS, RESTAURANTS
from mealmart.sources.inputs import Inputs
from mealmart.streaming.archive import ArchiveFeed
from mealmart.streaming.ingest import OrderIngest


def build_daily_cuisine_report(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute delivery count, revenue and mean delivery time per cuisine and day."""
    return (
        with_cuisine(orders.where(is_delivered()), restaurants)
        .groupBy("cuisine", order_day().alias("order_day"))
        .agg(
            F.count("*").alias("deliveries"),
            money_sum("order_value").alias("revenue"),
            F.avg("delivery_time").alias("mean_delivery_time"),
        )
    )


def run_mart_end_to_end(
    spark: SparkSession, data_dir: str, mart: Mart | None = None
) -> DataFrame:
    """Rebuild the mart, stream the record log into it, and return the daily cuisine report."""
    mart = mart or Mart.private(spark)
    rebuild_mart(mart, data_dir)
    ArchiveFeed(Inputs(spark, data_dir)).run(OrderIngest(spark, *ingest_paths(mart)))
    return build_daily_cuisine_report(mart.read(ORDERS), mart.read(RESTAURANTS))
