"""Mart maintenance: compact facts, check referential integrity and republish the daily report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions.orders import money_sum, order_day
from mealmart.operators.frames import create_empty_df
from mealmart.operators.joins import join_lookup
from mealmart.plans.mart.bootstrap import rebuild_mart
from mealmart.plans.mart.catalog import Mart
from mealmart.plans.mart.facts import compact_facts, ingest_paths
from mealmart.schemas import DAILY_REPORT, DIMENSIONS, ORDERS
from mealmart.sources.inputs import Inputs
from mealmart.streaming.archive import ArchiveFeed
from mealmart.streaming.ingest import OrderIngest

# Default arrival time at which a log replay pauses for its first maintenance run.
FIRST_MAINTENANCE_AT = datetime(2024, 9, 14)


def publish_daily_report(mart: Mart) -> DataFrame:
    """Overwrite the mart's ``daily_report`` table and return it.

    Each order day has its order count and total value, the number of orders added since the
    previous report, and the number whose customer, restaurant or rider has no dimension row.
    """
    orders = mart.read(ORDERS).withColumn("is_orphan", F.lit(False))
    for dimension in DIMENSIONS:
        ids = (
            mart.read(dimension)
            .select(dimension.key, F.lit(True).alias("is_known"))
            .distinct()
        )
        is_orphan = F.col("is_orphan") | (
            F.isnotnull(dimension.key) & F.isnull("is_known")
        )
        orders = join_lookup(orders, ids, dimension.key).withColumn(
            "is_orphan", is_orphan
        )
        orders = orders.drop("is_known")
    daily_totals = orders.groupBy(order_day().alias("order_day")).agg(
        F.count("*").alias("order_count"),
        F.count_if("is_orphan").alias("orphan_orders"),
        money_sum("order_value").alias("total_value"),
    )

    prev_report = create_empty_df(mart.spark, DAILY_REPORT.schema)
    if mart.has(DAILY_REPORT):
        prev_report = mart.read(DAILY_REPORT)
    prev_report = prev_report.selectExpr(
        "order_day AS reported_day", "order_count AS reported"
    )
    report = daily_totals.join(
        prev_report, F.equal_null("order_day", "reported_day"), "left"
    )
    report = report.withColumn(
        "added_orders", F.col("order_count") - F.zeroifnull("reported")
    )
    return mart.publish(DAILY_REPORT.name, report.select(DAILY_REPORT.columns))


def maintain_mart(mart: Mart) -> DataFrame:
    """Compact the fact table, then publish the daily report. Safe to run during ingestion."""
    compact_facts(mart)
    return publish_daily_report(mart)


def run_live_mart_upkeep(
    spark: SparkSession, data_dir: str, first_upkeep_at: datetime = FIRST_MAINTENANCE_AT
) -> DataFrame:
    """Ingest the log into a new mart and return the final daily report.

    Maintenance runs at ``first_upkeep_at`` and again at the end of the log.
    """
    mart = Mart.private(spark)
    rebuild_mart(mart, data_dir)
    feed = ArchiveFeed(Inputs(spark, data_dir), cuts=[first_upkeep_at])
    for cutoff in (first_upkeep_at, None):
        feed.run(OrderIngest(spark, *ingest_paths(mart)), cutoff)
        report = maintain_mart(mart)
    return report
