"""Weekly pay statements for riders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions.orders import is_delivered, money_sum, order_week
from mealmart.operators.dedup import deduplicate_by_key
from mealmart.operators.frames import filter_not_null
from mealmart.schemas import MONEY_TOTAL, ORDERS
from mealmart.sources.inputs import Inputs
from mealmart.sources.versioned_table import publish
from mealmart.sources.workspace import new_output_path


def compute_weekly_earnings(orders: DataFrame) -> DataFrame:
    """Aggregate deliveries, days worked, fees and tips per rider and week.

    Orders are deduplicated by id so that each is paid only once.
    """
    payable = filter_not_null(orders, "order_id", "rider_id", "order_date").where(
        is_delivered()
    )
    weekday_mask = F.expr("bit_or(shiftleft(1, weekday(date(order_date))))")
    return (
        deduplicate_by_key(payable.select(ORDERS.columns), "order_id")
        .groupBy("rider_id", order_week().alias("week_start"))
        .agg(
            F.count("*").alias("deliveries"),
            F.bit_count(weekday_mask).cast("bigint").alias("active_days"),
            money_sum("delivery_fee").alias("total_fees"),
            money_sum("tip_amount").alias("total_tips"),
        )
        .fillna(0, ["total_fees", "total_tips"])
        .withColumn("earnings", F.expr("total_fees + total_tips").cast(MONEY_TOTAL))
    )


def run_rider_weekly_earnings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each rider's weekly earnings from deduplicated orders, partitioned by week."""
    statements = compute_weekly_earnings(Inputs(spark, data_dir).orders)
    return publish(
        statements, target or new_output_path(spark, "rider-statements"), "week_start"
    )
