"""Restaurant performance scorecards and delivery time outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions.orders import (
    if_delivered,
    is_cancelled,
    is_delivered,
    money_sum,
    order_day,
)
from mealmart.operators.frames import filter_not_null
from mealmart.operators.joins import join_lookup
from mealmart.operators.percentiles import (
    count_by_delivery_time,
    delivery_time_percentile,
)
from mealmart.sources.inputs import Inputs

# Tukey's upper fence lies this many interquartile ranges above the third quartile.
IQR_MULTIPLIER = 1.5
MIN_DELIVERIES_FOR_FENCE = 20


def build_scorecards(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Build a scorecard for every restaurant in the orders or the dimension, even with no orders.

    A customer counts as returning after ordering from the restaurant on two different dates.
    """
    orders = filter_not_null(orders, "restaurant_id")
    totals = (
        orders.groupBy("restaurant_id", "customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_cancelled()).alias("cancelled"),
            F.sum(if_delivered("order_value")).alias("revenue"),
            (F.min(order_day()) < F.max(order_day())).alias("came_back"),
        )
        .groupBy("restaurant_id")
        .agg(
            F.sum("orders").alias("order_count"),
            (F.sum("cancelled") / F.sum("orders")).alias("cancel_rate"),
            F.count("customer_id").alias("customer_count"),
            F.expr("count(customer_id) FILTER (WHERE came_back)").alias(
                "returning_customers"
            ),
            money_sum("revenue").alias("revenue"),
        )
    )
    medians = (
        count_by_delivery_time(orders.where(is_delivered()), "restaurant_id")
        .groupBy("restaurant_id")
        .agg(delivery_time_percentile(0.5).alias("median_minutes"))
    )
    dimension_ids = (
        filter_not_null(restaurants, "restaurant_id").select("restaurant_id").distinct()
    )
    return (
        dimension_ids.withColumn("in_dimension", F.lit(True))
        .join(totals.join(medians, "restaurant_id", "left"), "restaurant_id", "full")
        .fillna(0, ["order_count", "customer_count", "returning_customers"])
        .fillna(False, ["in_dimension"])
    )


def find_slow_deliveries(
    orders: DataFrame, min_deliveries: int = MIN_DELIVERIES_FOR_FENCE
) -> DataFrame:
    """Return deliveries whose duration exceeds their restaurant's upper Tukey fence.

    Restaurants with fewer than ``min_deliveries`` deliveries are skipped.
    """
    deliveries = filter_not_null(orders, "restaurant_id", "delivery_time").where(
        is_delivered()
    )
    q1 = delivery_time_percentile(0.25)
    q3 = delivery_time_percentile(0.75)
    fences = (
        count_by_delivery_time(deliveries, "restaurant_id")
        .groupBy("restaurant_id")
        .agg(
            F.sum("count").alias("deliveries"),
            (q3 + (q3 - q1) * IQR_MULTIPLIER).alias("limit_minutes"),
        )
        .where(F.col("deliveries") >= min_deliveries)
    )
    return (
        join_lookup(deliveries, fences, "restaurant_id")
        .where("delivery_time > limit_minutes")
        .select(
            "order_id", "restaurant_id", "rider_id", "delivery_time", "limit_minutes"
        )
    )


def run_restaurant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each restaurant's order volume, cancellations, loyalty, revenue and delivery time."""
    inputs = Inputs(spark, data_dir)
    return build_scorecards(inputs.orders, inputs.restaurants)


def run_slow_delivery_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deliveries that were unusually slow for their restaurant."""
    return find_slow_deliveries(Inputs(spark, data_dir).orders)
