"""Delivery time statistics and order outcomes by rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions.orders import (
    if_delivered,
    is_cancelled,
    is_delivered,
    safe_divide,
)
from mealmart.functions.structs import explode_structs, named_struct
from mealmart.operators.frames import union_all
from mealmart.operators.percentiles import (
    count_by_delivery_time,
    delivery_time_percentile,
)
from mealmart.operators.star import (
    join_dimensions,
    get_min_attributes,
    with_cuisine,
    with_vehicle,
)
from mealmart.sources.inputs import Inputs


def delivery_times(
    orders: DataFrame, restaurants: DataFrame, riders: DataFrame
) -> DataFrame:
    """Compute exact delivery time statistics for delivered orders by rider, vehicle and cuisine."""
    deliveries = with_vehicle(
        with_cuisine(orders.where(is_delivered()), restaurants), riders
    )
    group_structs = [
        named_struct(group_kind=F.lit(kind), group_value=F.col(column).cast("string"))
        for kind, column in [
            ("rider", "rider_id"),
            ("vehicle", "vehicle"),
            ("cuisine", "cuisine"),
        ]
    ]
    exploded = deliveries.select(explode_structs(*group_structs), "delivery_time")
    return (
        count_by_delivery_time(exploded, "group_kind", "group_value")
        .groupBy("group_kind", "group_value")
        .agg(
            F.sum("count").alias("deliveries"),
            F.expr("sum(delivery_time * count) / sum(count)").alias("mean_minutes"),
            F.min("delivery_time").alias("min_minutes"),
            F.max("delivery_time").alias("max_minutes"),
            delivery_time_percentile(0.5).alias("median_minutes"),
            delivery_time_percentile(0.9).alias("p90_minutes"),
        )
    )


def summarize_outcomes_by_rating(
    orders: DataFrame, restaurants: DataFrame, riders: DataFrame
) -> DataFrame:
    """Summarize cancellations, delivery time and tips by floored restaurant and rider rating."""
    ratings = {
        "restaurant": get_min_attributes(restaurants, rating="restaurant_rating"),
        "rider": get_min_attributes(riders, rating="rider_rating"),
    }
    rated_outcomes = union_all(
        join_dimensions(
            _aggregate_outcomes(orders, table.columns[0]), table
        ).withColumn("party", F.lit(party))
        for party, table in ratings.items()
    )
    return rated_outcomes.groupBy(
        F.col("party").alias("rated_party"),
        F.floor("rating").cast("int").alias("rating_band"),
    ).agg(
        F.sum("orders").alias("order_count"),
        safe_divide(F.sum("cancelled"), F.sum("orders")).alias("cancel_rate"),
        safe_divide(F.sum("minutes"), F.sum("timed")).alias("mean_delivery_time"),
        safe_divide(F.sum("tips"), F.sum("tipped")).alias("mean_tip"),
    )


def run_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery time statistics for each rider, vehicle type and cuisine."""
    inputs = Inputs(spark, data_dir)
    return delivery_times(inputs.orders, inputs.restaurants, inputs.riders)


def run_rating_vs_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order outcomes across restaurant and rider rating bands."""
    inputs = Inputs(spark, data_dir)
    return summarize_outcomes_by_rating(
        inputs.orders, inputs.restaurants, inputs.riders
    )


def _aggregate_outcomes(orders: DataFrame, key: str) -> DataFrame:
    minutes = if_delivered("delivery_time")
    tip = if_delivered("tip_amount")
    return orders.groupBy(key).agg(
        F.count("*").alias("orders"),
        F.count_if(is_cancelled()).alias("cancelled"),
        F.sum(minutes).alias("minutes"),
        F.count(minutes).alias("timed"),
        F.sum(tip).alias("tips"),
        F.count(tip).alias("tipped"),
    )
