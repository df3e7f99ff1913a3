"""Sketch-based approximate metrics for dashboards that refresh too often for exact aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions.orders import is_delivered, order_day, order_month
from mealmart.functions.structs import named_struct
from mealmart.operators.frames import filter_not_null
from mealmart.operators.star import with_cuisine
from mealmart.sources.inputs import Inputs
from mealmart.sources.versioned_table import publish
from mealmart.sources.workspace import new_output_path

# A sketch retains 2^14 hashes: counts up to that are exact, larger ones have about 0.8% error.
SKETCH_SIZE_LOG2 = 14
ACTIVE_WINDOW_DAYS = {"active_1_day": 1, "active_7_days": 7, "active_30_days": 30}

# Approximate percentiles have a relative rank error of about 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a bounded-size sketch of distinct customers for each day.

    Theta sketches are used because their unions depend only on the set of customers. An HLL
    estimate would also depend on input row order.
    """
    return (
        filter_not_null(orders, "customer_id", "order_date")
        .groupBy(order_day().alias("order_day"))
        .agg(
            F.count("*").alias("order_count"),
            F.theta_sketch_agg("customer_id", SKETCH_SIZE_LOG2).alias("customers"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over rolling 1, 7 and 30-day windows from the daily sketches."""
    day_offset = F.explode(
        F.sequence(F.lit(0), F.lit(max(ACTIVE_WINDOW_DAYS.values()) - 1))
    ).alias("age")
    estimates = [
        F.theta_sketch_estimate(
            F.theta_union_agg(
                F.when(F.col("age") < days, F.col("customers")), SKETCH_SIZE_LOG2
            )
        ).alias(name)
        for name, days in ACTIVE_WINDOW_DAYS.items()
    ]
    return (
        sketches.select("*", day_offset)
        .groupBy(F.date_add("order_day", F.col("age")).alias("order_day"))
        .agg(
            F.expr("sum(order_count) FILTER (WHERE age = 0) AS order_count"), *estimates
        )
        .where("order_count IS NOT NULL")
    )


def estimate_order_percentiles(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Estimate value and delivery time percentiles for delivered orders by cuisine and month."""
    quantiles = list(PERCENTILES.values())
    metrics = [
        named_struct(
            metric=F.lit(metric),
            value_count=F.count(metric),
            estimates=F.percentile_approx(
                F.col(metric).cast("double"), quantiles, RANK_ACCURACY
            ),
        )
        for metric in ("order_value", "delivery_time")
    ]
    return (
        with_cuisine(orders.where(is_delivered()), restaurants)
        .groupBy("cuisine", order_month().alias("order_month"))
        .agg(F.array(*metrics).alias("metrics"))
        .select("cuisine", "order_month", F.inline("metrics"))
        .where("value_count > 0")
        .withColumns(
            {name: F.get("estimates", index) for index, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )


def run_approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily sketches and estimate daily, weekly and monthly active customers from them."""
    sketches = build_daily_customer_sketches(Inputs(spark, data_dir).orders)
    return active_customers(
        publish(sketches, new_output_path(spark, "customer-sketches"))
    )


def run_approx_order_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value and delivery time percentiles in a single pass."""
    inputs = Inputs(spark, data_dir)
    return estimate_order_percentiles(inputs.orders, inputs.restaurants)
