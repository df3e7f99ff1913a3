"""Revenue breakdowns for delivered orders."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions import contacts
from mealmart.functions.bitsets import count_bits, bitmap_word_agg, bitmap_word_index
from mealmart.functions.orders import is_delivered, money_sum, order_month, safe_divide
from mealmart.operators.frames import filter_not_null
from mealmart.operators.running import chunk_by_range, add_exclusive_prefix_sums
from mealmart.operators.star import get_min_attributes, with_cuisine, with_vehicle
from mealmart.schemas import MONEY_TOTAL
from mealmart.sources.inputs import Inputs
from mealmart.sources.versioned_table import publish
from mealmart.sources.workspace import new_output_path


def revenue_cube(
    orders: DataFrame, restaurants: DataFrame, riders: DataFrame
) -> DataFrame:
    """Aggregate deliveries over every grouping set of month, cuisine and vehicle.

    ``rolled_up`` is a bitmask that distinguishes rolled-up columns from actual nulls: 4 for month,
    2 for cuisine and 1 for vehicle, so 7 marks the grand total.
    """
    dimensions = ["order_month", "cuisine", "vehicle"]
    deliveries = with_vehicle(
        with_cuisine(orders.where(is_delivered()), restaurants), riders
    )
    measures = {
        "revenue": "order_value",
        "total_fees": "delivery_fee",
        "total_tips": "tip_amount",
    }
    agg_exprs = [F.sum("deliveries").alias("deliveries")]
    agg_exprs += [money_sum(name).alias(name) for name in measures]
    base_aggregates = (
        deliveries.withColumn("order_month", order_month())
        .groupBy(*dimensions, bitmap_word_index("customer_id").alias("word"))
        .agg(
            bitmap_word_agg("customer_id").alias("customers"),
            F.count("*").alias("deliveries"),
            *(money_sum(column).alias(name) for name, column in measures.items()),
        )
    )
    grouping_sets = [
        [*subset, "word"]
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    return (
        base_aggregates.groupingSets(grouping_sets, "word", *dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.bit_or("customers").alias("customers"),
            *agg_exprs,
        )
        .groupBy("rolled_up", *dimensions)
        .agg(count_bits("customers").alias("customer_count"), *agg_exprs)
        .select("rolled_up", *dimensions, "deliveries", "customer_count", *measures)
    )


def regional_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate deliveries, customers, revenue and delivery time by customer region and town."""
    customer_totals = (
        orders.where(is_delivered())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.sum("order_value").alias("revenue"),
            F.sum("delivery_time").alias("minutes"),
            F.count("delivery_time").alias("timed"),
        )
    )
    customer_locations = get_min_attributes(
        customers, address="customer_address"
    ).select(
        "customer_id",
        contacts.extract_region(F.col("address")).alias("region_code"),
        contacts.extract_town(F.col("address")).alias("town"),
    )
    return (
        customer_totals.join(customer_locations, "customer_id", "left")
        .groupBy("region_code", "town")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("customer_id").alias("customer_count"),
            money_sum("revenue").alias("revenue"),
            safe_divide(F.sum("minutes"), F.sum("timed")).alias("mean_delivery_time"),
        )
    )


def compute_revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank restaurants by revenue, with cumulative revenue and its share of the total."""
    order_by = [F.desc("revenue"), "restaurant_id"]
    revenues = (
        filter_not_null(orders, "restaurant_id")
        .where(is_delivered() & (F.col("order_value") > 0))
        .groupBy("restaurant_id")
        .agg(money_sum("order_value").alias("revenue"))
    )
    revenues = chunk_by_range(revenues, order_by)
    ranked = add_exclusive_prefix_sums(
        revenues, [], order_by, ahead=F.lit(1), revenue_ahead=F.col("revenue")
    )
    running_revenue = (F.col("revenue_ahead") + F.col("revenue")).cast(MONEY_TOTAL)
    return ranked.select(
        "restaurant_id",
        "revenue",
        (F.col("ahead") + 1).alias("revenue_rank"),
        running_revenue.alias("running_revenue"),
        safe_divide(running_revenue, revenues.select(F.sum("revenue")).scalar()).alias(
            "running_share"
        ),
    )


def run_revenue_cube(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the revenue cube for drill-downs by month, cuisine and vehicle."""
    inputs = Inputs(spark, data_dir)
    cube = revenue_cube(inputs.orders, inputs.restaurants, inputs.riders)
    return publish(cube, target or new_output_path(spark, "revenue-cube"))


def run_regional_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deliveries and revenue by customer location."""
    inputs = Inputs(spark, data_dir)
    return regional_revenue(inputs.orders, inputs.customers)


def run_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue concentration among the top restaurants."""
    return compute_revenue_concentration(Inputs(spark, data_dir).orders)
