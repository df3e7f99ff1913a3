"""Denormalized dashboard table of orders with customer, restaurant and rider attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealmart.functions.orders import order_month
from mealmart.operators.sizing import small_tasks
from mealmart.operators.star import join_dimensions, deduplicate_dimension
from mealmart.sources.inputs import Inputs
from mealmart.sources.versioned_table import publish
from mealmart.sources.workspace import new_output_path


def star_join(
    orders: DataFrame, customers: DataFrame, restaurants: DataFrame, riders: DataFrame
) -> DataFrame:
    """Append customer, restaurant and rider attributes to orders, preserving the row count."""
    # Join the widest dimension last to avoid shuffling its columns with every order.
    wide_orders = join_dimensions(
        orders,
        deduplicate_dimension(riders),
        deduplicate_dimension(restaurants),
        deduplicate_dimension(customers),
    )
    attributes = [
        name for table in (customers, restaurants, riders) for name in table.columns[1:]
    ]
    return wide_orders.select(*orders.columns, *attributes)


def run_star_join(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Denormalize the star schema and publish it as one table, partitioned by order month."""
    inputs = Inputs(spark, data_dir)
    wide_orders = star_join(
        inputs.orders_to_rewrite, inputs.customers, inputs.restaurants, inputs.riders
    )
    orders_with_month = wide_orders.withColumn("order_month", order_month())
    target = target or new_output_path(spark, "wide-orders")
    with small_tasks(inputs.orders):
        return publish(orders_with_month, target, "order_month", gather=False).drop(
            "order_month"
        )
