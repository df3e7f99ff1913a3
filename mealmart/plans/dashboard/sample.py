"""A small weighted sample of orders for interactive dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealmart.functions.orders import order_month
from mealmart.operators.sampling import stratified_sample
from mealmart.operators.star import with_cuisine
from mealmart.sources.inputs import Inputs
from mealmart.sources.versioned_table import publish
from mealmart.sources.workspace import new_output_path

ORDERS_PER_STRATUM = 200


def build_dashboard_sample(
    orders: DataFrame,
    restaurants: DataFrame,
    size: int = ORDERS_PER_STRATUM,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``size`` orders per cuisine and month, weighted to represent all orders."""
    orders_with_strata = with_cuisine(orders, restaurants).withColumn(
        "order_month", order_month()
    )
    return stratified_sample(orders_with_strata, ["cuisine", "order_month"], size, seed)


def run_dashboard_sample(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a weighted sample, stratified so that rare cuisines are represented in each month."""
    inputs = Inputs(spark, data_dir)
    sample = build_dashboard_sample(inputs.orders, inputs.restaurants)
    return publish(sample, target or new_output_path(spark, "order-sample"))
