"""Reconcile the fact table against the record log and detect likely duplicate orders."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealmart.functions import times
from mealmart.operators.frames import filter_not_null
from mealmart.plans.log.reprocess import extract_logged_orders
from mealmart.schemas import ORDERS
from mealmart.sources.inputs import Inputs

# Default load cutoff for the fact table; later arrivals are not expected in it yet.
FACTS_LOADED_UNTIL = datetime(2024, 9, 1)
DOUBLE_ORDER_WINDOW = timedelta(minutes=10)


def reconcile(
    records: DataFrame, orders: DataFrame, loaded_until: datetime
) -> DataFrame:
    """Classify each logged order as pending, lost, repeated, different or matched.

    An order without a fact row is pending if it arrived at or after ``loaded_until``, else lost.
    """
    facts = (
        filter_not_null(orders, "order_id")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("copies"),
            F.first(F.struct(*ORDERS.attributes)).alias("fact"),
        )
    )
    differing_columns = F.concat_ws(
        ",",
        *(
            F.expr(f"if({name} <=> fact.{name}, NULL, '{name}')")
            for name in ORDERS.attributes
        ),
    )
    is_missing = F.isnull("copies")
    verdict = (
        F.when(
            is_missing & (F.col("arrival_ts") >= times.instant(loaded_until)), "pending"
        )
        .when(is_missing, "lost")
        .when(F.col("copies") > 1, "repeated")
        .when(differing_columns != "", "different")
        .otherwise("matched")
    )
    return (
        extract_logged_orders(records)
        .join(facts, "order_id", "left")
        .select(
            "order_id",
            "arrival_ts",
            F.zeroifnull("copies").alias("fact_rows"),
            verdict.alias("verdict"),
            F.when(verdict == "different", differing_columns).alias(
                "differing_columns"
            ),
        )
    )


def find_suspected_double_orders(
    orders: DataFrame, max_gap: timedelta = DOUBLE_ORDER_WINDOW
) -> DataFrame:
    """Return orders placed at most ``max_gap`` after a matching order with a different id.

    Orders match on customer, restaurant and value. They are partitioned into short periods to
    spread a hot customer key over many tasks. An order near the end of its period is replicated
    into the next one, where it may be another order's predecessor.
    """
    match_keys = ["customer_id", "restaurant_id", "order_value"]
    columns = ["order_id", *match_keys, "order_date"]
    order_ts = F.col("order_date")
    tolerance = times.interval(max_gap)
    period_length = max(12 * max_gap, times.MINUTE)
    order_period = times.period_number(order_ts, period_length)
    periods = F.sequence(
        order_period, times.period_number(order_ts + tolerance, period_length)
    )
    window = Window.partitionBy(*match_keys, "period").orderBy("order_date", "order_id")
    return (
        filter_not_null(orders, *columns)
        .select(columns)
        .distinct()
        .withColumn("period", F.explode(periods))
        .withColumn("previous_order_id", F.lag("order_id").over(window))
        .withColumn("previous_order_date", F.lag("order_date").over(window))
        .where("previous_order_id != order_id")
        .where(
            (F.col("period") == order_period)
            & (order_ts <= F.col("previous_order_date") + tolerance)
        )
        .drop("period")
    )


def run_log_fact_reconciliation(
    spark: SparkSession, data_dir: str, loaded_until: datetime = FACTS_LOADED_UNTIL
) -> DataFrame:
    """Check that every logged order was loaded into the fact table exactly once and unchanged."""
    inputs = Inputs(spark, data_dir)
    return reconcile(inputs.records_to_decode, inputs.orders, loaded_until)


def run_double_order_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely double submissions, which deduplication misses because their ids differ."""
    return find_suspected_double_orders(Inputs(spark, data_dir).orders)
