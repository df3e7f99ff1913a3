"""Derive order status history from the log, as the fact table holds only first records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions import times
from mealmart.operators import codec
from mealmart.operators.neighbours import find_adjacent_pairs
from mealmart.schemas import ARRIVAL_ORDER
from mealmart.sources.inputs import Inputs


def compute_status_transitions(records: DataFrame) -> DataFrame:
    """Count status transitions between an order's consecutive records, with mean and max duration.

    Each order's records are sorted in hourly buckets to limit skew if a producer floods the log
    with a single order.
    """
    hour = times.period_number(F.col("arrival_ts"), times.HOUR)
    bucketed = codec.select_valid_orders(records).withColumn("hour", hour)
    elapsed_seconds = times.seconds_between(
        F.col("earlier.arrival_ts"), F.col("later.arrival_ts")
    )
    return (
        find_adjacent_pairs(
            bucketed, ["order_id"], F.struct(*ARRIVAL_ORDER, "order_status"), ["hour"]
        )
        .where("NOT earlier.order_status <=> later.order_status")
        .groupBy(
            F.col("earlier.order_status").alias("from_status"),
            F.col("later.order_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(elapsed_seconds).alias("mean_seconds"),
            F.max(elapsed_seconds).alias("max_seconds"),
        )
    )


def run_order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and durations of order status transitions, including backward ones."""
    return compute_status_transitions(Inputs(spark, data_dir).records_to_decode)
