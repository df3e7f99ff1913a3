"""Kitchen load per restaurant over time.

Both reports avoid a self-join on orders. Each order is expanded into deltas to its restaurant's
counters, such as +1 when it is placed and -1 when it is delivered, and running sums give the
counters at every timestamp. Hot restaurant keys are summed in hourly chunks to limit skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions import times
from mealmart.functions.orders import finish_time, is_delivered
from mealmart.functions.structs import explode_structs, named_struct
from mealmart.operators.frames import filter_not_null
from mealmart.operators.joins import join_lookup
from mealmart.operators.running import (
    CHUNK_COLUMN,
    HOT_KEY_ROWS,
    chunk_hot_keys,
    find_hot_keys,
    add_exclusive_prefix_sums,
)
from mealmart.operators.sizing import estimate_task_count
from mealmart.sources.inputs import Inputs

CounterDelta = tuple[Column, dict[str, Column | int]]


def peak_loads(orders: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return peak concurrent orders per restaurant and day, and when the peak was first reached.

    Load is measured each time an order is placed. An order is open from ``order_date`` (inclusive)
    until ``delivery_time`` minutes later (exclusive).
    """
    valid_orders = filter_not_null(orders, "restaurant_id", "order_date").where(
        "delivery_time > 0"
    )
    deltas = [
        (F.col("order_date"), {"open": 1, "started": 1}),
        (finish_time(), {"open": -1}),
    ]
    load = F.col("open_before") + F.col("open")
    return (
        _compute_running_counters(valid_orders, deltas, hot_key_rows)
        .where("started > 0")
        .groupBy("restaurant_id", F.col("instant").cast("date").alias("order_day"))
        .agg(
            F.sum("started").alias("order_count"),
            F.max(load).alias("peak_load"),
            F.min(F.struct(-load, "instant"))["instant"].alias("peak_ts"),
        )
    )


def load_at_order(orders: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """For each order, aggregate its restaurant's trailing hour of orders and week of deliveries.

    Both windows end just before the order was placed, so the features are point-in-time correct
    and do not leak future data into model training.
    """
    valid_orders = filter_not_null(orders, "restaurant_id", "order_date")
    order_ts = F.col("order_date")
    minutes = F.col("delivery_time").cast("bigint")
    finish_ts = F.when(is_delivered() & (minutes > 0), finish_time())
    deltas = [
        (order_ts, {"recent": 1, "placed": 1}),
        (order_ts + times.interval(times.HOUR), {"recent": -1}),
        (finish_ts, {"finished": 1, "minutes": minutes}),
        (finish_ts + times.interval(times.WEEK), {"finished": -1, "minutes": -minutes}),
    ]
    loads = (
        _compute_running_counters(valid_orders, deltas, hot_key_rows)
        .where("placed > 0")
        .select(
            "restaurant_id",
            F.col("instant").alias("order_date"),
            F.col("recent_before").alias("orders_last_hour"),
            F.col("finished_before").alias("finished_last_week"),
            F.try_divide("minutes_before", "finished_before").alias(
                "mean_minutes_last_week"
            ),
        )
    )
    join_keys = ["restaurant_id", "order_date"]
    return join_lookup(valid_orders.select("order_id", *join_keys), loads, join_keys)


def run_restaurant_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each restaurant's daily peak of concurrent orders."""
    return peak_loads(Inputs(spark, data_dir).orders)


def run_kitchen_load_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report restaurant load and mean delivery time as of the time each order was placed."""
    return load_at_order(Inputs(spark, data_dir).orders)


def _compute_running_counters(
    orders: DataFrame, deltas: list[CounterDelta], hot_key_rows: int
) -> DataFrame:
    """Return each counter's net delta and prior total (``_before``) per restaurant and ``instant``.

    Each delta pairs a timestamp (null if it does not apply) with the increment for each counter.
    """
    counters = sorted({counter for _, increments in deltas for counter in increments})
    events = [
        named_struct(
            instant=ts, **{name: F.lit(increments.get(name, 0)) for name in counters}
        )
        for ts, increments in deltas
    ]
    timeline = filter_not_null(
        orders.select("restaurant_id", explode_structs(*events)), "instant"
    )
    hot_keys = find_hot_keys(orders, "restaurant_id", hot_key_rows)
    num_tasks = estimate_task_count(orders)
    # Repartition first: few deltas share a timestamp, so map-side aggregation would waste memory.
    net_deltas = (
        chunk_hot_keys(
            timeline, hot_keys, times.period_number(F.col("instant"), times.HOUR)
        )
        .repartition(num_tasks, "restaurant_id", CHUNK_COLUMN)
        .groupBy("restaurant_id", CHUNK_COLUMN, "instant")
        .agg(*(F.sum(name).alias(name) for name in counters))
    )
    totals = {f"{name}_before": F.col(name) for name in counters}
    return add_exclusive_prefix_sums(
        net_deltas, ["restaurant_id"], ["instant"], num_tasks, **totals
    )
