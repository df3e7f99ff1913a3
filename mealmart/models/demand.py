"""Forecast a week of hourly orders per cuisine."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions import times
from mealmart.functions.orders import order_hour
from mealmart.models.evaluation import report_quality
from mealmart.models.releases import (
    get_latest_release,
    create_release,
    read_results,
    write_results,
)
from mealmart.operators.frames import filter_not_null
from mealmart.operators.star import with_cuisine
from mealmart.sources.inputs import Inputs
from mealmart.sources.workspace import materialize, new_output_path

FORECAST_START = datetime(2024, 8, 25)
HOURS_PER_WEEK = 168
BASELINE_WEEKS = 4
# Half-lives, in weeks, of the exponential decay applied to the full order history.
LEVEL_HALF_LIFE = 2
PATTERN_HALF_LIFE = 12
# Order count at which a cuisine's weekly pattern has the same weight as the global pattern.
PATTERN_PRIOR_ORDERS = 5000


def forecast_demand(
    orders: DataFrame, restaurants: DataFrame, start: datetime
) -> DataFrame:
    """Return hourly actual, forecast and baseline orders per cuisine for the week from ``start``.

    The forecast distributes each cuisine's weekly volume according to its hour-of-week pattern.
    Both are exponentially weighted averages over all earlier weeks, and the pattern of a low-volume
    cuisine is smoothed toward the global one. The baseline is the mean hourly volume of the last
    four weeks. Both predictions use only orders before ``start``, which must be on the hour.
    """
    if start != start.replace(minute=0, second=0, microsecond=0):
        raise ValueError(f"a forecast starts on the hour, not at {start}")
    first_hour = times.instant(start)
    one_hour = times.interval(times.HOUR)
    hour = F.call_function("div", order_hour() - first_hour, one_hour).alias("hour")
    cuisine_orders = filter_not_null(
        with_cuisine(orders, restaurants), "cuisine", "order_date"
    )
    hourly_counts = materialize(
        cuisine_orders.groupBy("cuisine", hour).count(), "hourly-orders"
    )

    weeks_ago = F.ceil(-F.col("hour") / HOURS_PER_WEEK)
    history = hourly_counts.where("hour < 0").withColumn("weeks_ago", weeks_ago)

    def decayed_sum(half_life: int) -> Column:
        return F.sum(F.col("count") * F.pow(0.5, (F.col("weeks_ago") - 1) / half_life))

    # Sum the weights of all weeks since a cuisine's first order, including weeks with no orders.
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE)
    total_weight = (1 - F.pow(decay, F.max("weeks_ago"))) / (1 - decay)
    volumes = history.groupBy("cuisine").agg(
        (decayed_sum(LEVEL_HALF_LIFE) / total_weight).alias("weekly_orders"),
        decayed_sum(PATTERN_HALF_LIFE).alias("own_total"),
        F.expr(f"sum(if(weeks_ago <= {BASELINE_WEEKS}, count, 0)) AS recent_orders"),
    )
    cuisine_pattern = history.groupBy(
        "cuisine", F.pmod("hour", F.lit(HOURS_PER_WEEK)).alias("hour")
    ).agg(decayed_sum(PATTERN_HALF_LIFE).alias("own"))
    global_pattern = cuisine_pattern.groupBy("hour").agg(F.sum("own").alias("common"))
    global_total = volumes.select(F.sum("own_total")).scalar()
    global_share = F.zeroifnull(F.try_divide("common", global_total))
    smoothed_count = F.zeroifnull("own") + global_share * PATTERN_PRIOR_ORDERS
    hourly_share = smoothed_count / (F.col("own_total") + PATTERN_PRIOR_ORDERS)
    return (
        volumes.withColumn(
            "hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
        )
        .join(cuisine_pattern, ["cuisine", "hour"], "left")
        .join(hourly_counts, ["cuisine", "hour"], "left")
        .join(global_pattern, "hour", "left")
        .select(
            "cuisine",
            (first_hour + one_hour * F.col("hour")).alias("hour_start"),
            F.zeroifnull("count").alias("actual_orders"),
            (F.col("weekly_orders") * hourly_share).alias("forecast_orders"),
            (F.col("recent_orders") / (BASELINE_WEEKS * HOURS_PER_WEEK)).alias(
                "baseline_orders"
            ),
        )
    )


def run_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: datetime = FORECAST_START,
) -> DataFrame:
    """Publish next week's order forecast per cuisine and hour, for rider planning."""
    inputs = Inputs(spark, data_dir)
    target = target or new_output_path(spark, "demand-forecast")
    forecast = forecast_demand(inputs.orders, inputs.restaurants, start)
    with create_release(spark, target) as release:
        error_metrics = write_results(release, forecast).selectExpr(
            "sum(pow(actual_orders - forecast_orders, 2)) AS squared_error",
            "sum(pow(actual_orders - baseline_orders, 2)) AS baseline_error",
        )
        report_quality(release, error_metrics.first().asDict())
    return read_results(get_latest_release(spark, target)).drop("baseline_orders")
