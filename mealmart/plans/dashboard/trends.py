"""Order volume trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealmart.functions import times
from mealmart.functions.orders import (
    MONEY_TOTALS,
    if_delivered,
    money_sum,
    money_totals,
    order_day,
    order_hour,
    order_month,
    order_week,
)
from mealmart.functions.structs import explode_structs, named_struct
from mealmart.operators.frames import filter_not_null
from mealmart.operators.star import with_cuisine
from mealmart.sources.inputs import Inputs

# An hour is anomalous if it deviates from its expected count by more than both thresholds: a
# fraction of that count, and a number of standard deviations assuming a Poisson distribution.
SPIKE_SHARE = 0.25
SPIKE_DEVIATIONS = 3
WEEKS_COMPARED = 4


def order_trends(orders: DataFrame, group_column: str = "order_status") -> DataFrame:
    """Aggregate order count, value, fees and tips by ``group_column`` at each time grain.

    Orders are aggregated once by hour, then rolled up to days, weeks and months.
    """
    hourly_totals = orders.groupBy(order_hour().alias("order_date"), group_column).agg(
        F.count("*").alias("order_count"), *money_totals()
    )
    period_starts = {
        "hour": F.col("order_date"),
        "day": order_day(),
        "week": order_week(),
        "month": order_month(),
    }
    periods = [
        named_struct(grain=F.lit(grain), period_start=start.cast("timestamp_ntz"))
        for grain, start in period_starts.items()
    ]
    return (
        hourly_totals.select("*", explode_structs(*periods))
        .groupBy("grain", "period_start", group_column)
        .agg(
            F.sum("order_count").alias("order_count"),
            *(money_sum(name).alias(name) for name in MONEY_TOTALS),
        )
    )


def compute_daily_growth(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Count daily orders per cuisine, with a 7-day mean, week-over-week ratio and month to date.

    Windows span calendar days, so a day without orders counts as zero.
    """
    daily_counts = (
        with_cuisine(filter_not_null(orders, "order_date"), restaurants)
        .groupBy("cuisine", order_day().alias("order_day"))
        .agg(F.count("*").alias("order_count"))
    )
    day_window = Window.partitionBy("cuisine").orderBy(F.unix_date("order_day"))
    month_window = Window.partitionBy("cuisine", F.trunc("order_day", "month")).orderBy(
        "order_day"
    )
    total_orders = F.sum("order_count")
    return daily_counts.withColumns(
        {
            "mean_7_days": total_orders.over(day_window.rangeBetween(-6, 0)) / 7,
            "week_ratio": F.col("order_count")
            / total_orders.over(day_window.rangeBetween(-7, -7)),
            "month_to_date": total_orders.over(month_window),
        }
    )


def build_demand_heatmap(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Aggregate order count and mean delivery time by cuisine, weekday (1 is Monday) and hour."""
    cuisine_total = F.sum("order_count").over(Window.partitionBy("cuisine"))
    return (
        with_cuisine(filter_not_null(orders, "order_date"), restaurants)
        .groupBy(
            "cuisine",
            (F.weekday(order_day()) + 1).alias("day_of_week"),
            F.hour("order_date").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("order_count"),
            F.avg(if_delivered("delivery_time")).alias("mean_delivery_time"),
        )
        .select(
            "cuisine",
            "day_of_week",
            "hour_of_day",
            "order_count",
            (F.col("order_count") / cuisine_total).alias("cuisine_share"),
            "mean_delivery_time",
        )
    )


def demand_spikes(orders: DataFrame, lookback_weeks: int = WEEKS_COMPARED) -> DataFrame:
    """Find hours with anomalous order counts, including hours with no orders.

    The baseline is the median for the same hour of the week over the previous ``lookback_weeks``.
    An hour is evaluated only if all its baseline hours had orders and it is no later than the
    latest hour in the data.
    """
    hourly_counts = (
        filter_not_null(orders, "order_date")
        .groupBy(order_hour().alias("hour"))
        .count()
    )
    week_offset = F.explode(F.sequence(F.lit(0), F.lit(lookback_weeks))).alias(
        "weeks_on"
    )
    hour_start = F.col("hour") + times.interval(times.WEEK) * F.col("weeks_on")
    with_baseline = (
        hourly_counts.select("*", week_offset)
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            F.expr("sum(if(weeks_on = 0, count, 0)) AS order_count"),
            F.expr("median(if(weeks_on > 0, count, NULL)) AS expected_count"),
            F.expr("count_if(weeks_on > 0) AS weeks_known"),
        )
        .where(F.col("weeks_known") == lookback_weeks)
        .where(F.col("hour_start") <= hourly_counts.select(F.max("hour")).scalar())
    )
    deviation = F.col("order_count") - F.col("expected_count")
    threshold = F.greatest(
        F.col("expected_count") * SPIKE_SHARE,
        F.sqrt("expected_count") * SPIKE_DEVIATIONS,
    )
    direction = F.when(deviation > 0, "spike").otherwise("dip").alias("direction")
    anomalies = with_baseline.where(F.abs(deviation) > threshold)
    return anomalies.select("hour_start", "order_count", "expected_count", direction)


def run_order_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order counts and amounts by status at hourly, daily, weekly and monthly grains."""
    return order_trends(Inputs(spark, data_dir).orders)


def run_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily order growth per cuisine."""
    inputs = Inputs(spark, data_dir)
    return compute_daily_growth(inputs.orders, inputs.restaurants)


def run_demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cuisine's demand and delivery time by weekday and hour."""
    inputs = Inputs(spark, data_dir)
    return build_demand_heatmap(inputs.orders, inputs.restaurants)


def run_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect demand spikes and ingestion outages against the same hour in previous weeks."""
    return demand_spikes(Inputs(spark, data_dir).orders)
