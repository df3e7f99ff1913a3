"""Customer RFM (recency, frequency, monetary value) scores and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions.orders import is_delivered, money_sum, order_day, order_month
from mealmart.functions.structs import explode_structs, named_struct
from mealmart.operators.frames import filter_not_null
from mealmart.operators.running import CHUNK_COLUMN, add_exclusive_prefix_sums
from mealmart.operators.star import get_min_attributes
from mealmart.sources.inputs import Inputs
from mealmart.sources.workspace import materialize

SCORED_ON = date(2024, 9, 1)
SCORE_LEVELS = 5

# The integer SQL expression that each score ranks customers by; higher is better.
_RFM_METRICS = {
    "recency_score": "bigint(-days_since)",
    "frequency_score": "deliveries",
    "spend_score": "bigint(spend * 100)",
}


def compute_rfm_scores(orders: DataFrame, scored_on: date) -> DataFrame:
    """Score each customer's recency, frequency and spend by quintile.

    Ties get the same score. Exact score thresholds are computed from counts per value, which
    avoids sorting the customer rows.
    """
    customer_metrics = (
        filter_not_null(orders, "customer_id", "order_date", "order_value")
        .where(is_delivered())
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(scored_on), F.max(order_day())).alias("days_since"),
            F.count("*").alias("deliveries"),
            money_sum("order_value").alias("spend"),
        )
    )
    customer_metrics = materialize(customer_metrics, "customer-values")
    thresholds = _compute_score_thresholds(customer_metrics)
    scores = {
        score: F.expr(
            " + ".join(
                [
                    "1",
                    *(
                        f"int({metric} >= {threshold})"
                        for threshold in thresholds[score]
                    ),
                ]
            )
        )
        for score, metric in _RFM_METRICS.items()
    }
    return customer_metrics.withColumns(scores)


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers and retention by registration month and months since then."""
    registered = filter_not_null(customers, "registration_date")
    cohorts = get_min_attributes(registered, since="registration_date").select(
        "customer_id", F.trunc("since", "month").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    months_since = F.months_between("order_month", "cohort_month").cast("int")
    activity = (
        filter_not_null(orders, "customer_id", "order_date")
        .groupBy("customer_id", order_month().alias("order_month"))
        .count()
        .join(cohorts, "customer_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"), F.sum("count").alias("order_count")
        )
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "order_count",
        F.expr("active_customers / cohort_size AS retention"),
    )


def run_customer_value_scores(
    spark: SparkSession, data_dir: str, scored_on: date = SCORED_ON
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and spend."""
    return compute_rfm_scores(Inputs(spark, data_dir).orders, scored_on)


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for each registration cohort."""
    inputs = Inputs(spark, data_dir)
    return compute_cohort_retention(inputs.orders, inputs.customers)


def _compute_score_thresholds(customer_metrics: DataFrame) -> dict[str, list[int]]:
    """Return each score's minimum metric values for levels 2 to 5, omitting unreached levels."""
    metric_structs = [
        named_struct(score=F.lit(score), merit=F.expr(metric))
        for score, metric in _RFM_METRICS.items()
    ]
    counts = (
        customer_metrics.select(explode_structs(*metric_structs))
        .groupBy("score", "merit")
        .count()
    )
    chunked = counts.withColumn(CHUNK_COLUMN, F.shiftright("merit", 16))
    cumulative_counts = add_exclusive_prefix_sums(
        chunked, ["score"], ["merit"], worse=F.col("count")
    )
    customer_count = customer_metrics.count()
    threshold_exprs = [
        F.expr(
            f"min(merit) FILTER (WHERE worse * {SCORE_LEVELS} >= {level * customer_count})"
        )
        for level in range(1, SCORE_LEVELS)
    ]
    threshold_rows = (
        cumulative_counts.groupBy("score")
        .agg(F.array_compact(F.array(*threshold_exprs)))
        .collect()
    )
    return {score: [] for score in _RFM_METRICS} | dict(threshold_rows)
