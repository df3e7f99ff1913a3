"""Predict customer churn: which customers will place no orders in an upcoming month."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions.orders import order_day, order_month
from mealmart.models.evaluation import report_quality, evaluate_risk_scores
from mealmart.models.regression import Regression, clamp_sql
from mealmart.models.releases import (
    get_latest_release,
    create_release,
    read_results,
    write_results,
)
from mealmart.operators.frames import filter_not_null
from mealmart.operators.star import get_min_attributes
from mealmart.sources.inputs import Inputs
from mealmart.sources.workspace import new_output_path

PREDICTED_MONTH = date(2024, 8, 1)

# Counts use fixed lookback windows, so they are comparable between the training and scoring months.
CHURN_MODEL = Regression(
    binary=True,
    numbers={
        "last_month": "sqrt(orders_30_days)",
        "last_two_months": "sqrt(orders_60_days)",
        "monthly_rate": "sqrt(30 * past_orders / (least(days_since_first, 365) + 30))",
        "silence": "least(days_since_last, 60) / 30",
        "new_account": f"1 - {clamp_sql('account_days', 0, 60)} / 60",
    },
)


def build_customer_snapshot(
    orders: DataFrame, customers: DataFrame, month: date
) -> DataFrame:
    """Return features as of the start of ``month`` for each customer with prior orders.

    The ``churned`` label is true if the customer placed no orders during that month.
    """
    days_ago = F.datediff(F.lit(month), order_day())
    past_order_age = F.when(days_ago > 0, days_ago)
    registration_dates = get_min_attributes(customers, registered="registration_date")
    return (
        filter_not_null(orders, "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            F.count(past_order_age).alias("past_orders"),
            F.count_if(past_order_age <= 30).alias("orders_30_days"),
            F.count_if(past_order_age <= 60).alias("orders_60_days"),
            F.min(past_order_age).alias("days_since_last"),
            F.max(past_order_age).alias("days_since_first"),
            F.bool_and(order_month() != F.lit(month)).alias("churned"),
        )
        .where("past_orders > 0")
        .join(registration_dates, "customer_id", "left")
        .withColumn("account_days", F.datediff(F.lit(month), "registered"))
    )


def predict_churn(
    orders: DataFrame, customers: DataFrame, target: str, month: date = PREDICTED_MONTH
) -> DataFrame:
    """Train on the previous month's churn, and score each customer's churn risk for ``month``.

    The model, its predictions and its metrics are published as a new release under ``target``.
    """
    month = month.replace(day=1)
    previous_month = (month - timedelta(days=1)).replace(day=1)
    train_snapshot = build_customer_snapshot(orders, customers, previous_month)
    current_snapshot = build_customer_snapshot(orders, customers, month)
    with create_release(orders.sparkSession, target) as release:
        model_path = (release / "model").path
        CHURN_MODEL.train(
            train_snapshot.withColumnRenamed("churned", "label"), model_path
        )
        scored = CHURN_MODEL.score(current_snapshot, model_path, "churn_risk")
        scored = scored.select("customer_id", "past_orders", "churned", "churn_risk")
        scored = write_results(release, scored)
        report_quality(release, evaluate_risk_scores(scored, "churn_risk", "churned"))
    return read_results(get_latest_release(orders.sparkSession, target))


def run_customer_churn_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict monthly customer churn, and evaluate the predictions against actual outcomes."""
    inputs = Inputs(spark, data_dir)
    target = target or new_output_path(spark, "churn-model")
    return predict_churn(inputs.orders, inputs.customers, target)
