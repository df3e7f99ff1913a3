"""Score the risk of orders held for abuse review, using a model trained on staff decisions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions import times
from mealmart.models.evaluation import report_quality, evaluate_risk_scores
from mealmart.models.order_outcomes import TRAINED_BEFORE
from mealmart.models.regression import Regression, clamp_sql
from mealmart.models.releases import (
    get_latest_release,
    create_release,
    read_results,
    write_results,
)
from mealmart.models.unusual_orders import score_orders
from mealmart.operators.frames import union_all, filter_not_null
from mealmart.sources.inputs import Inputs
from mealmart.sources.workspace import materialize, new_output_path

ABUSE_MODEL = Regression(
    binary=True,
    numbers={
        "odd_value": clamp_sql("value_score", 0, 8),
        "odd_tip": clamp_sql("tip_score", 0, 8),
        "odd_hour": clamp_sql("hour_score", 0, 8),
        "value": f"ln({clamp_sql('order_value', 100, 10000)} / 600)",
        "tip": f"sqrt({clamp_sql('tip_amount', 0, 400)}) - 5",
        "new_account": f"1 - {clamp_sql('account_days', 0, 60)} / 60",
    },
    categories={"hour": "hour(order_date)", "customer": "customer_id"},
)


def predict_abuse(
    held_orders: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    restaurants: DataFrame,
    target: str,
    trained_before: datetime = TRAINED_BEFORE,
) -> DataFrame:
    """Train on reviewed orders placed before the cutoff, and score the remaining ``held_orders``.

    Each held order is compared with its customer and restaurant baselines from ``orders``. The
    model, its scores and its metrics on later reviews are published as a release under ``target``.
    """
    all_orders = union_all([orders, held_orders.withColumn("is_held", F.lit(True))])
    features = score_orders(all_orders, customers, restaurants).where("is_held")
    is_abuse = F.expr(
        "CASE review_outcome WHEN 'abuse' THEN true WHEN 'cleared' THEN false END"
    )
    features = materialize(features.withColumn("label", is_abuse), "held-orders")
    is_before_cutoff = F.coalesce(
        F.col("order_date") < times.instant(trained_before), F.lit(False)
    )
    is_train = is_before_cutoff & F.isnotnull("label")
    with create_release(held_orders.sparkSession, target) as release:
        model_path = (release / "model").path
        ABUSE_MODEL.train(features.where(is_train), model_path)
        scored = ABUSE_MODEL.score(features.where(~is_train), model_path, "abuse_risk")
        scored = scored.select("order_id", "order_date", "review_outcome", "abuse_risk")
        labelled = filter_not_null(
            write_results(release, scored).withColumn("label", is_abuse), "label"
        )
        report_quality(release, evaluate_risk_scores(labelled, "abuse_risk", "label"))
    return read_results(get_latest_release(held_orders.sparkSession, target))


def run_abuse_review_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train the abuse model and score held orders, so that staff can review the riskiest first."""
    inputs = Inputs(spark, data_dir)
    target = target or new_output_path(spark, "abuse-model")
    tables = inputs.held_orders, inputs.orders, inputs.customers, inputs.restaurants
    return predict_abuse(*tables, target)
