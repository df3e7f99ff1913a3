"""Predict delivery time and cancellation risk when an order is placed.

Both models use only data available at that point: the order's ids, time, value and fee, the
dimensions, and the outcomes of orders placed before the training cutoff.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions import times
from mealmart.functions.orders import is_cancelled, is_delivered
from mealmart.models.evaluation import (
    QualityMetrics,
    report_quality,
    evaluate_risk_scores,
)
from mealmart.models.regression import Regression, clamp_sql
from mealmart.models.releases import (
    get_latest_release,
    create_release,
    read_results,
    write_results,
)
from mealmart.operators.frames import filter_not_null
from mealmart.operators.percentiles import (
    count_by_delivery_time,
    delivery_time_percentile,
)
from mealmart.operators.star import join_dimensions, get_min_attributes
from mealmart.sources.inputs import Inputs
from mealmart.sources.workspace import new_output_path

TRAINED_BEFORE = datetime(2024, 8, 1)

_ORDER_NUMERIC_FEATURES = {
    "value": f"ln({clamp_sql('order_value', 100, 10000)} / 600)",
    "fee": f"{clamp_sql('delivery_fee', 10, 100)} - 35",
    "restaurant_rating": f"{clamp_sql('restaurant_rating', 1, 5)} - 3.5",
}
_ORDER_CATEGORICAL_FEATURES = {
    "restaurant": "restaurant_id",
    "cuisine": "lower(trim(cuisine))",
    "hour": "hour(order_date)",
}

DELIVERY_TIME_MODEL = Regression(
    binary=False,
    numbers={
        **_ORDER_NUMERIC_FEATURES,
        "rider_rating": f"{clamp_sql('rider_rating', 1, 5)} - 3.5",
    },
    categories={
        **_ORDER_CATEGORICAL_FEATURES,
        "rider": "rider_id",
        "vehicle": "lower(trim(vehicle))",
    },
)
CANCELLATION_MODEL = Regression(
    binary=True,
    numbers=_ORDER_NUMERIC_FEATURES,
    categories={**_ORDER_CATEGORICAL_FEATURES, "customer": "customer_id"},
)


def predict_delivery_times(
    orders: DataFrame,
    restaurants: DataFrame,
    riders: DataFrame,
    target: str,
    training_cutoff: datetime = TRAINED_BEFORE,
) -> DataFrame:
    """Train on deliveries ordered before the cutoff and predict delivery times for later ones.

    Publishes the model, predictions, and model and baseline errors as a release under ``target``.
    """
    deliveries = filter_not_null(orders, "delivery_time").where(is_delivered())
    examples = join_dimensions(
        deliveries, _get_restaurant_features(restaurants), _get_rider_features(riders)
    )
    train_df, test_df = _split_by_date(examples, training_cutoff)
    with create_release(orders.sparkSession, target) as release:
        model_path = (release / "model").path
        DELIVERY_TIME_MODEL.train(
            train_df.withColumnRenamed("delivery_time", "label"), model_path
        )
        predictions = DELIVERY_TIME_MODEL.score(
            test_df, model_path, "predicted_minutes"
        )
        predictions = predictions.select(
            "order_id", "order_date", "delivery_time", "predicted_minutes"
        )
        predictions = write_results(release, predictions)
        report_quality(
            release,
            _compute_error_metrics(
                predictions, _split_by_date(deliveries, training_cutoff)[0]
            ),
        )
    return read_results(get_latest_release(orders.sparkSession, target))


def predict_cancellations(
    orders: DataFrame,
    restaurants: DataFrame,
    target: str,
    training_cutoff: datetime = TRAINED_BEFORE,
) -> DataFrame:
    """Train on finished orders before the cutoff and predict cancellation risk for later ones.

    Publishes the model, predictions and quality metrics as a release under ``target``.
    """
    finished_orders = orders.where(is_delivered() | is_cancelled()).withColumn(
        "cancelled", is_cancelled()
    )
    train_df, test_df = _split_by_date(
        join_dimensions(finished_orders, _get_restaurant_features(restaurants)),
        training_cutoff,
    )
    with create_release(orders.sparkSession, target) as release:
        model_path = (release / "model").path
        CANCELLATION_MODEL.train(
            train_df.withColumnRenamed("cancelled", "label"), model_path
        )
        predictions = CANCELLATION_MODEL.score(test_df, model_path, "cancel_risk")
        predictions = predictions.select(
            "order_id", "order_date", "cancelled", "cancel_risk"
        )
        predictions = write_results(release, predictions)
        report_quality(
            release, evaluate_risk_scores(predictions, "cancel_risk", "cancelled")
        )
    return read_results(get_latest_release(orders.sparkSession, target))


def run_delivery_time_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train the delivery time model and evaluate it on held-out orders."""
    inputs = Inputs(spark, data_dir)
    target = target or new_output_path(spark, "delivery-time-model")
    return predict_delivery_times(
        inputs.orders, inputs.restaurants, inputs.riders, target
    )


def run_cancellation_risk_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train the cancellation risk model and evaluate it on held-out orders."""
    inputs = Inputs(spark, data_dir)
    target = target or new_output_path(spark, "cancellation-model")
    return predict_cancellations(inputs.orders, inputs.restaurants, target)


def _get_restaurant_features(restaurants: DataFrame) -> DataFrame:
    return get_min_attributes(
        restaurants, cuisine="cuisine_type", restaurant_rating="restaurant_rating"
    )


def _get_rider_features(riders: DataFrame) -> DataFrame:
    return get_min_attributes(
        riders, vehicle="rider_vehicle_type", rider_rating="rider_rating"
    )


def _split_by_date(orders: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split orders into those dated before ``cutoff`` and those dated at or after it."""
    is_before_cutoff = F.col("order_date") < times.instant(cutoff)
    return orders.where(is_before_cutoff), orders.where(~is_before_cutoff)


def _compute_error_metrics(
    predictions: DataFrame, train_df: DataFrame
) -> QualityMetrics:
    """Compute the mean absolute error of the model and of a training-median baseline."""
    median = (
        count_by_delivery_time(train_df).select(delivery_time_percentile(0.5)).scalar()
    )
    error_metrics = predictions.withColumn("median", median).selectExpr(
        "count(*) AS test_rows",
        "avg(abs(delivery_time - predicted_minutes)) AS mean_absolute_error",
        "avg(abs(delivery_time - median)) AS baseline_error",
    )
    return error_metrics.first().asDict()
