"""Segment customers by order frequency, average order value and how often they tip."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions.orders import is_delivered, safe_divide
from mealmart.models.releases import get_latest_release, create_release
from mealmart.operators.frames import filter_not_null
from mealmart.sources.inputs import Inputs
from mealmart.sources.workspace import materialize, new_output_path

SEGMENT_COUNT = 5
FEATURE_COLUMNS = ("log_deliveries", "log_value", "tipped_share")


def customer_habits(orders: DataFrame) -> DataFrame:
    """Compute each customer's clustering features from delivered orders with a positive value."""
    delivery_count = F.count("*")
    return (
        filter_not_null(orders, "customer_id")
        .where(is_delivered() & (F.col("order_value") > 0))
        .groupBy("customer_id")
        .agg(
            F.log(delivery_count).alias("log_deliveries"),
            F.log(safe_divide(F.sum("order_value"), delivery_count)).alias("log_value"),
            (F.count_if(F.col("tip_amount") > 0) / delivery_count).alias(
                "tipped_share"
            ),
        )
    )


def fit_segments(
    features: DataFrame, path: str, segment_count: int = SEGMENT_COUNT, seed: int = 0
) -> None:
    """Fit k-means on standardized features and publish the pipeline as a release under ``path``."""
    scaler = StandardScaler(inputCol="habits", outputCol="features", withMean=True)
    segment_count = _choose_segment_count(features, at_most=segment_count)
    kmeans = KMeans(
        k=segment_count, seed=seed, maxIter=50, tol=0.005, predictionCol="segment_no"
    )
    with create_release(features.sparkSession, path) as release:
        Pipeline(stages=[scaler, kmeans]).fit(_assemble_features(features)).save(
            (release / "model").path
        )


def assign_segments(features: DataFrame, path: str) -> DataFrame:
    """Add each customer's ``segment_no`` using the latest model released under ``path``."""
    model_dir = get_latest_release(features.sparkSession, path) / "model"
    assignments = PipelineModel.load(model_dir.path).transform(
        _assemble_features(features)
    )
    return assignments.select(*features.columns, "segment_no")


def run_customer_segments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit up to five segments on ordering behaviour and assign each customer to one."""
    features = materialize(
        customer_habits(Inputs(spark, data_dir).orders), "customer-habits"
    )
    if _choose_segment_count(features, at_most=2) < 2:
        return features.withColumn("segment_no", F.lit(0))
    target = target or new_output_path(spark, "customer-segments")
    fit_segments(features, target)
    return assign_segments(features, target)


def _choose_segment_count(features: DataFrame, at_most: int) -> int:
    """Cap the segment count at the number of distinct feature vectors; k-means fails above it."""
    return len(features.select(*FEATURE_COLUMNS).distinct().take(at_most))


def _assemble_features(features: DataFrame) -> DataFrame:
    return features.withColumn("habits", array_to_vector(F.array(*FEATURE_COLUMNS)))
