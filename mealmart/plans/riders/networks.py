"""Connected components and delay attribution on the restaurant-rider delivery graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions.orders import is_delivered
from mealmart.functions.structs import named_struct
from mealmart.operators.frames import create_empty_df, union_all, filter_not_null
from mealmart.operators.graphs import connected_components
from mealmart.operators.joins import join_lookup
from mealmart.sources.inputs import Inputs
from mealmart.sources.workspace import materialize

ITERATIONS = 10
# Shrinkage prior: each effect is estimated with this many extra deliveries at the overall mean.
PRIOR_DELIVERIES = 5

# Iterations within one query plan reuse the shuffles of the restaurant-rider pairs.
_ITERATIONS_PER_PLAN = 3


def find_delivery_networks(orders: DataFrame) -> DataFrame:
    """Group restaurants and riders into networks, the connected components of the delivery graph.

    Each network is identified by its smallest restaurant id.
    """
    edges = _filter_deliveries(orders).select(
        named_struct(is_rider=F.lit(False), id=F.col("restaurant_id")).alias("source"),
        named_struct(is_rider=F.lit(True), id=F.col("rider_id")).alias("target"),
    )
    members = connected_components(edges).select("component", "node.*")
    networks = members.groupBy("component").agg(
        F.expr("min(id) FILTER (WHERE NOT is_rider) AS network_id"),
        F.expr("count_if(NOT is_rider) AS restaurant_count"),
        F.expr("count_if(is_rider) AS rider_count"),
    )
    return join_lookup(members, networks, "component").selectExpr(
        "if(is_rider, 'rider', 'restaurant') AS member_kind",
        "id AS member_id",
        "network_id",
        "restaurant_count",
        "rider_count",
    )


def attribute_delays(orders: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Estimate delivery time per restaurant and per rider, each adjusted for the other's effect.

    Fits ``minutes = overall mean + restaurant effect + rider effect`` by backfitting: each side's
    effects are in turn set to the regularized mean residual, holding the other side fixed.
    """
    pairs = (
        _filter_deliveries(orders)
        .where("delivery_time > 0")
        .groupBy("restaurant_id", "rider_id")
        .agg(F.count("*").alias("deliveries"), F.sum("delivery_time").alias("minutes"))
    )
    pairs = materialize(pairs, "restaurant-riders")
    overall_mean = pairs.selectExpr("sum(minutes) / sum(deliveries)").first()[0] or 0.0

    riders = create_empty_df(orders.sparkSession, "rider_id bigint, effect double")
    for iteration in range(1, iterations):
        restaurants = _fit_effects(pairs, "restaurant_id", riders, overall_mean)
        riders = _fit_effects(pairs, "rider_id", restaurants, overall_mean)
        if iteration % _ITERATIONS_PER_PLAN == 0:
            riders = materialize(riders, "rider-effects")
    restaurants = materialize(
        _fit_effects(pairs, "restaurant_id", riders, overall_mean), "effects"
    )
    riders = _fit_effects(pairs, "rider_id", restaurants, overall_mean)
    return union_all(
        effects.select(
            F.lit(kind).alias("party_kind"),
            F.col(f"{kind}_id").alias("party_id"),
            "deliveries",
            "mean_minutes",
            (F.col("effect") + overall_mean).alias("adjusted_minutes"),
        )
        for kind, effects in [("restaurant", restaurants), ("rider", riders)]
    )


def run_delivery_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the disjoint delivery networks of restaurants and riders."""
    return find_delivery_networks(Inputs(spark, data_dir).orders)


def run_delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute delivery delays to restaurants and riders by estimating their effects jointly."""
    return attribute_delays(Inputs(spark, data_dir).orders)


def _filter_deliveries(orders: DataFrame) -> DataFrame:
    return filter_not_null(orders, "restaurant_id", "rider_id").where(is_delivered())


def _fit_effects(
    pairs: DataFrame, key: str, other_effects: DataFrame, overall_mean: float
) -> DataFrame:
    """Estimate the ``effect`` for each ``key``, holding ``other_effects`` fixed."""
    other_key = other_effects.columns[0]
    residual = F.col("minutes") - F.col("deliveries") * (
        F.zeroifnull("effect") + overall_mean
    )
    return (
        join_lookup(pairs, other_effects.select(other_key, "effect"), other_key)
        .groupBy(key)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.expr("sum(minutes) / sum(deliveries) AS mean_minutes"),
            (F.sum(residual) / (F.sum("deliveries") + PRIOR_DELIVERIES)).alias(
                "effect"
            ),
        )
    )
