"""Compute anomaly scores for orders against their customer and restaurant profiles.

A profile holds counts and sums per entity, and is smoothed toward the global profile when the
entity has few orders. Scoring is leave-one-out: an order is compared with its entities' other
orders, so an outlier cannot mask itself. All scores are on the scale of standard deviations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions.orders import order_day
from mealmart.functions.structs import named_struct
from mealmart.operators.frames import filter_not_null
from mealmart.operators.star import join_dimensions, get_min_attributes
from mealmart.sources.inputs import Inputs
from mealmart.sources.versioned_table import publish
from mealmart.sources.workspace import new_output_path

# Number of other orders at which an entity's profile has the same weight as the global profile.
PRIOR_ORDERS = 10
HOURS_PER_DAYPART = 4

# Signed transforms that make typical amounts roughly normal and negative amounts outliers.
_AMOUNTS = {
    "value": "signum(order_value) * log1p(abs(order_value))",
    "tip": "signum(tip_amount) * sqrt(abs(tip_amount))",
}
_DAYPART = f"int(hour(order_date) DIV {HOURS_PER_DAYPART})"
_DAYPARTS = range(24 // HOURS_PER_DAYPART)
_MIN_VARIANCE = 0.01


def build_order_profiles(orders: DataFrame, *keys: str) -> DataFrame:
    """Aggregate counts and sums into a ``habits`` struct by ``keys``, or globally without keys."""
    amount_stats = {
        name: F.expr(
            f"struct(count({amount}) AS n, zeroifnull(sum({amount})) AS total, "
            f"zeroifnull(sum(pow({amount}, 2))) AS squares)"
        )
        for name, amount in _AMOUNTS.items()
    }
    daypart_counts = [
        F.expr(f"count_if({_DAYPART} = {daypart})") for daypart in _DAYPARTS
    ]
    profile = named_struct(**amount_stats, dayparts=F.array(*daypart_counts))
    return orders.groupBy(*keys).agg(profile.alias("habits"))


def score_orders(
    orders: DataFrame, customers: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Add anomaly scores for each order's value, tip and hour, and their root sum of squares.

    ``main_reason`` names the highest of the three. A missing value scores 0. Cuisine and account
    age are included as context for manual review.
    """

    def build_entity_profiles(entity: str, attributes: DataFrame) -> DataFrame:
        key = f"{entity}_id"
        profiles = build_order_profiles(
            filter_not_null(orders, key), key
        ).withColumnRenamed("habits", entity)
        return profiles.join(attributes, key, "left")

    enriched = join_dimensions(
        orders,
        build_entity_profiles(
            "restaurant", get_min_attributes(restaurants, cuisine="cuisine_type")
        ),
        build_entity_profiles(
            "customer", get_min_attributes(customers, registered="registration_date")
        ),
    ).withColumn("everyone", build_order_profiles(orders).scalar())
    scores = {**{name: _amount_score(name) for name in _AMOUNTS}, "hour": _hour_score()}
    scored = enriched.select(
        *orders.columns,
        "cuisine",
        F.datediff(order_day(), "registered").alias("account_days"),
        *(F.zeroifnull(score).alias(f"{name}_score") for name, score in scores.items()),
    )
    total_score = F.sqrt(sum(F.pow(f"{name}_score", 2) for name in scores))
    top_score = F.greatest(
        *(
            named_struct(score=F.col(f"{name}_score"), reason=F.lit(name))
            for name in scores
        )
    )
    return scored.withColumns(
        {
            "unusual_score": total_score,
            "main_reason": F.when(total_score > 0, top_score["reason"]),
        }
    )


def run_unusual_order_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish an anomaly score for each order, used to prioritize abuse checks."""
    inputs = Inputs(spark, data_dir)
    scores = score_orders(inputs.orders, inputs.customers, inputs.restaurants)
    return publish(scores, target or new_output_path(spark, "unusual-orders"))


def _amount_score(name: str) -> Column:
    """Return the absolute z-score, using both entities' means and the customer's variance."""
    amount = F.expr(_AMOUNTS[name])

    def global_moment(moment: str) -> Column:
        return F.try_divide(f"everyone.{name}.{moment}", f"everyone.{name}.n")

    def smoothed_moment(entity: str, moment: str, own_value: Column) -> Column:
        leave_one_out_sum = F.col(f"{entity}.{name}.{moment}") - own_value
        weight = F.col(f"{entity}.{name}.n") + (PRIOR_ORDERS - 1)
        return F.coalesce(
            (leave_one_out_sum + global_moment(moment) * PRIOR_ORDERS) / weight,
            global_moment(moment),
        )

    customer_mean = smoothed_moment("customer", "total", amount)
    expected = (
        customer_mean
        + smoothed_moment("restaurant", "total", amount)
        - global_moment("total")
    )
    variance = (
        smoothed_moment("customer", "squares", amount * amount)
        - customer_mean * customer_mean
    )
    return F.abs(amount - expected) / F.sqrt(F.greatest(variance, F.lit(_MIN_VARIANCE)))


def _hour_score() -> Column:
    """Score the rarity of the order's daypart relative to the customer's most frequent one."""
    global_counts = [F.col("everyone.dayparts")[daypart] for daypart in _DAYPARTS]
    global_total = sum(global_counts).cast("double")
    weights = F.array(
        *(
            F.zeroifnull(F.col("customer.dayparts")[daypart]) * global_total
            + global_count * PRIOR_ORDERS
            for daypart, global_count in enumerate(global_counts)
        )
    )
    own_weight = F.nvl2("customer", global_total, F.lit(0))
    rarity = F.try_divide(
        F.array_max(weights), F.get(weights, F.expr(_DAYPART)) - own_weight
    )
    return F.sqrt(2 * F.log(rarity))
