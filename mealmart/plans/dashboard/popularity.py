"""Restaurant and cuisine rankings by order count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealmart.functions.bitsets import count_bits, bitmap_word_agg, bitmap_word_index
from mealmart.functions.orders import order_week
from mealmart.operators.frames import filter_not_null
from mealmart.operators.joins import join_lookup
from mealmart.operators.ranking import top_n_per_group
from mealmart.operators.running import chunk_by_range, add_exclusive_prefix_sums
from mealmart.operators.star import join_dimensions, deduplicate_dimension, with_cuisine
from mealmart.sources.inputs import Inputs
from mealmart.sources.workspace import materialize


def popular_restaurants(
    orders: DataFrame, restaurants: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` restaurants by order count, breaking ties by ascending id."""
    order_by = [F.desc("order_count"), "restaurant_id"]
    counts = _count_orders_and_customers(
        filter_not_null(orders, "restaurant_id"), "restaurant_id"
    )
    top_restaurants = (
        counts.orderBy(*order_by)
        .limit(limit)
        .withColumn("popularity_rank", F.row_number().over(Window.orderBy(*order_by)))
    )
    return join_dimensions(top_restaurants, deduplicate_dimension(restaurants)).select(
        "popularity_rank",
        "restaurant_id",
        "restaurant_name",
        "cuisine_type",
        "order_count",
        "customer_count",
    )


def rank_cuisines(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Rank all cuisines by order count, with their order share and distinct customer count.

    Cuisine is free text, so the ranking does not assume low cardinality.
    """
    order_by = [F.desc("order_count"), F.asc_nulls_last("cuisine")]
    counts = _count_orders_and_customers(with_cuisine(orders, restaurants), "cuisine")
    counts = chunk_by_range(counts, order_by)
    total_orders = counts.select(F.sum("order_count")).scalar()
    return add_exclusive_prefix_sums(counts, [], order_by, ahead=F.lit(1)).select(
        (F.col("ahead") + 1).cast("int").alias("popularity_rank"),
        "cuisine",
        "order_count",
        (F.col("order_count") / total_orders).alias("order_share"),
        "customer_count",
    )


def rank_weekly_cuisine_leaders(
    orders: DataFrame, restaurants: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the top restaurants by order count per cuisine and week, with their prior-week rank.

    The previous rank may fall anywhere in that week's ranking. It is computed by counting the
    restaurants ranked above each top restaurant, which avoids a full sort of any week.
    """
    weekly_counts = (
        filter_not_null(orders, "order_date", "restaurant_id")
        .groupBy("restaurant_id", order_week().alias("week_start"))
        .agg(F.count("*").alias("order_count"))
    )
    previous_week_window = (
        Window.partitionBy("restaurant_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    with_previous_count = weekly_counts.withColumn(
        "previous_count", F.max("order_count").over(previous_week_window)
    )
    top_restaurants = top_n_per_group(
        with_cuisine(with_previous_count, restaurants),
        ["week_start", "cuisine"],
        [F.desc("order_count"), "restaurant_id"],
        limit,
        rank="week_rank",
    )
    top_restaurants = materialize(top_restaurants, "weekly-leaders")
    # Use a struct as a null-safe join key so that null cuisines match.
    previous_week_counts = with_cuisine(weekly_counts, restaurants).select(
        F.struct(F.date_add("week_start", 7).alias("week_start"), "cuisine").alias(
            "chart"
        ),
        F.col("restaurant_id").alias("rival_id"),
        F.col("order_count").alias("rival_count"),
    )
    keyed_top_restaurants = top_restaurants.withColumn(
        "chart", F.struct("week_start", "cuisine")
    )
    previous_ranks = (
        join_lookup(previous_week_counts, keyed_top_restaurants, "chart")
        .where("(-rival_count, rival_id) <= (-previous_count, restaurant_id)")
        .where("previous_count IS NOT NULL")
        .groupBy("week_start", "restaurant_id")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return top_restaurants.join(
        previous_ranks, ["week_start", "restaurant_id"], "left"
    ).select(
        "week_start",
        "cuisine",
        "week_rank",
        "restaurant_id",
        "order_count",
        "previous_rank",
    )


def run_popular_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten restaurants by order count."""
    inputs = Inputs(spark, data_dir)
    return popular_restaurants(inputs.orders, inputs.restaurants)


def run_popular_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cuisines by order count and report distinct customers for each."""
    inputs = Inputs(spark, data_dir)
    return rank_cuisines(inputs.orders, inputs.restaurants)


def run_weekly_cuisine_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three restaurants per cuisine and week, with their prior-week rank."""
    inputs = Inputs(spark, data_dir)
    return rank_weekly_cuisine_leaders(inputs.orders, inputs.restaurants)


def _count_orders_and_customers(orders: DataFrame, key: str) -> DataFrame:
    return (
        orders.groupBy(key, bitmap_word_index("customer_id"))
        .agg(
            F.count("*").alias("orders"),
            bitmap_word_agg("customer_id").alias("customers"),
        )
        .groupBy(key)
        .agg(
            F.sum("orders").alias("order_count"),
            count_bits("customers").alias("customer_count"),
        )
    )
