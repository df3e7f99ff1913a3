"""Rank restaurants with PageRank on the graph of customer switches between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions import times
from mealmart.operators.frames import filter_not_null
from mealmart.operators.graphs import page_rank
from mealmart.operators.neighbours import find_adjacent_pairs
from mealmart.operators.running import (
    CHUNK_COLUMN,
    HOT_KEY_ROWS,
    chunk_hot_keys,
    find_hot_keys,
)
from mealmart.sources.inputs import Inputs
from mealmart.sources.workspace import materialize

ITERATIONS = 15
DAMPING = 0.85


def switches(orders: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return edges whose ``weight`` counts customer switches from ``source`` to ``target``.

    A switch is a pair of consecutive visits to different restaurants. Visits for hot customer keys
    are sorted in hourly chunks to limit skew.
    """
    hot_keys = find_hot_keys(_filter_valid_visits(orders), "customer_id", hot_key_rows)
    hour = times.period_number(F.col("order_date"), times.HOUR)
    visit = F.struct("order_date", "restaurant_id")
    return (
        find_adjacent_pairs(
            chunk_hot_keys(_filter_valid_visits(orders), hot_keys, hour),
            ["customer_id"],
            visit,
            [CHUNK_COLUMN],
        )
        .selectExpr("earlier.restaurant_id AS source", "later.restaurant_id AS target")
        .where("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def compute_switch_rank(
    orders: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return each visited restaurant's incoming switch count and PageRank in the switch graph."""
    edges = materialize(switches(orders), "switches")
    incoming = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("incoming")
    )
    nodes = (
        _filter_valid_visits(orders)
        .select(F.col("restaurant_id").alias("node"))
        .distinct()
    )
    nodes = materialize(nodes.join(incoming, "node", "left"), "restaurants")
    return page_rank(nodes, edges, iterations, damping).select(
        F.col("node").alias("restaurant_id"),
        F.zeroifnull("incoming").alias("switches_in"),
        "score",
    )


def run_restaurant_switch_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score restaurants by incoming switches, giving more weight to highly ranked sources."""
    return compute_switch_rank(Inputs(spark, data_dir).orders)


def _filter_valid_visits(orders: DataFrame) -> DataFrame:
    return filter_not_null(orders, "customer_id", "order_date", "restaurant_id")
