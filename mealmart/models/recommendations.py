"""Recommend restaurants that a customer has not visited.

Two restaurants are neighbours if customers often order from them consecutively. This generates one
pair per visit, whereas comparing all of a customer's restaurants would be quadratic. Candidates are
the neighbours of a customer's visited restaurants. If there are too few, the list is padded with
the most popular unvisited restaurants.

A candidate's score is its highest edge score from any visited restaurant. Pruning avoids reading a
large chain's thousands of edges for each customer without changing the result: only a restaurant's
top ``visited count + picks`` edges are needed, because any other edge is already outranked by a
full list of unvisited restaurants. Edges are grouped into pages, so the join does one lookup per
page of each visited restaurant rather than one per edge.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions import times
from mealmart.models.evaluation import QualityMetrics, report_quality
from mealmart.models.releases import (
    get_latest_release,
    create_release,
    read_results,
    write_results,
)
from mealmart.operators.frames import union_all, filter_not_null
from mealmart.operators.graphs import symmetrize_edges
from mealmart.operators.joins import join_lookup
from mealmart.operators.ranking import top_n_per_group
from mealmart.operators.running import chunk_by_range, add_exclusive_prefix_sums
from mealmart.operators.sizing import small_tasks
from mealmart.plans.restaurants.switching import switches
from mealmart.sources.inputs import Inputs
from mealmart.sources.workspace import materialize, new_output_path

HISTORY_BEFORE = datetime(2024, 8, 1)
RECOMMENDATIONS_PER_CUSTOMER = 10

_PAIR_KEYS = ["customer_id", "restaurant_id"]
_LINKS_PER_PAGE = 64
# To limit skew, salt each customer's candidates with one bucket per this many visited restaurants.
_RESTAURANTS_PER_CHUNK = 256


class Recommender:
    """An item-based nearest-neighbour recommender trained on the orders in ``history``."""

    def __init__(
        self, history: DataFrame, picks: int = RECOMMENDATIONS_PER_CUSTOMER
    ) -> None:
        self._history = filter_not_null(history, *_PAIR_KEYS, "order_date")
        self._picks = picks
        self._tried = materialize(self._history.select(_PAIR_KEYS).distinct(), "tried")
        visited_counts = self._tried.groupBy("customer_id").agg(
            F.count("*").alias("breadth")
        )
        self._breadths = materialize(visited_counts, "breadths")
        sort_order = [F.desc("count"), "restaurant_id"]
        customer_counts = chunk_by_range(
            self._tried.groupBy("restaurant_id").count(), sort_order
        )
        self._chart = materialize(
            add_exclusive_prefix_sums(
                customer_counts, [], sort_order, chart_place=F.lit(1)
            ),
            "chart",
        )
        self._reach = customer_counts.selectExpr(
            "restaurant_id AS source", "count AS customers"
        )

    def recommend(self) -> DataFrame:
        """Return up to ``picks`` unvisited restaurants per customer, ranked by ``pick_rank``."""
        recommendations = self._best(
            self._suggestions(), F.desc("score"), "restaurant_id"
        )
        with small_tasks(self._tried):
            recommendations = materialize(recommendations, "picks")
        full_lists = recommendations.where(F.col("pick_rank") == self._picks)
        fallbacks = self._popular(
            self._breadths.join(full_lists, "customer_id", "anti")
        )
        customer_lists = recommendations.groupBy("customer_id").agg(
            F.collect_list("restaurant_id").alias("listed")
        )
        fallbacks = join_lookup(
            fallbacks,
            customer_lists.where(F.size("listed") < self._picks),
            "customer_id",
        )
        recommended_ids = F.coalesce("listed", F.array())
        new_fallbacks = fallbacks.where(
            ~F.array_contains(recommended_ids, F.col("restaurant_id"))
        )
        top_fallbacks = top_n_per_group(
            new_fallbacks, ["customer_id"], ["chart_place"], self._picks
        )
        top_fallbacks = top_fallbacks.withColumn(
            "pick_rank", F.size(recommended_ids) + F.col("rank")
        ).select(recommendations.columns)
        return union_all(
            [recommendations, top_fallbacks.where(F.col("pick_rank") <= self._picks)]
        )

    def hits(self, picks: DataFrame, test_orders: DataFrame) -> QualityMetrics:
        """Count existing customers who tried a new restaurant, and how many tried a recommended one.

        The baseline recommends each customer's unvisited restaurants that have the most customers.
        """
        test_visits = (
            filter_not_null(test_orders, *_PAIR_KEYS).select(_PAIR_KEYS).distinct()
        )
        new_visits = materialize(
            test_visits.join(self._tried, _PAIR_KEYS, "anti"), "new-visits"
        )
        # A baseline hit requires a visit to one of the ``breadth + picks`` most popular restaurants.
        ranked_visits = join_lookup(
            join_lookup(new_visits, self._chart, "restaurant_id"),
            self._breadths,
            "customer_id",
        )
        eligible_visits = ranked_visits.where(
            F.col("chart_place") < F.col("breadth") + self._picks
        )
        eligible_customers = eligible_visits.select(self._breadths.columns).distinct()
        baseline = self._best(self._popular(eligible_customers), "chart_place")
        best_ranks = (
            new_visits.join(picks, _PAIR_KEYS, "left")
            .join(
                baseline.withColumnRenamed("pick_rank", "baseline"), _PAIR_KEYS, "left"
            )
            .groupBy("customer_id")
            .agg(
                F.min("pick_rank").alias("pick_rank"),
                F.min("baseline").alias("baseline"),
            )
            .join(self._breadths, "customer_id", "semi")
        )
        counts = best_ranks.selectExpr(
            "count(*) AS test_customers",
            "count(pick_rank) AS hits",
            "count(baseline) AS baseline_hits",
        )
        return counts.first().asDict()

    def _suggestions(self) -> DataFrame:
        """Return scored, unvisited neighbours: a superset of each customer's top ``picks``."""
        visited = materialize(
            join_lookup(self._tried, self._breadths, "customer_id"), "known"
        )
        candidates = union_all([self._offers(visited), visited])
        salt = F.pmod(
            F.xxhash64("restaurant_id"),
            F.ceil(F.col("breadth") / _RESTAURANTS_PER_CHUNK),
        )
        # A null score marks a visited restaurant. All the steps below share a single shuffle.
        unvisited = (
            candidates.select(*_PAIR_KEYS, "score", salt.alias("part"))
            .repartition("customer_id", "part")
            .groupBy(*_PAIR_KEYS, "part")
            .agg(
                F.max("score").alias("score"),
                F.every(F.isnotnull("score")).alias("is_new"),
            )
            .where("is_new")
        )
        sort_order = [F.desc("score"), "restaurant_id"]
        return top_n_per_group(
            unvisited, ["customer_id", "part"], sort_order, self._picks
        ).drop("rank")

    def _offers(self, visited: DataFrame) -> DataFrame:
        """Return the edges from ``visited`` restaurants that could rank in a customer's list."""
        edge = F.struct("place", F.col("target").alias("restaurant_id"), "score")
        page = F.floor(F.col("place") / _LINKS_PER_PAGE).alias("page")
        pages = (
            self._links()
            .groupBy("source", page)
            .agg(F.collect_list(edge).alias("links"))
        )
        pages = materialize(pages, "links")
        page_bounds = pages.groupBy("source").agg(F.max("page").alias("last_page"))
        sources = visited.withColumnRenamed("restaurant_id", "source")
        sources = join_lookup(
            sources,
            materialize(page_bounds.where("last_page > 0"), "extents"),
            "source",
        )
        max_rank = F.col("breadth") + (self._picks - 1)
        last_page = F.least(
            F.zeroifnull("last_page"), F.floor(max_rank / _LINKS_PER_PAGE)
        )
        required_pages = sources.withColumn(
            "page", F.explode(F.sequence(F.lit(0), last_page))
        )
        return (
            join_lookup(required_pages, pages, ["source", "page"])
            .select("customer_id", "breadth", F.inline("links"))
            .where(F.col("place") <= max_rank)
        )

    def _links(self) -> DataFrame:
        """Score edges by switches per source customer and rank them per source as ``place``."""
        edges = (
            symmetrize_edges(switches(self._history))
            .groupBy("source", "target")
            .agg(F.sum("weight").alias("weight"))
        )
        sort_order = [F.desc("weight"), "target"]
        chunked = chunk_by_range(edges, ["source", *sort_order])
        ranked = add_exclusive_prefix_sums(
            chunked, ["source"], sort_order, place=F.lit(1)
        )
        scored = join_lookup(ranked, self._reach, "source")
        return scored.selectExpr(
            "source", "place", "target", "weight / customers AS score"
        )

    def _popular(self, visited_counts: DataFrame) -> DataFrame:
        """Return enough of the most popular unvisited restaurants to fill these customers' lists."""
        ranks = F.explode(F.sequence(F.lit(0), F.col("breadth") + (self._picks - 1)))
        candidates = join_lookup(
            visited_counts.withColumn("chart_place", ranks), self._chart, "chart_place"
        )
        unvisited = filter_not_null(candidates, "restaurant_id").join(
            self._tried, _PAIR_KEYS, "anti"
        )
        return unvisited.select(*_PAIR_KEYS, "chart_place")

    def _best(self, candidates: DataFrame, *sort_order: Column | str) -> DataFrame:
        top_candidates = top_n_per_group(
            candidates, ["customer_id"], sort_order, self._picks
        )
        return top_candidates.selectExpr(
            "customer_id", "rank AS pick_rank", "restaurant_id"
        )


def run_restaurant_recommendations(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    history_before: datetime = HISTORY_BEFORE,
) -> DataFrame:
    """Publish up to ten recommendations per customer and evaluate them against later orders."""
    orders = Inputs(spark, data_dir).orders
    target = target or new_output_path(spark, "recommendations")
    is_history = F.col("order_date") < times.instant(history_before)
    recommender = Recommender(orders.where(is_history))
    with create_release(spark, target) as release:
        recommendations = write_results(release, recommender.recommend())
        report_quality(
            release, recommender.hits(recommendations, orders.where(~is_history))
        )
    return read_results(get_latest_release(spark, target))
