"""Build "customers also ordered from" recommendations from the Jaccard similarity of restaurants.

Shared customers are counted by self-joining visits on the customer. That is cheap for a typical
customer, but a high-degree ("wide") account that uses most restaurants would generate nearly every
pair. These accounts are excluded from the self-join and encoded as one bit each in a
per-restaurant bitmask:

* For a pair that shares a regular customer, the bits set in both masks are added to the count.
* For a pair that shares only high-degree accounts, the masks and customer counts determine the
  similarity. Among restaurants with the same mask, those with the fewest customers score highest,
  so only they are top-N candidates. Candidates are bucketed by size and split into blocks. A first
  pass over one block gives each restaurant a lower bound on its Nth-best score, and a second pass
  scans only the blocks that could beat that bound.

The result is exact in both cases.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.operators.frames import union_all, filter_not_null
from mealmart.operators.graphs import symmetrize_edges
from mealmart.operators.joins import join_lookup
from mealmart.operators.ranking import top_n_per_group
from mealmart.operators.running import CHUNK_COLUMN, add_exclusive_prefix_sums
from mealmart.sources.inputs import Inputs
from mealmart.sources.workspace import materialize

MIN_SHARED_CUSTOMERS = 2

# Comparisons of masks with up to this many 64-bit words are unrolled so they can use codegen.
_UNROLLED_WORDS = 16
# Approximate number of a customer's restaurants per self-join slice; each slice gets its own task.
_SLICE_SIZE = 256


def restaurant_affinity(
    orders: DataFrame, limit: int = 5, wide_from: int | None = None
) -> DataFrame:
    """Return each restaurant's top ``limit`` matches by Jaccard similarity of their customers.

    ``wide_from`` is the minimum number of restaurants for an account to count as high-degree. It
    affects only performance and defaults to where an account's pairs would outnumber all visits.
    """
    visits = filter_not_null(orders, "customer_id", "restaurant_id")
    visits = materialize(
        visits.select("customer_id", "restaurant_id").distinct(), "visits"
    )
    degrees = visits.groupBy("customer_id").agg(F.count("*").alias("breadth"))
    wide_from = wide_from or max(isqrt(visits.count()), _SLICE_SIZE)
    high_degree = degrees.where(F.col("breadth") >= wide_from).withColumn(
        CHUNK_COLUMN, F.col("breadth")
    )
    high_degree = materialize(
        add_exclusive_prefix_sums(high_degree, [], ["customer_id"], place=F.lit(1)),
        "wide-accounts",
    )
    high_degree_count = high_degree.count()
    num_words = high_degree_count // 64 + 1

    visits = join_lookup(visits, high_degree.drop("breadth"), "customer_id")
    profiles = materialize(_build_restaurant_profiles(visits, num_words), "profiles")
    pairs = _count_shared_customers(visits.where("place IS NULL"), degrees)
    pairs = pairs.where(F.col("shared") >= MIN_SHARED_CUSTOMERS - high_degree_count)
    pairs = join_lookup(pairs, _add_other_prefix(profiles), "other_restaurant_id")
    pairs = join_lookup(pairs, profiles, "restaurant_id")
    scores = _score_overlaps(pairs, F.col("shared") + _count_common_bits(num_words))
    if high_degree_count >= MIN_SHARED_CUSTOMERS:
        scores = _add_high_degree_only_pairs(scores, profiles, num_words, limit)
    return _best(scores, limit).select(
        "restaurant_id",
        "affinity_rank",
        "other_restaurant_id",
        "shared_customers",
        "overlap_share",
    )


def run_restaurant_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each restaurant, list the five others with the highest customer overlap."""
    return restaurant_affinity(Inputs(spark, data_dir).orders)


def _build_restaurant_profiles(visits: DataFrame, num_words: int) -> DataFrame:
    """Aggregate visits into one customer profile per restaurant.

    ``size`` counts all customers, ``bits`` counts high-degree ones, and ``mask`` is their bitmask.
    """
    per_word = visits.groupBy("restaurant_id", F.expr("place DIV 64 AS word")).agg(
        F.count("*").alias("size"),
        F.count("place").alias("bits"),
        F.expr("bit_or(shiftleft(1L, int(place % 64))) AS value"),
    )
    entries = F.collect_list(F.when(F.isnotnull("word"), F.struct("word", "value")))
    word_indices = F.lit(list(range(num_words))).cast("array<bigint>")
    return (
        per_word.groupBy("restaurant_id")
        .agg(
            F.sum("size").alias("size"),
            F.sum("bits").alias("bits"),
            entries.alias("mask"),
        )
        .withColumn("mask", F.map_from_entries("mask"))
        .withColumn(
            "mask", F.transform(word_indices, lambda i: F.zeroifnull(F.col("mask")[i]))
        )
    )


def _count_shared_customers(visits: DataFrame, degrees: DataFrame) -> DataFrame:
    """Count the customers in ``visits`` shared by each restaurant pair, in both directions."""
    slice_counts = degrees.select(
        "customer_id", "breadth", F.ceil(F.col("breadth") / _SLICE_SIZE).alias("slices")
    )
    sliced_visits = join_lookup(visits, slice_counts, "customer_id").where(
        "breadth > 1"
    )
    salted = sliced_visits.selectExpr(
        "customer_id",
        "pmod(xxhash64(restaurant_id), slices) AS slice",
        "restaurant_id AS source",
    )
    replicated = sliced_visits.selectExpr(
        "customer_id",
        "explode(sequence(0, slices - 1)) AS slice",
        "restaurant_id AS target",
    )
    pairs = (
        salted.join(replicated, ["customer_id", "slice"])
        .where("source < target")
        .groupBy("source", "target")
        .count()
    )
    return symmetrize_edges(pairs).toDF(
        "restaurant_id", "other_restaurant_id", "shared"
    )


def _add_high_degree_only_pairs(
    scores: DataFrame, profiles: DataFrame, num_words: int, limit: int
) -> DataFrame:
    """Merge the top ``scores`` with top-N candidate pairs that share only high-degree accounts."""
    eligible = profiles.where(F.col("bits") >= MIN_SHARED_CUSTOMERS)
    smallest = top_n_per_group(eligible, ["mask"], ["size", "restaurant_id"], limit + 1)
    candidates = _add_other_prefix(smallest).withColumn(
        "tier", _size_bucket(F.col("other_size"))
    )
    candidates = materialize(candidates, "candidates")
    tiers = candidates.groupBy("tier").agg(
        F.ceil(F.count("*") / _SLICE_SIZE).alias("blocks")
    )
    num_partitions = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def join_by_block(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
        right = right.withColumn(
            "block", F.pmod(F.xxhash64("other_restaurant_id"), "blocks")
        )
        return left.repartition(num_partitions, *join_keys).join(right, list(join_keys))

    def merge_scores(*score_dfs: DataFrame) -> DataFrame:
        max_exprs = (
            F.max(name).alias(name) for name in ("shared_customers", "overlap_share")
        )
        return (
            union_all(score_dfs)
            .groupBy("restaurant_id", "other_restaurant_id")
            .agg(*max_exprs)
        )

    num_blocks = F.lit(candidates.count() // _SLICE_SIZE + 1)
    probes = eligible.withColumn(
        "block", F.pmod(F.xxhash64("restaurant_id"), num_blocks)
    )
    initial_pairs = join_by_block(
        probes, candidates.withColumn("blocks", num_blocks), "block"
    )
    initial_scores = _best(
        _score_overlaps(initial_pairs, _count_common_bits(num_words)), limit
    )
    scores = materialize(
        _best(merge_scores(_best(scores, limit), initial_scores), limit), "first-look"
    )

    nth_best = scores.where(F.col("affinity_rank") == limit)
    thresholds = nth_best.selectExpr("restaurant_id", "overlap_share AS bar")
    # A larger candidate cannot reach the threshold even if it shares every high-degree account.
    max_size = F.expr("bits / bar + bits - size + 1")
    tiers_to_scan = F.sequence(
        F.lit(0), F.coalesce(_size_bucket(max_size), _size_bucket(F.lit(2.0**63)))
    )
    probes = eligible.join(thresholds, "restaurant_id", "left").where(
        F.isnull("bar") | (max_size >= 1)
    )
    probes = join_lookup(
        probes.withColumn("tier", F.explode(tiers_to_scan)), tiers, "tier", "inner"
    )
    probes = probes.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    pairs = join_by_block(
        probes, join_lookup(candidates, tiers, "tier"), "tier", "block"
    )
    qualifying_pairs = pairs.where(
        _jaccard(_count_common_bits(num_words)) >= F.zeroifnull("bar")
    )
    return merge_scores(
        scores,
        _best(_score_overlaps(qualifying_pairs, _count_common_bits(num_words)), limit),
    )


def _add_other_prefix(profiles: DataFrame) -> DataFrame:
    return profiles.toDF(*(f"other_{name}" for name in profiles.columns))


def _size_bucket(size: Column) -> Column:
    return F.floor(F.log2(size))


def _count_common_bits(num_words: int) -> Column:
    if num_words > _UNROLLED_WORDS:
        bit_counts = (
            "zip_with(mask, other_mask, (one, other) -> bit_count(one & other))"
        )
        return F.expr(f"aggregate({bit_counts}, 0, (total, bits) -> total + bits)")
    return F.expr(
        " + ".join(f"bit_count(mask[{i}] & other_mask[{i}])" for i in range(num_words))
    )


def _jaccard(shared_count: Column) -> Column:
    return shared_count / (F.col("size") + F.col("other_size") - shared_count)


def _score_overlaps(pairs: DataFrame, shared_count: Column) -> DataFrame:
    non_self_pairs = pairs.where(F.expr("restaurant_id != other_restaurant_id"))
    return non_self_pairs.where(shared_count >= MIN_SHARED_CUSTOMERS).select(
        "restaurant_id",
        "other_restaurant_id",
        shared_count.cast("bigint").alias("shared_customers"),
        _jaccard(shared_count).alias("overlap_share"),
    )


def _best(scores: DataFrame, limit: int) -> DataFrame:
    order_by = [F.desc("overlap_share"), "other_restaurant_id"]
    return top_n_per_group(scores, ["restaurant_id"], order_by, limit, "affinity_rank")
