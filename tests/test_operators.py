"""Test that skew-tolerant operators match their unoptimized equivalents."""

from __future__ import annotations

import random
from contextlib import ExitStack
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Window
from pyspark.sql import functions as F

from mealmart.operators.ranking import top_n_per_group
from mealmart.operators.running import (
    CHUNK_COLUMN,
    chunk_by_range,
    add_exclusive_prefix_sums,
)
from mealmart.plans.dashboard.wide_table import star_join
from mealmart.plans.quality.keys import order_id_gaps
from mealmart.plans.restaurants.load import load_at_order, peak_loads
from mealmart.plans.restaurants.switching import switches
from mealmart.schemas import DIMENSIONS
from mealmart.session import overridden_setting
from mealmart.sources.inputs import Inputs
from tests.builders import create_dataframe, order
from tests.comparison import assert_meets_specification, assert_same_rows


def numbered_values(spark):
    rng = random.Random(1)
    keys = ["hot", "hot", "cold", None]
    rows = [
        (rng.choice(keys), n, rng.choice([None, rng.randint(-9, 99)]))
        for n in range(300)
    ]
    return create_dataframe(spark, rows, "key string, place int, value int")


def test_chunked_prefix_sums_match_window_sum(spark):
    df = numbered_values(spark)
    chunked_df = df.withColumn(
        CHUNK_COLUMN, F.expr("if(key = 'cold', NULL, place DIV 7)")
    )
    window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        add_exclusive_prefix_sums(chunked_df, ["key"], ["place"], total=F.col("value")),
        df.withColumn("total", F.zeroifnull(F.sum("value").over(window))),
    )


def test_ranks_over_range_chunks_match_global_sort(spark):
    df = numbered_values(spark)
    sort_keys = [F.desc("value"), "place"]
    with overridden_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        chunked_df = chunk_by_range(df, sort_keys)
    assert chunked_df.select(CHUNK_COLUMN).distinct().count() == 8
    assert_same_rows(
        add_exclusive_prefix_sums(chunked_df, [], sort_keys, ahead=F.lit(1)),
        df.withColumn("ahead", F.row_number().over(Window.orderBy(*sort_keys)) - 1),
    )


def test_top_n_limits_before_shuffle_or_falls_back_to_salting(spark, capsys):
    df = numbered_values(spark)
    top_n_df = top_n_per_group(df, ["key"], ["value", "place"], 5)
    top_n_df.explain()
    assert "5, Partial" in capsys.readouterr().out
    with overridden_setting(
        spark, "spark.sql.optimizer.windowGroupLimitThreshold", "2"
    ):
        assert_same_rows(top_n_per_group(df, ["key"], ["value", "place"], 5), top_n_df)


def test_star_join_uses_skew_join_when_dimensions_cannot_be_broadcast(
    spark, awkward_dir, capsys
):
    inputs = Inputs(spark, awkward_dir)
    key_exprs = [
        f"if(id % 3 = 0, 1, id) AS {dimension.key}" for dimension in DIMENSIONS
    ]
    orders = spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS order_id", *key_exprs
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(overridden_setting(spark, name, value))
        joined_df = star_join(
            orders, inputs.customers, inputs.restaurants, inputs.riders
        )
        assert len(joined_df.collect()) == 60_000
    joined_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert final_plan.count("SortMergeJoin(skew=true)") == 3


def test_kitchen_loads_are_unchanged_by_hot_key_chunking(spark, awkward_dir):
    orders = Inputs(spark, awkward_dir).orders
    peaks = peak_loads(orders, hot_key_rows=60)
    loads = load_at_order(orders, hot_key_rows=60)
    assert_meets_specification(peaks, "restaurant_peak_load", awkward_dir)
    assert_meets_specification(loads, "kitchen_load_at_order", awkward_dir)


def test_switches_are_unchanged_by_hot_key_chunking(spark, awkward_dir):
    orders = Inputs(spark, awkward_dir).orders
    assert_same_rows(switches(orders, hot_key_rows=60), switches(orders))


def test_id_gaps_are_found_across_every_block_boundary(spark):
    boundaries = [sign * 2**bits for sign in (1, -1) for bits in (16, 32, 48, 62)]
    ids = sorted(
        {
            -(2**63),
            2**63 - 1,
            *(
                boundary + offset
                for boundary in boundaries
                for offset in (-3, -1, 0, 2)
            ),
        }
    )
    gap_bounds = [(low, high) for low, high in pairwise(ids) if high > low + 1]
    expected = [
        (low + 1, high - 1, Decimal(high - low - 1)) for low, high in gap_bounds
    ]
    assert_same_rows(
        order_id_gaps(create_dataframe(spark, map(order, [*ids, *ids, None]))), expected
    )


def test_gap_spanning_full_bigint_range_is_counted_exactly(spark):
    (gap,) = order_id_gaps(
        create_dataframe(spark, map(order, [-(2**63), 2**63 - 1]))
    ).collect()
    assert gap.missing_ids == 2**64 - 2
