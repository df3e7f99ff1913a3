"""Test that sketches and samples stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from mealmart.functions.orders import order_day, order_month
from mealmart.operators.sampling import stratified_sample
from mealmart.operators.star import with_cuisine
from mealmart.plans.dashboard import estimates
from mealmart.plans.dashboard.sample import build_dashboard_sample, run_dashboard_sample
from mealmart.sources.inputs import Inputs
from tests.comparison import assert_same_rows, to_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def group_by_stratum(df) -> dict[tuple, list]:
    strata = defaultdict(list)
    for row in df.collect():
        strata[row.cuisine, row.order_month].append(row)
    return strata


def classified_orders(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    return with_cuisine(inputs.orders, inputs.restaurants).withColumn(
        "order_month", order_month()
    )


def sorted_values(rows: list, column: str) -> list:
    return sorted(row[column] for row in rows if row[column] is not None)


def test_active_customer_counts_are_exact_at_low_cardinality(spark, data_dir):
    orders = to_tuples(
        Inputs(spark, data_dir).orders.select(order_day(), "customer_id").dropna()
    )
    customers_by_day = defaultdict(list)
    for day, customer_id in orders:
        customers_by_day[day].append(customer_id)

    def count_active(end_day, window_days: int) -> int:
        days = [
            active_day
            for active_day in customers_by_day
            if 0 <= (end_day - active_day).days < window_days
        ]
        return len(set().union(*(customers_by_day[active_day] for active_day in days)))

    expected = [
        (
            day,
            len(customers_by_day[day]),
            count_active(day, 1),
            count_active(day, 7),
            count_active(day, 30),
        )
        for day in customers_by_day
    ]
    assert_same_rows(estimates.run_approx_active_customers(spark, data_dir), expected)


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    orders_df = spark.range(180_000).selectExpr(
        "id % 60000 + id DIV 60000 * 30000 AS customer_id",
        "make_timestamp_ntz(2024, 5, 1 + int(id DIV 60000), 0, 0, 0) AS order_date",
    )

    def estimate_active(df) -> list[tuple]:
        active_df = estimates.active_customers(
            estimates.build_daily_customer_sketches(df)
        )
        return to_tuples(
            active_df.orderBy("order_day").select("active_1_day", "active_7_days")
        )

    baseline = estimate_active(orders_df)
    assert baseline == estimate_active(orders_df.union(orders_df).repartition(3))
    for actual, expected_weekly in zip(
        baseline, [60_000, 90_000, 120_000], strict=True
    ):
        assert actual == pytest.approx((60_000, expected_weekly), rel=0.03)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    deliveries = group_by_stratum(
        classified_orders(spark, data_dir).where("order_status = 'Delivered'")
    )
    values_by_group = {
        (*stratum, metric): [float(value) for value in sorted_values(rows, metric)]
        for stratum, rows in deliveries.items()
        for metric in ("order_value", "delivery_time")
    }
    actual = estimates.run_approx_order_percentiles(spark, data_dir).collect()
    assert {row[:3] for row in actual} == {
        group for group in values_by_group if values_by_group[group]
    }
    for row in actual:
        group = values_by_group[row[:3]]
        assert row.value_count == len(group)
        assert group[0] <= row.p50 <= row.p90 <= row.p99 <= group[-1]
        for name, quantile in estimates.PERCENTILES.items():
            assert bisect_left(group, row[name]) <= (quantile + 0.005) * len(group)
            assert bisect_right(group, row[name]) >= (quantile - 0.005) * len(group)


def test_sample_is_representative_of_each_stratum(spark, data_dir):
    population = group_by_stratum(classified_orders(spark, data_dir))
    sample = group_by_stratum(run_dashboard_sample(spark, data_dir))
    assert sample.keys() == population.keys()
    for stratum, sampled_rows in sample.items():
        orders = population[stratum]
        assert len(sampled_rows) == min(len(orders), 200)
        assert sum(row.sample_weight for row in sampled_rows) == pytest.approx(
            len(orders)
        )
        assert Counter(row[:-1] for row in sampled_rows) <= Counter(map(tuple, orders))
        for column in ("order_date", "order_value"):
            sampled_values = sorted_values(sampled_rows, column)
            all_values = sorted_values(orders, column)
            for value in all_values:
                quantile = bisect_left(all_values, value) / len(orders)
                assert (
                    abs(
                        bisect_left(sampled_values, value) / len(sampled_rows)
                        - quantile
                    )
                    <= 0.2
                )


def test_sample_depends_on_seed_but_not_on_partitioning(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)

    def draw_sample(orders_df, seed: int) -> Counter:
        return Counter(
            to_tuples(
                build_dashboard_sample(
                    orders_df, inputs.restaurants, size=20, seed=seed
                )
            )
        )

    baseline = draw_sample(inputs.orders, seed=1)
    assert baseline == draw_sample(inputs.orders.repartition(5), seed=1)
    assert baseline != draw_sample(inputs.orders, seed=2)


def test_duplicate_rows_are_sampled_uniformly_and_independently(spark):
    df = spark.range(60_000).selectExpr(
        "id DIV 300 AS batch", "if(id % 3 = 0, -1, id) AS value"
    )
    sampled_duplicates_df = stratified_sample(df, ["batch"], size=30, seed=0).where(
        "value = -1"
    )
    duplicate_counts = [
        row["count"] for row in sampled_duplicates_df.groupBy("batch").count().collect()
    ]
    assert len(duplicate_counts) == 200
    assert sum(duplicate_counts) / 200 == pytest.approx(10, abs=0.6)
    assert max(duplicate_counts) < 21
