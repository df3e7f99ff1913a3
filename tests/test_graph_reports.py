"""Test the iterative and pairwise reports against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from mealmart.plans.customers.accounts import account_owners
from mealmart.plans.restaurants.affinity import restaurant_affinity
from mealmart.plans.restaurants.switching import compute_switch_rank
from mealmart.plans.riders import schedules
from mealmart.plans.riders.networks import attribute_delays, find_delivery_networks
from mealmart.schemas import CUSTOMERS
from mealmart.sources.inputs import Inputs
from tests.builders import time_at, create_dataframe, order, write_inputs
from tests.comparison import assert_meets_specification, assert_same_rows


def test_delivery_networks_match_connected_components(spark):
    rng = random.Random(5)
    chain_edges = [
        (step + offset, step) for step in range(100, 160) for offset in (0, 1)
    ]
    hub_edges = [(-1, rider) for rider in range(200, 260)]
    random_edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(50)]
    edges = chain_edges + hub_edges + random_edges * 2
    orders = [
        order(1, restaurant_id=restaurant, rider_id=rider)
        for restaurant, rider in edges
    ]
    orders += [
        order(2, restaurant_id=-1, rider_id=100, order_status="Cancelled"),
        order(3, restaurant_id=999, rider_id=None),
    ]

    component_by_node = {}
    for restaurant, rider in edges:
        endpoints = [("restaurant", restaurant), ("rider", rider)]
        merged = set().union(
            *(component_by_node.get(node, {node}) for node in endpoints)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = []
    for node, component in component_by_node.items():
        restaurants = [
            node_id for node_type, node_id in component if node_type == "restaurant"
        ]
        expected.append(
            (
                *node,
                min(restaurants),
                len(restaurants),
                len(component) - len(restaurants),
            )
        )
    assert_same_rows(find_delivery_networks(create_dataframe(spark, orders)), expected)


def test_links_accounts_transitively_and_by_widely_shared_contact(spark):
    # All contact details are synthetic.
    chained = [
        (n, None, f"{n // 2}@example.org", f"000555{(n + 1) // 2:04}")
        for n in range(40)
    ]
    shared = [
        (n, None, [" Desk@Example.org", "desk@example.org"][n % 2])
        for n in range(100, 600)
    ]
    unlinked = [
        (700, None, "none", "123"),
        (701, None, "none", "123"),
        (None, None, "0@example.org"),
    ]
    owners = account_owners(
        create_dataframe(spark, chained + shared + unlinked, CUSTOMERS.schema)
    )
    expected = [(n, 0, 40) for n in range(40)] + [
        (n, 100, 500) for n in range(100, 600)
    ]
    assert_same_rows(owners, [*expected, (700, 700, 1), (701, 701, 1)])


def test_switch_rank_matches_reference_power_iteration(spark, awkward_dir):
    dangling_node_orders = [
        order(1, customer_id=900, restaurant_id=900),
        order(2, customer_id=1, restaurant_id=901, order_date=time_at(9)),
    ]
    orders = Inputs(spark, awkward_dir).orders.union(
        create_dataframe(spark, dangling_node_orders)
    )
    non_null_orders = orders.select(
        "customer_id", "order_date", "restaurant_id"
    ).dropna()
    visits = sorted(set(non_null_orders.collect()))
    edges = [(a[2], b[2]) for a, b in pairwise(visits) if a[0] == b[0] and a[2] != b[2]]
    out_degree, in_degree = (
        Counter(endpoints) for endpoints in zip(*edges, strict=True)
    )
    nodes = {restaurant for _, _, restaurant in visits}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(15):
        dangling_mass = sum(scores[node] for node in nodes if node not in out_degree)
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    assert_same_rows(
        compute_switch_rank(orders),
        [(node, in_degree[node], scores[node]) for node in nodes],
    )


def test_delay_attribution_matches_reference_backfitting(spark, awkward_dir):
    orders = Inputs(spark, awkward_dir).orders
    delivered = orders.where("order_status = 'Delivered' AND delivery_time > 0")
    deliveries = (
        delivered.select("restaurant_id", "rider_id", "delivery_time")
        .dropna()
        .collect()
    )
    global_mean = fmean(minutes for _, _, minutes in deliveries)
    trips = defaultdict(list)
    for restaurant, rider, minutes in deliveries:
        trips["restaurant", restaurant].append((("rider", rider), minutes))
        trips["rider", rider].append((("restaurant", restaurant), minutes))
    effects = dict.fromkeys(trips, 0.0)
    for entity in sorted(trips) * 10:
        residual_sum = sum(
            minutes - global_mean - effects[other] for other, minutes in trips[entity]
        )
        effects[entity] = residual_sum / (len(trips[entity]) + 5)
    expected = [
        (
            *entity,
            len(entity_trips),
            fmean(minutes for _, minutes in entity_trips),
            global_mean + effects[entity],
        )
        for entity, entity_trips in trips.items()
    ]
    assert_same_rows(attribute_delays(orders), expected)


@pytest.mark.parametrize("wide_from", [None, 2, 40, 10_000])
def test_affinity_is_exact_for_any_wide_account_threshold(spark, tmp_path, wide_from):
    rng = random.Random(11)
    restaurant_counts = [
        300,
        290,
        150,
        60,
        45,
        *(rng.randint(1, 6) for _ in range(200)),
    ]
    orders = [
        order(1, customer_id=customer, restaurant_id=restaurant)
        for customer, count in enumerate(restaurant_counts)
        for restaurant in rng.sample(range(300 if count > 6 else 80), count)
    ]
    data_dir = write_inputs(tmp_path, fact_orders=[*orders, *orders[::5], {}])
    affinity = restaurant_affinity(Inputs(spark, data_dir).orders, wide_from=wide_from)
    assert_meets_specification(affinity, "restaurant_affinity", data_dir)


@pytest.mark.parametrize(
    ("accounts", "restaurants"), [(12, 1200), (70, 300), (1100, 30)]
)
def test_affinity_is_exact_for_any_number_of_wide_accounts(
    spark, tmp_path, accounts, restaurants
):
    rng = random.Random(12)
    restaurant_counts = [restaurants // 2] * accounts + [3] * 300
    orders = [
        order(1, customer_id=customer, restaurant_id=restaurant)
        for customer, count in enumerate(restaurant_counts)
        for restaurant in rng.sample(range(restaurants if count > 3 else 25), count)
    ]
    data_dir = write_inputs(tmp_path, fact_orders=orders)
    affinity = restaurant_affinity(Inputs(spark, data_dir).orders, wide_from=10)
    assert_meets_specification(affinity, "restaurant_affinity", data_dir)


def test_skewed_rider_pairs_are_distributed_across_partitions(spark, monkeypatch):
    original_join = schedules._meet_in_cells
    partition_counts = []

    def join_and_record_counts(*trips):
        pairs = original_join(*trips)
        partition_counts.extend(pairs.groupBy(F.spark_partition_id()).count().collect())
        return pairs

    monkeypatch.setattr(schedules, "_meet_in_cells", join_and_record_counts)
    overlaps = schedules.find_overlapping_deliveries(
        create_dataframe(spark, map(order, range(2000)))
    )
    assert overlaps.count() == 2000 * 1999 // 2
    assert max(row["count"] for row in partition_counts) < 2000 * 2000 / 3
