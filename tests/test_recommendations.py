"""Tests that paginated link fetching gives the same recommendations as scoring every link."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise

from mealmart.models import recommendations
from mealmart.session import overridden_setting
from mealmart.sources.workspace import materialize
from tests.builders import time_at, create_dataframe, order
from tests.comparison import assert_same_rows
from tests.plans import get_operator_input_columns


def create_order_history(spark, visits: dict[int, list[int]]):
    orders = [
        order(
            1, customer_id=customer, restaurant_id=restaurant, order_date=time_at(step)
        )
        for customer, restaurants in visits.items()
        for step, restaurant in enumerate(restaurants)
    ]
    return create_dataframe(spark, orders)


def brute_force_recommendations(
    visits: dict[int, list[int]], top_k: int
) -> list[tuple]:
    customer_counts = Counter(
        restaurant for history in visits.values() for restaurant in set(history)
    )
    link_weights = defaultdict(Counter)
    for previous, current in (
        pair for history in visits.values() for pair in pairwise(history)
    ):
        link_weights[previous][current] += 1
        link_weights[current][previous] += 1
    rows = []
    for customer, history in visits.items():
        scores = Counter()
        for source in history:
            scores |= {
                target: weight / customer_counts[source]
                for target, weight in link_weights[source].items()
            }
        candidates = customer_counts.keys() - history
        sort_keys = [
            (
                -scores[candidate],
                0 if scores[candidate] else -customer_counts[candidate],
                candidate,
            )
            for candidate in candidates
        ]
        rows += [
            (customer, rank, sort_key[2])
            for rank, sort_key in enumerate(sorted(sort_keys)[:top_k], 1)
        ]
    return rows


def test_recommendations_match_brute_force_with_skewed_and_sparse_histories(spark):
    rng = random.Random(3)
    visits = {customer: [0, *rng.sample(range(1, 400), 3)] for customer in range(300)}
    visits |= {
        500: list(range(300)),
        501: [900],
        502: [901],
        503: [901, 0],
        504: [902, 903],
    }
    actual_df = recommendations.Recommender(
        create_order_history(spark, visits)
    ).recommend()
    assert_same_rows(
        actual_df,
        brute_force_recommendations(
            visits, recommendations.RECOMMENDATIONS_PER_CUSTOMER
        ),
    )


def test_per_link_requests_are_not_shuffled(spark, monkeypatch):
    shuffle_inputs = []

    def materialize_spy(df, label):
        shuffle_inputs.extend(get_operator_input_columns("Exchange", df))
        return materialize(df, label)

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    with overridden_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        recommendations.Recommender(
            create_order_history(spark, {1: [1, 2], 2: [2, 3]})
        ).recommend()
    assert shuffle_inputs and not any(
        {"customer_id", "place_copy"} <= columns for columns in shuffle_inputs
    )
