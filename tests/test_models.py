"""Test that models outperform their baselines on held-out orders without data leakage."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mealmart import registry
from mealmart.models import (
    abuse,
    churn,
    demand,
    order_outcomes,
    recommendations,
    segments,
    unusual_orders,
)
from mealmart.schemas import CUSTOMERS, RESTAURANTS
from mealmart.sources.inputs import Inputs
from tests.builders import time_at, create_dataframe, order, write_inputs
from tests.comparison import assert_same_rows, to_tuples

AUGUST = datetime(2024, 8, 1)
AFTER_CUTOFF_FILTER = "order_date >= TIMESTAMP_NTZ '2024-08-01'"


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def reported(model_dir) -> dict:
    return json.loads((max(model_dir.glob("release-*")) / "quality.json").read_text())


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_delivery_time_model_beats_median_baseline(spark, sample_dir, tmp_path):
    scored = as_pandas(
        order_outcomes.run_delivery_time_model(spark, sample_dir, str(tmp_path))
    )
    deliveries = as_pandas(
        Inputs(spark, sample_dir).orders.where("order_status = 'Delivered'")
    )
    median = deliveries.delivery_time[deliveries.order_date < AUGUST].median()
    mae = (scored.delivery_time - scored.predicted_minutes).abs().mean()
    baseline_mae = (scored.delivery_time - median).abs().mean()
    assert (
        len(scored) == deliveries.delivery_time[deliveries.order_date >= AUGUST].count()
    )
    assert mae <= 0.85 * baseline_mae
    assert reported(tmp_path) == pytest.approx(
        {
            "test_rows": len(scored),
            "mean_absolute_error": mae,
            "baseline_error": baseline_mae,
        }
    )


def test_cancellation_model_meets_auc_and_calibration_thresholds(
    spark, sample_dir, tmp_path
):
    scored = as_pandas(
        order_outcomes.run_cancellation_risk_model(spark, sample_dir, str(tmp_path))
    )
    auc = area_under_roc(scored.cancel_risk, scored.cancelled)
    assert auc >= 0.6
    assert abs(scored.cancel_risk.mean() - scored.cancelled.mean()) <= 0.03
    assert reported(tmp_path)["area_under_roc"] == pytest.approx(auc)


def test_churn_model_meets_auc_threshold(spark, sample_dir, tmp_path):
    scored = as_pandas(churn.run_customer_churn_model(spark, sample_dir, str(tmp_path)))
    orders = as_pandas(Inputs(spark, sample_dir).orders)
    past_order_counts = orders.customer_id[orders.order_date < AUGUST].value_counts()
    retained_ids = set(
        orders.customer_id[orders.order_date.dt.to_period("M") == "2024-08"]
    )
    expected = [
        (int(key), count, key not in retained_ids)
        for key, count in past_order_counts.items()
    ]
    assert_same_rows(
        scored.drop(columns="churn_risk").itertuples(index=False), expected
    )
    auc = area_under_roc(scored.churn_risk, scored.churned)
    assert auc >= 0.8
    assert reported(tmp_path)["area_under_roc"] == pytest.approx(auc)


def test_abuse_model_meets_auc_threshold_and_scores_unlabeled_orders(
    spark, sample_dir, tmp_path
):
    scored = as_pandas(abuse.run_abuse_review_model(spark, sample_dir, str(tmp_path)))
    held = as_pandas(Inputs(spark, sample_dir).held_orders)
    outcomes = ["abuse", "cleared"]
    assert (
        len(scored)
        == (~(held.review_outcome.isin(outcomes) & (held.order_date < AUGUST))).sum()
    )
    assert scored.abuse_risk.between(0, 1).all()
    labeled = scored[scored.review_outcome.isin(outcomes)]
    auc = area_under_roc(labeled.abuse_risk, labeled.review_outcome == "abuse")
    assert auc >= 0.75
    assert reported(tmp_path)["area_under_roc"] == pytest.approx(auc)


def test_holdout_delivery_times_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    perturbed = inputs.orders.withColumn(
        "delivery_time", F.expr(f"delivery_time - int({AFTER_CUTOFF_FILTER})")
    )
    original, changed = (
        order_outcomes.predict_delivery_times(
            orders, inputs.restaurants, inputs.riders, str(tmp_path / name)
        ).drop("delivery_time")
        for name, orders in [("original", inputs.orders), ("changed", perturbed)]
    )
    assert np.isfinite(as_pandas(original).predicted_minutes).all()
    assert_same_rows(original, changed)


def test_holdout_cancellations_do_not_leak_into_risk_scores(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    flipped_status_sql = (
        "decode(order_status, 'Delivered', 'Cancelled', 'Cancelled', 'Delivered')"
    )
    perturbed_status = F.expr(
        f"if({AFTER_CUTOFF_FILTER}, {flipped_status_sql}, order_status)"
    )
    original, changed = (
        order_outcomes.predict_cancellations(
            orders, inputs.restaurants, str(tmp_path / name)
        )
        for name, orders in [
            ("original", inputs.orders),
            ("changed", inputs.orders.withColumn("order_status", perturbed_status)),
        ]
    )
    assert as_pandas(original).cancel_risk.between(0, 1).all()
    assert_same_rows(original.drop("cancelled"), changed.drop("cancelled"))


def test_holdout_orders_do_not_leak_into_churn_risk(spark, sample_dir, tmp_path):
    inputs = Inputs(spark, sample_dir)
    original, changed = (
        churn.predict_churn(orders, inputs.customers, str(tmp_path / name)).drop(
            "churned"
        )
        for name, orders in [
            ("original", inputs.orders),
            ("changed", inputs.orders.where(f"NOT {AFTER_CUTOFF_FILTER}")),
        ]
    )
    assert_same_rows(original, changed)


def test_model_trained_on_single_class_predicts_that_class(spark, tmp_path):
    orders = create_dataframe(
        spark, [order(1, order_date=datetime(2024, 7, 1)), order(2, restaurant_id=None)]
    )
    restaurants = create_dataframe(spark, [], RESTAURANTS.schema)
    scored = order_outcomes.predict_cancellations(orders, restaurants, str(tmp_path))
    assert_same_rows(scored.select("order_id", "cancel_risk"), [(2, 0.0)])


def test_segments_are_compact_and_saved_model_assigns_new_customers(
    spark, sample_dir, tmp_path
):
    path = str(tmp_path / "segments")
    customers = as_pandas(segments.run_customer_segments(spark, sample_dir, path))
    features = customers[list(segments.FEATURE_COLUMNS)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(customers.segment_no).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(customers)), customers.segment_no
    ]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert assigned_sq_distances.sum() <= 0.5 * (scaled.to_numpy() ** 2).sum()
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95

    orders = [order(1), order(2, order_value=Decimal("0.01"), tip_amount=None)]
    orders += [order(3, order_value=Decimal(0)), order(4, customer_id=None)]
    assignments = segments.assign_segments(
        segments.customer_habits(create_dataframe(spark, orders)), path
    )
    assert_same_rows(
        assignments.drop("segment_no"), [(1, math.log(2), math.log(125.005), 0.5)]
    )
    assert assignments.first().segment_no in range(5)


def test_customers_with_identical_features_form_one_segment(spark, tmp_path):
    data_dir = write_inputs(tmp_path, fact_orders=[order(1), order(2, customer_id=2)])
    assignments = segments.run_customer_segments(spark, data_dir)
    assert_same_rows(assignments.select("customer_id", "segment_no"), [(1, 0), (2, 0)])


def test_demand_forecast_beats_flat_baseline(spark, sample_dir, tmp_path):
    forecast = as_pandas(demand.run_demand_forecast(spark, sample_dir, str(tmp_path)))
    metrics = reported(tmp_path)
    assert set(forecast.groupby("cuisine").hour_start.nunique()) == {168}
    assert (forecast.forecast_orders >= 0).all()
    squared_error = ((forecast.actual_orders - forecast.forecast_orders) ** 2).sum()
    assert squared_error == pytest.approx(metrics["squared_error"])
    assert squared_error <= 0.6 * metrics["baseline_error"]


def test_forecast_repeats_weekly_pattern_regardless_of_holdout_orders(spark):
    start = time_at()
    history = [
        order(1, order_date=time_at(90) - timedelta(weeks=lag)) for lag in range(1, 5)
    ] * 3
    holdout = [
        order(2, order_date=time_at(0)),
        order(3, restaurant_id=3),
        order(4, order_date=None),
    ]
    restaurants = create_dataframe(
        spark, [(2, "Old", "Pizza"), (3, "New", "Sushi")], RESTAURANTS.schema
    )
    forecast = demand.forecast_demand(
        create_dataframe(spark, history + holdout), restaurants, start
    )
    assert forecast.count() == 168
    assert_same_rows(
        forecast.where("actual_orders + forecast_orders > 0"),
        [
            ("Pizza", time_at(0), 1, 0.0, 12 / 672),
            ("Pizza", time_at(60), 0, 3.0, 12 / 672),
        ],
    )


@pytest.mark.parametrize(
    ("data", "least_gain"), [("sample_dir", 1.5), ("awkward_dir", 0)]
)
def test_recommendations_are_complete_unseen_and_meet_min_lift(
    spark, request, tmp_path, data, least_gain
):
    data_dir = request.getfixturevalue(data)
    orders = Inputs(spark, data_dir).orders.select(
        "customer_id", "restaurant_id", "order_date"
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    rankings = defaultdict(dict)
    for customer, restaurant, order_date in to_tuples(orders.dropna()):
        (train if order_date < AUGUST else holdout)[customer].add(restaurant)
    recommendations_df = recommendations.run_restaurant_recommendations(
        spark, data_dir, str(tmp_path)
    )
    for customer, rank, restaurant in to_tuples(recommendations_df):
        rankings[customer][rank] = restaurant
    popularity = Counter(restaurant for seen in train.values() for restaurant in seen)
    most_popular = sorted(
        popularity, key=lambda restaurant: (-popularity[restaurant], restaurant)
    )

    counts = Counter()
    assert rankings.keys() <= train.keys()
    for customer, seen in train.items():
        unseen = [restaurant for restaurant in most_popular if restaurant not in seen]
        recommended = set(rankings[customer].values())
        relevant = holdout[customer] - seen
        assert sorted(rankings[customer]) == list(range(1, len(unseen[:10]) + 1))
        assert len(recommended.intersection(unseen)) == len(unseen[:10])
        counts["test_customers"] += bool(relevant)
        counts["hits"] += bool(relevant & recommended)
        counts["baseline_hits"] += bool(relevant.intersection(unseen[:10]))
    assert reported(tmp_path) == counts
    assert counts["hits"] >= least_gain * counts["baseline_hits"]


def test_weak_association_with_busy_restaurant_outranks_popularity_fallback(spark):
    def make_orders(customer: int, *restaurants: int) -> list[dict]:
        return [
            order(
                1,
                customer_id=customer,
                restaurant_id=restaurant,
                order_date=time_at(minute),
            )
            for minute, restaurant in enumerate(restaurants)
        ]

    history = [
        row for other_id in range(1, 15) for row in make_orders(other_id, 0, other_id)
    ]
    history += [row for customer in range(20, 30) for row in make_orders(customer, 99)]
    history += make_orders(0, *range(13))
    recommendations_df = recommendations.Recommender(
        create_dataframe(spark, history), picks=3
    ).recommend()
    assert_same_rows(
        recommendations_df.where("customer_id = 0"),
        [(0, 1, 13), (0, 2, 14), (0, 3, 99)],
    )


def test_oldest_week_contributes_to_forecast(spark):
    orders = create_dataframe(
        spark, [order(1, order_date=time_at() - timedelta(weeks=30))]
    )
    restaurants = create_dataframe(spark, [(2, "Old", "Pizza")], RESTAURANTS.schema)
    forecast = demand.forecast_demand(orders, restaurants, time_at()).where(
        "forecast_orders > 0"
    )
    assert_same_rows(forecast.select("hour_start"), [(time_at(),)])


@pytest.mark.parametrize(
    "name",
    [
        "cancellation_risk_model",
        "customer_churn_model",
        "customer_segments",
        "delivery_time_model",
        "demand_forecast",
        "restaurant_recommendations",
    ],
)
def test_model_can_be_retrained_with_same_output_path(spark, tmp_path, name):
    data_dir = write_inputs(
        tmp_path, fact_orders=[order(1), order(2), order(3, customer_id=2)]
    )
    first, second = (
        registry.jobs()[name](spark, data_dir, f"{tmp_path}/model") for _ in range(2)
    )
    assert_same_rows(first, second)
    assert len(list(tmp_path.glob("model/release-*"))) == 2


def test_injected_contextual_anomalies_score_highest(spark):
    rng = random.Random(2)

    def make_typical_order(order_id: int, customer: int) -> dict:
        value, hour = [(200, 0), (5000, 9)][customer % 2]
        return order(
            order_id,
            customer_id=customer,
            restaurant_id=rng.randrange(5),
            order_date=time_at(60 * hour + rng.randrange(60)),
            order_value=Decimal(round(value * rng.uniform(0.8, 1.2))),
            tip_amount=Decimal(rng.randrange(5, 20)),
        )

    orders = [make_typical_order(i, customer=i % 6) for i in range(1200)]
    orders += [
        make_typical_order(-1, customer=0) | {"order_value": Decimal(5000)},
        make_typical_order(-2, customer=2) | {"tip_amount": Decimal(400)},
        make_typical_order(-3, customer=4) | {"order_date": time_at(9 * 60)},
    ]
    empty_dims = create_dataframe(spark, [], CUSTOMERS.schema), create_dataframe(
        spark, [], RESTAURANTS.schema
    )
    scored = unusual_orders.score_orders(create_dataframe(spark, orders), *empty_dims)
    anomalies = (
        scored.orderBy(F.desc("unusual_score"))
        .limit(3)
        .select("order_id", "main_reason")
    )
    assert_same_rows(anomalies, [(-1, "value"), (-2, "tip"), (-3, "hour")])


def test_every_edge_case_order_gets_a_finite_anomaly_score(spark, awkward_dir):
    scores = as_pandas(
        unusual_orders.run_unusual_order_scores(spark, awkward_dir)
    ).unusual_score
    assert len(scores) == Inputs(spark, awkward_dir).orders.count()
    assert np.isfinite(scores).all()
