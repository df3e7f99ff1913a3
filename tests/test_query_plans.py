"""Tests that report query plans push down filters, prune columns and avoid unscalable operators."""

from __future__ import annotations

import re

import pytest

from mealmart import registry
from mealmart.operators.sampling import stratified_sample
from mealmart.plans.quality.keys import primary_key_violations
from mealmart.schemas import ORDERS
from mealmart.sources.inputs import Inputs

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)

# (report name, filter that must be pushed down, column that must be pruned)
EXPECTED_SCANS = [
    ("replay_from_timestamp", "GreaterThanOrEqual(arrival_ts", None),
    ("replay_page", "GreaterThan(sequence_number", None),
    ("replay_page", "LessThanOrEqual(sequence_number", None),
    ("order_trends", None, "customer_id"),
    ("order_id_gaps", "IsNotNull(order_id)", "order_date"),
    ("foreign_key_orphans", "IsNotNull(rider_id)", "rider_name"),
    ("delivery_times", "EqualTo(order_status,Delivered)", "order_value"),
    ("regional_revenue", "EqualTo(order_status,Delivered)", "customer_email"),
    ("popular_restaurants", "IsNotNull(restaurant_id)", "order_date"),
    ("restaurant_peak_load", "GreaterThan(delivery_time,0)", "order_status"),
    ("kitchen_load_at_order", "IsNotNull(order_date)", "customer_id"),
    (
        "rider_overlapping_deliveries",
        "EqualTo(order_status,Delivered)",
        "restaurant_id",
    ),
    ("demand_spikes", "IsNotNull(order_date)", "order_id"),
]


@pytest.mark.parametrize(("name", "pushed_filter", "unread_column"), EXPECTED_SCANS)
def test_report_plan_uses_pushdown_pruning_and_scalable_operators(
    spark, awkward_dir, capsys, name, pushed_filter, unread_column
):
    registry.jobs()[name](spark, awkward_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)
    if pushed_filter:
        assert pushed_filter in "".join(re.findall(r"PushedFilters: .*", plan))
    if unread_column:
        assert unread_column not in "".join(re.findall(r"ReadSchema: .*", plan))


def test_field_drift_does_not_shuffle_payloads(spark, awkward_dir, capsys):
    registry.jobs()["payload_field_drift"](spark, awkward_dir).explain("formatted")
    shuffle_inputs = re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs
    assert "payload" not in "".join(shuffle_inputs)


@pytest.mark.parametrize(
    "report",
    [
        lambda orders: primary_key_violations(orders, ORDERS),
        lambda orders: stratified_sample(orders, ["order_status"], size=5, seed=0),
    ],
    ids=["repeated_keys", "sample"],
)
def test_full_rows_are_filtered_by_broadcast_join_before_shuffle(
    spark, awkward_dir, capsys, report
):
    report(Inputs(spark, awkward_dir).orders).explain()
    plan_above_join, join, plan_below_join = capsys.readouterr().out.partition(
        "BroadcastHashJoin"
    )
    assert join and "Exchange hashpartitioning" in plan_above_join
    assert "Exchange hashpartitioning" not in plan_below_join
