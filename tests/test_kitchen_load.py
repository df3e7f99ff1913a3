"""Test that kitchen load deltas are aggregated and accumulated in partitions of bounded size."""

from __future__ import annotations

import re

import pytest

from mealmart.plans.restaurants.load import load_at_order, peak_loads
from tests.builders import time_at, create_dataframe, order


@pytest.mark.parametrize("report", [load_at_order, peak_loads])
def test_partition_count_scales_with_order_count(spark, monkeypatch, capsys, report):
    monkeypatch.setattr("mealmart.operators.sizing.ROWS_PER_TASK", 2)
    report(
        create_dataframe(spark, [order(i, order_date=time_at(i)) for i in range(600)])
    ).explain()
    plan = capsys.readouterr().out
    assert re.search(r"hashpartitioning\(restaurant_id#\w+, chunk#\w+, 300\)", plan)
    assert not re.search(r"hashpartitioning\([^)]*instant#", plan)
