"""Tests that task size in the wide table build does not grow with the fact table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mealmart.plans.dashboard.wide_table import run_star_join, star_join
from mealmart.session import overridden_setting
from mealmart.sources.inputs import Inputs
from tests.builders import order, write_inputs
from tests.comparison import assert_meets_specification
from tests.plans import get_operator_input_columns


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with overridden_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def test_customer_attributes_are_not_shuffled_with_order_rows(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    wide_df = star_join(
        inputs.orders, inputs.customers, inputs.restaurants, inputs.riders
    )
    shuffle_inputs = [
        columns
        for columns in get_operator_input_columns("Exchange", wide_df)
        if "order_id" in columns
    ]
    assert shuffle_inputs and not any(
        "customer_address" in columns for columns in shuffle_inputs
    )


def test_task_count_scales_with_order_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("mealmart.operators.sizing.ROWS_PER_TASK", 50)
    orders = [order(i, customer_id=i) for i in range(1600)]
    data_dir = write_inputs(tmp_path, fact_orders=orders, dim_customers=[(1, "Ana")])
    with overridden_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        wide_df = run_star_join(spark, data_dir)
    assert (
        wide_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        <= 100
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert_meets_specification(wide_df, "star_join", data_dir)
