"""Tests that publishing sorts orders before encoding them as payloads."""

from __future__ import annotations

import json

from mealmart.plans.log.publish import RecordLog, build_log_records
from tests.builders import time_at, create_dataframe, order
from tests.plans import get_operator_input_columns


def test_orders_are_sorted_by_shard_before_encoding(spark):
    records = build_log_records(
        create_dataframe(spark, [order(1), order(2)]), 4, 1, time_at()
    )
    (columns,) = get_operator_input_columns("Sort", records)
    assert "shard_id" in columns and "payload" not in columns


def test_small_shard_is_written_as_one_file_and_preserves_update_order(spark, tmp_path):
    updates = [order(i % 40, delivery_time=i) for i in range(400)]
    log = RecordLog(spark, str(tmp_path))
    log.publish(
        create_dataframe(spark, updates[:200]).union(
            create_dataframe(spark, updates[200:])
        ),
        4,
    )
    assert len(log.read().inputFiles()) == 4
    records = (
        log.read().where("partition_key = '7'").orderBy("sequence_number").collect()
    )
    assert [json.loads(row.payload)["DeliveryTime"] for row in records] == list(
        range(7, 400, 40)
    )
