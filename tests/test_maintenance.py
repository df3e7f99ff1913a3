"""Test that maintenance jobs are idempotent and safe to interrupt."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from mealmart.plans.log.reprocess import recover_orders
from mealmart.plans.maintenance import compaction
from mealmart.plans.maintenance.backfill import backfill
from mealmart.plans.maintenance.daily_summary import DailySummary
from mealmart.schemas import ORDERS, RECORD_SCHEMA
from mealmart.sources.batch_table import BatchTable
from mealmart.sources.inputs import Inputs
from mealmart.sources.versioned_table import VersionedTable
from tests.builders import NOON, create_dataframe, order, record
from tests.comparison import assert_meets_specification, assert_same_rows

LAST_WEEK = NOON - timedelta(weeks=1)


def test_backfill_preserves_existing_rows_and_is_idempotent(spark, tmp_path):
    existing_rows = [order(1, order_status="Processing")] * 2 + [order(None)]
    facts = BatchTable(spark, str(tmp_path))
    facts.append(create_dataframe(spark, existing_rows), "stored")
    records = create_dataframe(
        spark, [record(order(1)), record(order(2))], RECORD_SCHEMA
    )
    assert_same_rows(backfill(facts, records), create_dataframe(spark, [order(2)]))
    assert backfill(facts, records).isEmpty()
    assert_same_rows(
        facts.read(ORDERS.schema), create_dataframe(spark, [*existing_rows, order(2)])
    )


def test_order_recovery_is_idempotent(spark, awkward_dir, tmp_path):
    records = Inputs(spark, awkward_dir).records
    recovered = BatchTable(spark, str(tmp_path))
    assert not recover_orders(records, recovered).isEmpty()
    rerun_df = recover_orders(records, recovered)
    assert_meets_specification(rerun_df, "quarantine_recovery", awkward_dir)


def test_refresh_rewrites_only_affected_partitions_and_recovers_from_interruption(
    spark, tmp_path
):
    orders = create_dataframe(spark, [order(1), order(2, order_date=LAST_WEEK)])
    log_rows = [record(order(1)), record(order(3, order_date=LAST_WEEK))]
    records = create_dataframe(spark, log_rows, RECORD_SCHEMA)

    def fail_merge(*_):
        raise OSError("interrupted")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="interrupted"
    ):
        patch.setattr(VersionedTable, "merge", fail_merge)
        DailySummary(spark, str(tmp_path)).refresh(orders, records)
    for _ in range(2):
        summary = DailySummary(spark, str(tmp_path))
        summary.refresh(orders, records)
        assert_same_rows(
            summary.read(),
            [
                (NOON.date(), 2, 1, 0, Decimal(250)),
                (LAST_WEEK.date(), 2, 2, 1, Decimal(500)),
            ],
        )
    _, refreshed_dir = sorted((tmp_path / "summary").glob("version=*"))
    assert [partition.name for partition in refreshed_dir.glob("order_day=*")] == [
        "order_day=2024-08-26"
    ]


def test_compaction_is_idempotent_and_raises_on_row_loss(spark, tmp_path, monkeypatch):
    paths = str(tmp_path / "orders"), str(tmp_path / "set_aside")
    expected = [order(1), order(2, order_date=None)]
    orders = create_dataframe(
        spark, [*expected, order(1, customer_id=None), order(None)]
    )
    compacted = compaction.compact(orders, *paths)
    assert VersionedTable(spark, paths[1]).read().count() == 1
    compaction.compact(compacted, *paths)

    deduplicate = compaction.one_row_per_order
    monkeypatch.setattr(
        compaction, "one_row_per_order", lambda df: deduplicate(df).limit(1)
    )
    with pytest.raises(compaction.RowCountError):
        compaction.compact(orders, *paths)
    current = VersionedTable(spark, paths[0]).read()
    assert_same_rows(current.select(ORDERS.columns), create_dataframe(spark, expected))
