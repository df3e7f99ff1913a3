"""Test that streaming results are unaffected by batch boundaries, restarts, crashes and replays."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest

from mealmart.schemas import CUSTOMERS, RESTAURANTS, RIDERS
from mealmart.streaming.current_status import StatusBoard, StatusUpsert
from mealmart.streaming.enrichment import OrderEnrichment
from mealmart.streaming.heavy_hitters import (
    RestaurantHeavyHitters,
    run_stream_heavy_restaurants,
)
from mealmart.streaming.journeys import RideTimes, StuckOrderAlerts
from mealmart.streaming.live_reports import LiveOrderTrends
from mealmart.streaming.retries import RetryDeduplicator
from tests.builders import StreamHarness, time_at, create_dataframe, order, record
from tests.comparison import assert_same_rows, run_specification_sql

# Both split points fall in the middle of a burst of related records.
SPLIT_TIMESTAMPS = [datetime(2024, 8, 31, 23, 40, 2), datetime(2024, 9, 10, 18, 50)]


def inject_crash_after_write(job):
    original_process = job.process

    def process_then_crash(batch):
        original_process(batch)
        raise RuntimeError("crash")

    job.process = process_then_crash
    return job


def test_older_record_does_not_overwrite_newer_record(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path)
    job_kwargs = {
        "initial_orders": create_dataframe(spark, [order(1), order(1), order(None)])
    }
    stream.run(
        StatusUpsert,
        record(order(1, order_status="Cancelled"), time_at(5)),
        **job_kwargs,
    )
    upsert = stream.run(
        StatusUpsert,
        record(order(1, order_status="Processing"), time_at(1)),
        **job_kwargs,
    )
    assert_same_rows(
        upsert.read().select("order_id", "order_status", "merge_action"),
        [(1, "Cancelled", "updated"), (None, "Delivered", "kept")],
    )


@pytest.mark.parametrize("job_type", [LiveOrderTrends, RideTimes])
def test_order_is_counted_once_when_records_arrive_out_of_order(
    spark, tmp_path, job_type
):
    def make_ride_records(start: int) -> list[dict]:
        pickup = order(1, order_status="On the way")
        return [record(pickup, time_at(start)), record(order(1), time_at(start + 20))]

    stream = StreamHarness(spark, tmp_path)
    (initial_row,) = stream.run(job_type, *make_ride_records(start=5)).read().collect()
    assert stream.run(job_type, *make_ride_records(start=0)).read().collect() == [
        initial_row
    ]


def test_status_board_tracks_status_transitions(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path)
    processing_order = partial(order, order_status="Processing")
    board = stream.run(
        StatusBoard,
        record(processing_order(1)),
        record(processing_order(2, order_value=None)),
    )
    assert_same_rows(board.read(), [(2, "Processing", 2, Decimal(250))])
    board = stream.run(StatusBoard, record(order(1), time_at(1)))
    assert_same_rows(
        board.read(), [(2, "Processing", 1, None), (2, "Delivered", 1, Decimal(250))]
    )
    board = stream.run(StatusBoard, record(order(2), time_at(2)))
    assert_same_rows(board.read(), [(2, "Delivered", 2, Decimal(500))])


def test_stuck_order_alert_fires_as_soon_as_stream_time_passes_deadline(
    spark, tmp_path
):
    stream = StreamHarness(spark, tmp_path)
    open_records = [
        record(order(order_id, order_status="Processing")) for order_id in (1, 2)
    ]
    assert (
        stream.run(StuckOrderAlerts, *open_records, record(order(3), time_at(80)))
        .read()
        .isEmpty()
    )
    alerts = stream.run(
        StuckOrderAlerts,
        record(order(2), time_at(80)),
        record(order(4), time_at(80, 1)),
    )
    assert_same_rows(alerts.read(), [(1, 2, time_at(80), "Processing")])


def test_retry_deduplicator_evicts_expired_ids_from_state(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path)
    arrivals = {1: time_at(0), 2: time_at(1), 3: time_at(11)}
    job = stream.run(
        RetryDeduplicator,
        *(record(order(key), arrived_at) for key, arrived_at in arrivals.items()),
    )
    retained_ids = spark.read.parquet(f"{job.checkpoint}/recent_ids/0*").select(
        "order_id"
    )
    assert_same_rows(retained_ids, [(2,), (3,)])


def assert_heavy_hitters(
    rows, exact_counts: Counter, share: float, error: float
) -> None:
    total = exact_counts.total()
    estimates = {row.restaurant_id: row.estimated_records for row in rows}
    assert {row.total_records for row in rows} == {total}
    assert {
        key for key, count in exact_counts.items() if count >= share * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= (share - error) * total
        assert abs(estimate - exact_counts[key]) <= error * total


def test_heavy_hitters_stay_within_error_bounds_when_summary_overflows(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path)
    rng = random.Random(3)
    counts = Counter()
    for hot_key in (1, 2, 2):
        keys = [
            rng.choice([hot_key, rng.randrange(8), rng.randrange(300)])
            for _ in range(400)
        ]
        counts.update(keys)
        records = [record(order(1, restaurant_id=key)) for key in [*keys, None]]
        job = stream.run(RestaurantHeavyHitters, *records, share=0.1, error=0.05)
    summary = job.summary.read().first()
    assert summary.undercount > 0
    assert len(summary.counters) <= 20
    assert_heavy_hitters(job.read().collect(), counts, share=0.1, error=0.05)


def test_heavy_hitters_stay_within_error_bounds_on_sample_log(spark, sample_dir):
    restaurant_ids = run_specification_sql("valid_records", sample_dir)[
        "restaurant_id"
    ].drop_null()
    rows = run_stream_heavy_restaurants(spark, sample_dir).collect()
    assert_heavy_hitters(
        rows, Counter(restaurant_ids.to_pylist()), share=0.001, error=0.00025
    )


def test_enrichment_resolves_duplicate_riders_like_star_join(spark, tmp_path):
    dimensions = {
        "customers": create_dataframe(spark, [], CUSTOMERS.schema),
        "restaurants": create_dataframe(spark, [], RESTAURANTS.schema),
        "riders": create_dataframe(
            spark, [(3, "Ann", "1", "Van"), (3, "Ann", "2", "Bicycle")], RIDERS.schema
        ),
    }
    enriched = StreamHarness(spark, tmp_path).run(
        OrderEnrichment, record(order(1)), **dimensions
    )
    assert enriched.read().first().rider_vehicle_type == "Van"


@pytest.mark.parametrize(("job_type", "written"), [(StatusBoard, 2), (StatusUpsert, 1)])
def test_batch_writes_only_changed_rows(spark, tmp_path, job_type, written):
    stream = StreamHarness(spark, tmp_path)
    job_kwargs = (
        {"initial_orders": create_dataframe(spark, [])}
        if job_type is StatusUpsert
        else {}
    )
    stream.run(
        job_type,
        *(record(order(key, restaurant_id=key)) for key in range(50)),
        **job_kwargs,
    )
    change = record(order(7, restaurant_id=7, order_status="Cancelled"), time_at(1))
    job = stream.run(job_type, change, **job_kwargs)
    assert spark.read.parquet(f"{job.target}/changes/batch=*1").count() == written
    before_compaction = job.read().collect()
    job.table.compact()
    assert len(before_compaction) == 50
    assert_same_rows(job.read(), before_compaction)
