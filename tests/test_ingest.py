"""Test the ingest jobs' processing rules and recovery from restarts and failed writes."""

from __future__ import annotations

import shutil
from datetime import datetime, timedelta, timezone

import pytest

from mealmart.schemas import ORDERS
from mealmart.sources.inputs import Inputs
from mealmart.sources.record_stream import KAFKA, KINESIS, RecordSource, to_envelope
from mealmart.streaming.archive import ArchiveFeed
from mealmart.streaming.continuous import WatermarkIngest, run_continuous_ingest
from tests.builders import (
    StreamHarness,
    time_at,
    create_dataframe,
    order,
    record,
    write_inputs,
)
from tests.comparison import assert_same_rows, to_tuples, run_specification_sql

# Synthetic payload containing truncated JSON.
MALFORMED_PAYLOAD = b'{"OrderID": 9, "Cust'


@pytest.fixture
def stream(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def ids(orders) -> list[int]:
    return sorted(row.order_id for row in orders.collect())


def test_outlier_arrival_time_does_not_skew_feed_batches(spark, tmp_path):
    records = [record(b"", time_at(minute)) for minute in [-9_000_000, *range(399)]]
    feed = ArchiveFeed(
        Inputs(spark, write_inputs(tmp_path, order_records=records)), portions=4
    )
    source_dir = feed.source.options["path"]
    sizes = [
        spark.read.parquet(f"{source_dir}/portion-{index}").count()
        for index in feed.releases()
    ]
    assert sizes == pytest.approx([100] * 4, abs=2)


def test_new_checkpoint_batches_do_not_collide_with_existing_batches(
    spark, stream, tmp_path
):
    stream.run(WatermarkIngest, record(order(1)))
    new_stream = StreamHarness(spark, tmp_path / "other")
    new_stream.paths = stream.paths[0], new_stream.paths[1]
    assert ids(new_stream.run(WatermarkIngest, record(order(2))).read()) == [1, 2]


@pytest.mark.parametrize(("forget_ids", "again"), [(False, []), (True, [1])])
def test_watermark_ingest_drops_late_and_duplicate_orders(stream, forget_ids, again):
    batches = [
        [order(1), order(1), order(2, order_date=time_at(900), order_status="x" * 51)],
        [order(2, order_date=time_at(60))],
        [order(3, order_date=time_at(-10)), order(4, order_date=time_at(59))],
        [order(5, order_date=None)],
        [order(1, order_date=time_at(62))],
    ]
    for orders in batches:
        ingest = stream.run(
            WatermarkIngest, *map(record, orders), forget_ids=forget_ids
        )
    assert ids(ingest.read()) == [*again, 1, 2, 4, 5]
    assert_same_rows(ingest.quarantine.read().select("reason"), [("status_too_long",)])


def test_running_ingest_keeps_old_dates_and_applies_watermark_without_batch_lag(
    spark, stream
):
    ingest = WatermarkIngest(spark, *stream.paths)
    query = ingest.start(stream.source, timedelta(0))
    old_orders = [
        order(1, order_date=datetime(1970, 1, 1)),
        order(2, order_date=datetime(1901, 1, 1)),
    ]
    late = order(4, order_date=time_at(-10))
    on_time = order(5, order_date=time_at(-9))
    for orders in ([*old_orders, order(3)], [late, on_time]):
        stream.add(*map(record, orders))
        query.processAllAvailable()
    query.stop()
    assert ids(ingest.read()) == [1, 2, 3, 5]


def test_continuous_ingest_keeps_every_order_with_an_on_time_record(spark, awkward_dir):
    facts = to_tuples(run_continuous_ingest(spark, awkward_dir))
    sorted_records = run_specification_sql("valid_records", awkward_dir).sort_by(
        "arrival_no"
    )
    valid_rows = to_tuples(sorted_records.select(ORDERS.columns))
    on_time_ids, max_event_time = set(), datetime.min
    for order_id, _, _, _, order_date, *_ in valid_rows:
        if order_date is None or max_event_time < order_date + timedelta(minutes=10):
            on_time_ids.add(order_id)
        max_event_time = max(max_event_time, order_date or max_event_time)

    stored_ids = {fact[0] for fact in facts}
    assert len(stored_ids) == len(facts)
    assert on_time_ids <= stored_ids
    assert set(facts) <= set(valid_rows)


def test_broker_rows_are_projected_to_envelope_schema(spark):
    arrival_time = time_at().replace(tzinfo=timezone.utc)
    kafka_df = create_dataframe(
        spark,
        [(b"7", b"{}", "orders", 2, 40, arrival_time)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    kinesis_df = create_dataframe(
        spark,
        [(b"{}", "7", "4959" + "40".zfill(18), arrival_time)],
        "data binary, partitionKey string, sequenceNumber string, "
        "approximateArrivalTimestamp timestamp",
    )
    assert_same_rows(
        to_envelope(kafka_df, KAFKA), [("orders-2", 40, "7", time_at(), b"{}")]
    )
    assert_same_rows(
        to_envelope(kinesis_df, KINESIS), [("4959", 40, "7", time_at(), b"{}")]
    )


def test_source_repr_omits_options():
    # The password is a dummy value.
    assert "made-up" not in repr(
        RecordSource(KAFKA, {"kafka.ssl.key.password": "made-up"})
    )
