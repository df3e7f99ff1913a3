"""Tests for publishing to and reading from the record log."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

import pytest

from mealmart.functions.payloads import PAYLOAD_FIELDS
from mealmart.operators import codec
from mealmart.plans.log.export import LogExport
from mealmart.plans.log.publish import run_encode_orders, run_publish_orders
from mealmart.plans.log.replay import read_page, replay
from mealmart.schemas import ORDERS, RECORD_SCHEMA
from mealmart.sources.inputs import Inputs
from mealmart.sources.record_stream import build_kafka_seek_options
from tests.builders import StreamHarness, time_at, create_dataframe, order, record
from tests.comparison import assert_same_rows, to_tuples


def test_published_orders_round_trip_and_are_distributed_across_shards(
    spark, sample_dir
):
    log_df = run_publish_orders(spark, sample_dir)
    orders = Inputs(spark, sample_dir).orders.where("order_id IS NOT NULL")
    decoded_df = codec.decode(log_df)
    assert_same_rows(decoded_df.select(ORDERS.columns), orders)
    assert decoded_df.where("partition_key != string(order_id)").isEmpty()

    records = to_tuples(log_df)
    assert tuple(json.loads(records[0][3])) == PAYLOAD_FIELDS
    assert len(
        {(shard, sequence_number) for shard, sequence_number, _, _ in records}
    ) == len(records)
    shard_assignments = {(key, shard) for shard, _, key, _ in records}
    assert len(shard_assignments) == len(dict(shard_assignments))
    keys_per_shard = Counter(shard for _, shard in shard_assignments)
    assert len(keys_per_shard) == 16
    assert max(keys_per_shard.values()) <= len(shard_assignments) / 8


def test_edge_case_orders_round_trip(spark, awkward_dir):
    orders = Inputs(spark, awkward_dir).orders.where("order_id IS NOT NULL")
    decoded_df = codec.decode(run_encode_orders(spark, awkward_dir))
    assert_same_rows(decoded_df.select(ORDERS.columns), orders)


def test_replay_includes_start_timestamp_and_filters_by_shard(spark):
    rows = [
        record(b"", time_at(seconds=step / 1e6), shard_id=shard, sequence_number=step)
        for shard in "ab"
        for step in (-1, 0, 1)
    ]
    replayed_df = replay(
        create_dataframe(spark, rows, RECORD_SCHEMA), time_at(), shard="b"
    )
    assert_same_rows(
        replayed_df.select("shard_id", "sequence_number"), [("b", 0), ("b", 1)]
    )


def test_pagination_has_no_overlaps_or_gaps_and_keeps_exhausted_shard_cursors(spark):
    sequence_numbers = {"long": [-4, 0, 7, 8, 30], "short": [7]}
    rows = [
        record(b"", shard_id=shard, sequence_number=sequence_number)
        for shard in sequence_numbers
        for sequence_number in sequence_numbers[shard]
    ]
    records = create_dataframe(spark, rows, RECORD_SCHEMA)
    cursors = None
    pages = []
    for _ in range(4):
        page = read_page(records, cursors, size=2)
        pages.append(sorted(row.sequence_number for row in page.records.collect()))
        cursors = page.cursors
    assert pages == [[-4, 0, 7], [7, 8], [30], []]
    assert cursors == {"long": 30, "short": 7}


@pytest.mark.parametrize("page_size", [None, 2])
def test_export_recovers_from_crash_and_resumes_from_cursors(
    spark, tmp_path, page_size
):
    harness = StreamHarness(spark, tmp_path)
    paths = (f"{tmp_path}/export", f"{tmp_path}/cursors")

    def add_records(shard: str, *sequence_numbers: int) -> None:
        harness.add(
            *(
                record(b"", time_at(n), shard_id=shard, sequence_number=n)
                for n in sequence_numbers
            )
        )

    def run_export() -> dict[str, int]:
        return (
            LogExport(spark, *paths)
            .run(harness.source, time_at(0), page_size=page_size)
            .cursors
        )

    add_records("a", -1, 0, 3, 4)
    add_records("b", 3)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(LogExport, "_save", None)
        run_export()
    add_records("a", 6)
    assert run_export() == {"a": 6, "b": 3}
    add_records("a", 8)
    add_records("c", 1)
    assert run_export() == run_export() == {"a": 8, "b": 3, "c": 1}
    exported_df = (
        LogExport(spark, *paths).read().drop("partition_key", "arrival_ts", "payload")
    )
    first_run_rows = [
        *(("a", sequence_number, 1, 6) for sequence_number in (0, 3, 4, 6)),
        ("b", 3, 1, 3),
    ]
    assert_same_rows(exported_df, [*first_run_rows, ("a", 8, 2, 8), ("c", 1, 2, 1)])


def test_kafka_seek_options_use_cursors_or_start_timestamp():
    start = datetime(1970, 1, 2)
    cursors = {"orders-1": 40}
    timestamp_options = {
        "startingTimestamp": "86400000",
        "startingOffsetsByTimestampStrategy": "latest",
    }
    subscribe_options = {"subscribe": "orders"}
    assert build_kafka_seek_options(subscribe_options, start, cursors) == [
        subscribe_options | timestamp_options
    ]
    assert build_kafka_seek_options(
        {"assign": '{"orders": [0, 1]}'}, start, cursors
    ) == [
        {"assign": '{"orders": [0]}'} | timestamp_options,
        {"assign": '{"orders": [1]}', "startingOffsets": '{"orders": {"1": 41}}'},
    ]
