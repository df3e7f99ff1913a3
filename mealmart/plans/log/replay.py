"""Replay raw log records from a timestamp or with cursor-based pagination."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions import times
from mealmart.operators.frames import union_all
from mealmart.operators.ranking import top_n_per_group
from mealmart.schemas import RECORD_COLUMNS
from mealmart.sources.inputs import Inputs

# Default replay start time and page size (records per shard).
REPLAY_START = datetime(2024, 9, 14, 1, 9)
PAGE_SIZE = 100

# Maps each shard id to the last sequence number read.
Cursors = dict[str, int]


@dataclass(frozen=True)
class Page:
    """A page's records, each with its shard's ``next_cursor``, and the cursors to resume from."""

    records: DataFrame
    cursors: Cursors


def replay(records: DataFrame, start: datetime, shard: str | None = None) -> DataFrame:
    """Return the raw records that arrived at or after ``start``, optionally for a single shard."""
    filtered = records.where(F.col("arrival_ts") >= times.instant(start)).select(
        RECORD_COLUMNS
    )
    return filtered if shard is None else filtered.where(F.col("shard_id") == shard)


def read_page(
    records: DataFrame, cursors: Cursors | None = None, size: int | None = PAGE_SIZE
) -> Page:
    """Read the next ``size`` records after each shard's cursor, or all if ``size`` is None.

    Page bounds are computed from sequence numbers alone, then pushed down to the scan as literal
    predicates so it skips other pages' payloads. A shard with no new records keeps its cursor.
    """
    cursors = cursors or {}
    shard_id = F.col("shard_id")
    sequence_number = F.col("sequence_number")
    is_unread = _any_of(
        [
            ~shard_id.isin(*cursors),
            *(_after_cursor(shard, cursors) for shard in cursors),
        ]
    )
    unread = records.where(is_unread).select("shard_id", "sequence_number")
    if size is not None:
        unread = top_n_per_group(unread, ["shard_id"], ["sequence_number"], size)
    end_cursors = get_max_sequence_numbers(unread)

    bounds = [
        _after_cursor(shard, cursors) & (sequence_number <= end_cursors[shard])
        for shard in end_cursors
    ]
    cursor_map = F.map_from_arrays(
        F.lit(list(end_cursors)), F.lit(list(end_cursors.values()))
    )
    next_cursor = cursor_map.cast("map<string, bigint>")[shard_id]
    return Page(
        records.where(_any_of(bounds)).withColumn("next_cursor", next_cursor),
        cursors | end_cursors,
    )


def get_max_sequence_numbers(records: DataFrame) -> Cursors:
    """Return the highest sequence number per shard in ``records``."""
    return dict(records.groupBy("shard_id").agg(F.max("sequence_number")).collect())


def run_replay_from_timestamp(
    spark: SparkSession,
    data_dir: str,
    start: datetime = REPLAY_START,
    shard: str | None = None,
) -> DataFrame:
    """Replay raw records from a given arrival time for inspection or reprocessing."""
    return replay(Inputs(spark, data_dir).records, start, shard)


def run_replay_page(
    spark: SparkSession,
    data_dir: str,
    start: datetime = REPLAY_START,
    page_count: int = 2,
) -> DataFrame:
    """Paginate all shards from ``start``, resuming each page from the previous page's cursors."""
    records = replay(Inputs(spark, data_dir).records, start)
    pages, cursors = [], None
    for page_no in range(1, page_count + 1):
        page = read_page(records, cursors)
        pages.append(page.records.withColumn("page_no", F.lit(page_no)))
        cursors = page.cursors
    return union_all(pages).select(*RECORD_COLUMNS, "page_no", "next_cursor")


def _after_cursor(shard: str, cursors: Cursors) -> Column:
    in_shard = F.col("shard_id") == shard
    return (
        in_shard & (F.col("sequence_number") > cursors[shard])
        if shard in cursors
        else in_shard
    )


def _any_of(conditions: list[Column]) -> Column:
    """OR the conditions in a balanced expression tree that stays shallow for thousands of shards."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
