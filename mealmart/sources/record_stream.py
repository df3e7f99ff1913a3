"""Read any supported record stream into a common envelope schema from a given start position."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions import times
from mealmart.operators.frames import union_all
from mealmart.schemas import ARRIVAL_ORDER, RECORD_COLUMNS, RECORD_SCHEMA
from mealmart.sources.folders import Folder

FILES = "files"
KAFKA = "kafka"
KINESIS = "kinesis"
SOURCE_KINDS = (FILES, KAFKA, KINESIS)

EARLIEST = "earliest"
LATEST = "latest"
StartPosition = str | datetime

# The connector option that sets a new query's start position, per broker.
_START_OPTION = {KAFKA: "startingOffsets", KINESIS: "startingPosition"}


@dataclass(frozen=True)
class RecordSource:
    """Source configuration. ``options`` pass through to the connector and are omitted from repr."""

    kind: str
    options: Mapping[str, str] = field(repr=False)

    def __post_init__(self) -> None:
        if self.kind not in SOURCE_KINDS:
            raise ValueError(
                f"the source kind must be one of {SOURCE_KINDS}, not {self.kind!r}"
            )

    @classmethod
    def files(cls, path: str, **options: str) -> RecordSource:
        """Create a source for a directory of incoming Parquet record files."""
        return cls(FILES, {"path": str(path), **options})


def open_record_stream(
    spark: SparkSession,
    source: RecordSource,
    start_at: StartPosition,
    position_dir: Folder,
) -> DataFrame:
    """Stream records starting at ``start_at``: ``EARLIEST``, ``LATEST`` or an arrival time.

    The position is resolved once and persisted in ``position_dir``. Restarts reuse it and ignore
    ``start_at``, so records that arrived while the job was stopped are not skipped.
    """
    start = position_dir.remember(lambda: _resolve(spark, source, start_at))
    if source.kind == FILES:
        reader = spark.readStream.format("parquet").schema(RECORD_SCHEMA)
        reader = reader.option("recursiveFileLookup", "true")
    else:
        start_options = {_START_OPTION[source.kind]: start["position"]}
        if source.kind == KAFKA and "since" in start:
            start_options = _build_kafka_timestamp_options(
                datetime.fromisoformat(start["since"])
            )
        reader = spark.readStream.format(source.kind).options(**start_options)
    records = to_envelope(reader.options(**source.options).load(), source.kind)
    if "since" in start:
        since = times.instant(datetime.fromisoformat(start["since"]))
        records = records.where(F.col("arrival_ts") >= since)
        if "after" in start:
            shard_id, sequence_number = start["after"]
            high_watermark = F.struct(
                since, F.lit(shard_id), F.lit(sequence_number).cast("bigint")
            )
            records = records.where(F.struct(*ARRIVAL_ORDER) > high_watermark)
    return records


def read_records(
    spark: SparkSession,
    source: RecordSource,
    start: datetime,
    cursors: Mapping[str, int],
) -> DataFrame:
    """Batch-read the log from roughly ``start`` or each shard's cursor; the caller must filter.

    File sources rely on pushdown of those filters. Kafka seeks to the start position.
    """
    if source.kind == FILES:
        reader = spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
        return reader.parquet(source.options["path"])
    if source.kind != KAFKA:
        raise ValueError(f"a {source.kind} log can only be streamed")
    seeks = build_kafka_seek_options(source.options, start, cursors)
    return union_all(
        to_envelope(spark.read.load(format=KAFKA, **seek), KAFKA) for seek in seeks
    )


def build_kafka_seek_options(
    options: Mapping[str, str], start: datetime, cursors: Mapping[str, int]
) -> list[dict[str, str]]:
    """Build connector options for reads that together cover each partition exactly once.

    Offsets can only be set for partitions listed in the ``assign`` option. Other partitions, and
    those without a cursor, are read from the ``start`` timestamp.
    """
    timestamp_options = {**options, **_build_kafka_timestamp_options(start)}
    if "assign" not in options:
        return [timestamp_options]
    offsets = defaultdict(dict)
    new_partitions = defaultdict(list)
    for topic, partitions in json.loads(options["assign"]).items():
        for partition in partitions:
            if (cursor := cursors.get(f"{topic}-{partition}")) is None:
                new_partitions[topic].append(partition)
            else:
                offsets[topic][partition] = cursor + 1
    seeks = (
        [timestamp_options | {"assign": json.dumps(new_partitions)}]
        if new_partitions
        else []
    )
    if offsets:
        assignment = json.dumps(
            {topic: list(partitions) for topic, partitions in offsets.items()}
        )
        seeks.append(
            {**options, "assign": assignment, "startingOffsets": json.dumps(offsets)}
        )
    return seeks


def to_envelope(df: DataFrame, kind: str) -> DataFrame:
    """Project a connector's rows to the record envelope."""
    if kind == FILES:
        return df.select(RECORD_COLUMNS)
    columns = _kafka_envelope() if kind == KAFKA else _kinesis_envelope()
    return df.select(*(columns[name].alias(name) for name in RECORD_COLUMNS))


def _build_kafka_timestamp_options(start: datetime) -> dict[str, str]:
    """Build options to seek to ``start``, or the latest offset if a partition has no match."""
    instant = start if start.tzinfo else start.replace(tzinfo=timezone.utc)
    millis = (instant - times.EPOCH.replace(tzinfo=timezone.utc)) // timedelta(
        milliseconds=1
    )
    return {
        "startingTimestamp": str(millis),
        "startingOffsetsByTimestampStrategy": LATEST,
    }


def _kafka_envelope() -> dict[str, Column]:
    return {
        "shard_id": F.concat_ws("-", "topic", "partition"),
        "sequence_number": F.col("offset"),
        "partition_key": F.col("key").cast("string"),
        "arrival_ts": times.to_utc_ntz(F.col("timestamp")),
        "payload": F.col("value"),
    }


def _kinesis_envelope() -> dict[str, Column]:
    """Map Kinesis columns to the record envelope.

    The connector exposes no shard ID, and its sequence numbers far exceed 64 bits. Their leading
    digits serve as a surrogate shard ID, which preserves record uniqueness and ordering.
    """
    return {
        "shard_id": F.expr("left(sequenceNumber, length(sequenceNumber) - 18)"),
        "sequence_number": F.expr("bigint(right(sequenceNumber, 18))"),
        "partition_key": F.col("partitionKey"),
        "arrival_ts": times.to_utc_ntz(F.col("approximateArrivalTimestamp")),
        "payload": F.col("data"),
    }


def _resolve(
    spark: SparkSession, source: RecordSource, start_at: StartPosition
) -> dict:
    if isinstance(start_at, datetime):
        return {"position": EARLIEST, "since": start_at.isoformat()}
    if start_at not in (EARLIEST, LATEST):
        raise ValueError(
            f"start at {EARLIEST!r}, {LATEST!r} or a time, not {start_at!r}"
        )
    start = {"position": start_at}
    if start_at == LATEST and source.kind == FILES:
        backlog = read_records(spark, source, times.EPOCH, cursors={})
        high_watermark = backlog.agg(F.max(F.struct(*ARRIVAL_ORDER))).first()[0]
        if high_watermark is not None:
            start["since"] = high_watermark.arrival_ts.isoformat()
            start["after"] = [high_watermark.shard_id, high_watermark.sequence_number]
    return start
