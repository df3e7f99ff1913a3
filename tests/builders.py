"""Build small orders, records and input tables for tests."""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from mealmart.schemas import (
    DATED_LINE_SCHEMA,
    DIMENSIONS,
    HELD_ORDER_SCHEMA,
    LINE_SCHEMA,
    MART_TABLES,
    ORDERS,
    RECORD_SCHEMA,
)
from mealmart.sources.inputs import (
    HELD_ORDERS,
    RECORD_LOG,
    RELAY_LOG,
    RESTAURANT_EXPORTS,
)
from mealmart.sources.record_stream import EARLIEST, RecordSource
from mealmart.streaming.job import StreamJob

NOON = datetime(2024, 9, 2, 12)
INPUT_SCHEMAS = {
    RECORD_LOG: RECORD_SCHEMA,
    HELD_ORDERS: HELD_ORDER_SCHEMA,
    RELAY_LOG: RECORD_SCHEMA,
    RESTAURANT_EXPORTS: DATED_LINE_SCHEMA,
    **{table.name: table.schema for table in MART_TABLES},
    **{dimension.export: LINE_SCHEMA for dimension in DIMENSIONS},
}

_sequence_numbers = itertools.count(1)


def time_at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, seconds=seconds)


def order(order_id: int | None, **columns) -> dict:
    """Build a delivered order, overriding the default values with ``columns``."""
    return {
        "order_id": order_id,
        "customer_id": 1,
        "restaurant_id": 2,
        "rider_id": 3,
        "order_date": NOON,
        "delivery_time": 30,
        "order_value": Decimal("250.00"),
        "delivery_fee": Decimal("20.00"),
        "tip_amount": Decimal("5.00"),
        "order_status": "Delivered",
        **columns,
    }


def to_json_document(row: dict) -> dict:
    """Convert an order to a dict with JSON field names and JSON-serializable values."""

    def to_json_value(value):
        if isinstance(value, datetime):
            return value.isoformat()
        return float(value) if isinstance(value, Decimal) else value

    return {field.json_name: to_json_value(row[field.name]) for field in ORDERS.fields}


def record(content: dict | bytes, arrival: datetime = NOON, **columns) -> dict:
    """Build a stream record from an order or raw bytes, assigning the next sequence number."""
    is_order = isinstance(content, dict)
    return {
        "shard_id": "shard-a",
        "sequence_number": next(_sequence_numbers),
        "partition_key": str(content["order_id"]) if is_order else "",
        "arrival_ts": arrival,
        "payload": (
            json.dumps(to_json_document(content)).encode() if is_order else content
        ),
        **columns,
    }


def lines(*texts: str, file_name: str = "export.csv") -> list[dict]:
    """Build the rows of a CSV export: a header line followed by ``texts``."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(["header", *texts], start=1)
    ]


def to_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    names = schema.fieldNames()
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession,
    rows: Iterable[dict | tuple],
    schema: StructType | str = ORDERS.schema,
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_inputs(data_dir: Path, **tables: list) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class StreamHarness:
    """Provides a record source, target and checkpoint for repeated runs of a streaming job."""

    def __init__(self, spark: SparkSession, base_dir: Path) -> None:
        self._spark = spark
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir(parents=True)
        self.source = RecordSource.files(str(self.inbox))
        self.paths = str(base_dir / "target"), str(base_dir / "checkpoint")

    def add(self, *records: dict) -> Path:
        file_name = f"{uuid.uuid4().hex}.parquet"
        pq.write_table(
            to_arrow_table(records, RECORD_SCHEMA), self.inbox / f"_{file_name}"
        )
        return (self.inbox / f"_{file_name}").rename(self.inbox / file_name)

    def run(
        self, job_type: type[StreamJob], *records: dict, start_at=EARLIEST, **job_kwargs
    ):
        """Add ``records``, then run a new job instance from the checkpoint until it catches up."""
        if records:
            self.add(*records)
        job = job_type(self._spark, *self.paths, **job_kwargs)
        job.start(self.source, None, start_at).awaitTermination()
        return job
