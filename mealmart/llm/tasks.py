"""Helpers for running NumPy code in Spark tasks and materializing intermediate results."""

from __future__ import annotations

import gc
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from pathlib import Path
from typing import Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mealmart.llm.arrays import counts_to_bounds
from mealmart.session import overridden_setting
from mealmart.sources.workspace import get_shared_folder

Columns = Mapping[str, Any]

# Tasks process this much text at a time, so arrays stay small regardless of the input batch size.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 4096

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Intermediate tables may hold multi-megabyte values. Small row groups keep read batches small.
_WORKING_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}

_shipped_apps: set[str] = set()
_SHIPPING_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, unless it was already submitted as a zip."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _SHIPPING_LOCK:
        if sc.applicationId in _shipped_apps or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        folder = get_shared_folder(spark).temporary_child("code")
        zip_name = f"{folder.name}.zip"
        folder.write_bytes(zip_name, buffer.getvalue())
        sc.addPyFile((folder / zip_name).uri)
        _shipped_apps.add(sc.applicationId)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to values."""
    arrow_schema = _prepare_arrow_task(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_worker_gc()
        return (_to_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of whole rows, bounded by the size of their ``text``."""
    return map_partitions(
        df, lambda batches: map(func, slice_text_batches(batches)), schema
    )


def map_rows(
    df: DataFrame, func: Callable[[dict[str, Any]], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to one row at a time, for rows that each hold a large block of data."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield from func(row.as_py())

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_task(df, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: _to_table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped by ``key``."""
    arrow_schema = _prepare_arrow_task(left, schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: _to_table(func(lhs, rhs), arrow_schema), schema
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` bytes and row count. An oversized text gets its own slice."""
    for batch in batches:
        bounds = counts_to_bounds(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            n_within_limit = (
                np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1 - start
            )
            n_rows = min(max(n_within_limit, 1), max_rows)
            yield batch.slice(start, n_rows)
            start += n_rows


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily shrink Arrow and Parquet batches so large values don't inflate task buffers."""
    with (
        overridden_setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(1 << 20)
        ),
        overridden_setting(spark, "spark.sql.parquet.columnarReaderBatchSize", "8"),
    ):
        yield


def open_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop ``uri`` to a PyArrow file system and path for use inside a task."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(uri, safe=":/@").replace("s3a://", "s3://", 1)
    )


class ScratchSpace(AbstractContextManager):
    """Stores intermediate tables in the shared folder, where they survive executor loss.

    The tables are deleted when the ``with`` block exits, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = get_shared_folder(spark).temporary_child(label)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet, clean up its upstream shuffle files, and read it back."""
        spark = df.sparkSession
        path = self._folder.new_child("rows").path
        with overridden_setting(spark, _SHUFFLE_CLEANUP, "true"):
            df.write.options(**_WORKING_TABLE_OPTIONS).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` for the rest of the session, so returned DataFrames can depend on it."""
    return ScratchSpace(df.sparkSession, label).store(df)


def _prepare_arrow_task(df: DataFrame, schema: str | StructType) -> pa.Schema:
    ship_package(df.sparkSession)
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded modules from the full garbage collection that runs after every task."""
    gc.freeze()


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def _to_table(chunks: Iterable[Columns], schema: pa.Schema) -> pa.Table:
    _freeze_worker_gc()
    return pa.Table.from_batches(
        [_to_batch(columns, schema) for columns in chunks], schema
    )
