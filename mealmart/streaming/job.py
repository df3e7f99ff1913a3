"""Base class and helpers for starting streaming jobs, processing micro-batches and stopping."""

from __future__ import annotations

import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mealmart.functions import times
from mealmart.operators import codec
from mealmart.operators.frames import cached
from mealmart.session import default_settings, overridden_setting
from mealmart.sources.folders import Folder
from mealmart.sources.record_stream import (
    EARLIEST,
    RecordSource,
    StartPosition,
    open_record_stream,
)
from mealmart.sources.workspace import new_output_path

TRIGGER_INTERVAL = timedelta(seconds=5)

# Defaults for every streaming query; values set on the session take precedence.
STREAM_SETTINGS = {
    # Use RocksDB because per-order state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # None of these jobs needs to run on empty micro-batches.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Let AQE coalesce a small cached batch so it writes a few files, not one per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class Batch:
    """One micro-batch. A batch that is replayed after a failure has the same number and key."""

    rows: DataFrame
    number: int
    stream_id: str
    cleanup: ExitStack

    @property
    def key(self) -> str:
        """A key that is unique across streams, since batch ids restart with each new checkpoint."""
        return f"{self.stream_id}-{self.number:010d}"

    def cache(self, df: DataFrame) -> DataFrame:
        """Eagerly cache ``df`` until the batch ends, so that several writes can reuse it."""
        self.cleanup.enter_context(cached(df)).write.format("noop").mode(
            "append"
        ).save()
        return df

    def keep(self, df: DataFrame) -> DataFrame:
        """Like :meth:`cache` but lazy, for sequential writes: the first one populates the cache."""
        return self.cleanup.enter_context(cached(df))


def materialize_stateful_batch(batch: Batch) -> DataFrame:
    """Eagerly compute a stateful query's micro-batch and cache it until the batch ends.

    The state store advances only when the rows are computed, which a replay would skip. Even a
    small batch has one partition per state partition. Rebalancing by order id is deterministic, so
    each order lands in the same partition if tasks are recomputed after executor loss.
    """
    return batch.cache(batch.rows.hint("rebalance", "order_id"))


def start_query(
    stream_df: DataFrame,
    process: Callable[[Batch], None],
    checkpoint: str,
    trigger_interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process`` on each micro-batch and fails if ``process`` raises.

    The query runs until stopped or, if ``trigger_interval`` is None, until it has caught up.
    """
    spark = stream_df.sparkSession
    stream_id = (Folder(spark, checkpoint) / "stream_id").remember(
        lambda: uuid.uuid4().hex[:12]
    )
    aqe_enabled = spark.conf.get(_ADAPTIVE_SETTING)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful streams, but the joins inside foreachBatch need it.
        session = batch_df.sparkSession
        with overridden_setting(
            session, _ADAPTIVE_SETTING, aqe_enabled
        ), ExitStack() as cleanup:
            process(Batch(batch_df, batch_id, stream_id, cleanup))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        micros = trigger_interval // times.MICROSECOND
        writer = writer.trigger(processingTime=f"{micros} microseconds")
    with default_settings(spark, STREAM_SETTINGS):
        return writer.option("checkpointLocation", checkpoint).start()


def await_nonempty_batch(query: StreamingQuery, after_batch_id: int = -1) -> int:
    """Block until a non-empty batch after ``after_batch_id`` is checkpointed, and return its id."""
    while not query.awaitTermination(_POLL_SECONDS):
        if _count_completed_batches(query) > after_batch_id + 1:
            for progress in query.recentProgress:
                if progress.batchId > after_batch_id and progress.numInputRows > 0:
                    return progress.batchId
    raise RuntimeError("the query was stopped before it had handled the records")


def stop_gracefully(query: StreamingQuery) -> None:
    """Wait for any in-flight batch to finish and be checkpointed, then stop the query."""
    completed_batches = _count_completed_batches(query)
    while query.isActive and _count_completed_batches(query) == completed_batches:
        status = query.status
        if not (status["isTriggerActive"] and status["isDataAvailable"]):
            break
        time.sleep(_POLL_SECONDS)
    query.stop()


class StreamJob(ABC):
    """Base class for jobs that read order records and maintain tables under ``target``.

    Offsets and state are stored under ``checkpoint``. A job restarted with the same two paths
    resumes where the previous run ended, without double-counting records.
    """

    output_mode = "append"
    uses_state_store = False

    def __init__(self, spark: SparkSession, target: str, checkpoint: str) -> None:
        self.spark = spark
        self.target = str(target)
        self.checkpoint = str(checkpoint)

    @classmethod
    def private(cls, spark: SparkSession, **job_kwargs: Any) -> Self:
        """Create a job with newly generated target and checkpoint paths."""
        root = new_output_path(spark, cls.__name__)
        return cls(spark, f"{root}/tables", f"{root}/checkpoint", **job_kwargs)

    def start(
        self,
        source: RecordSource,
        trigger_interval: timedelta | None = TRIGGER_INTERVAL,
        start_at: StartPosition = EARLIEST,
    ) -> StreamingQuery:
        """Start the job. It runs until stopped or, without a trigger interval, until caught up."""
        position_path = Folder(self.spark, self.checkpoint) / "start_position"
        stream_df = self.transform(
            open_record_stream(self.spark, source, start_at, position_path)
        )
        return self._launch(stream_df, trigger_interval)

    def transform(self, records: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`process`."""
        return codec.select_valid_orders(records)

    @abstractmethod
    def process(self, batch: Batch) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def _launch(
        self, stream_df: DataFrame, trigger_interval: timedelta | None
    ) -> StreamingQuery:
        return start_query(
            stream_df, self._handle, self.checkpoint, trigger_interval, self.output_mode
        )

    def _handle(self, batch: Batch) -> None:
        if self.uses_state_store:
            batch = replace(batch, rows=materialize_stateful_batch(batch))
        self.process(batch)


def _count_completed_batches(query: StreamingQuery) -> int:
    progress = query.lastProgress
    if progress is None:
        return 0
    # An idle trigger reports the id of the next batch, which has not run yet.
    return progress.batchId + ("addBatch" in progress.durationMs)
