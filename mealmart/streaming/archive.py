"""Replay an archived record log through a streaming job in arrival order.

Stored rows are unordered, so streaming the table's files directly would deliver them out of order.
The feed partitions the records into chunks by arrival time, and moves one chunk at a time into the
job's source directory. This bounds both the batch size and the work lost on a failure.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import deque
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from math import ceil
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mealmart.functions import times
from mealmart.schemas import ARRIVAL_ORDER
from mealmart.session import default_settings
from mealmart.sources.inputs import RECORD_LOG, Inputs
from mealmart.sources.parquet import write_parquet
from mealmart.sources.record_stream import EARLIEST, RecordSource, StartPosition
from mealmart.sources.workspace import get_shared_folder
from mealmart.streaming.job import StreamJob

# Target chunk size, in bytes of the stored log per cluster core.
BATCH_BYTES_PER_CORE = 256 << 20
ZERO_TRIGGER_INTERVAL = timedelta(0)

_MIN_FILE_BYTES = 128 << 10


class ArchiveFeed:
    """Replays a record log as ``portions`` chunks of similar row count, further split at ``cuts``.

    By default the chunk count is derived from the log's size, with at least two chunks in total.
    """

    def __init__(
        self, inputs: Inputs, portions: int | None = None, cuts: Sequence[datetime] = ()
    ) -> None:
        self._spark = inputs.spark
        self._cuts = cuts
        size = inputs.location(RECORD_LOG).size()
        cores = self._spark.sparkContext.defaultParallelism
        portions = portions or max(
            ceil(size / (BATCH_BYTES_PER_CORE * cores)), 2 - len(cuts), 1
        )
        self._borders = sorted(
            {*_estimate_arrival_quantiles(inputs.records, portions), *cuts}
        )

        boundaries = F.array(*map(times.instant, self._borders))
        chunk_index = F.size(
            F.filter(boundaries, lambda boundary: boundary <= F.col("arrival_ts"))
        )
        feed_dir = get_shared_folder(self._spark).temporary_child("feed")
        self._waiting = feed_dir / "waiting"
        self._inbox = (feed_dir / "inbox").create()
        num_partitions = min(portions * cores, size // _MIN_FILE_BYTES + 1)
        repartitioned = inputs.records.repartitionByRange(
            num_partitions, *ARRIVAL_ORDER
        )
        chunked = repartitioned.withColumn("portion", chunk_index)
        write_parquet(chunked, self._waiting.path, "portion", gather=False)
        chunk_ids = [
            int(name.partition("=")[2]) for name in self._waiting.names("portion=")
        ]
        self._pending = deque(sorted(chunk_ids))

    @property
    def source(self) -> RecordSource:
        """The file source that reads the released chunks."""
        return RecordSource.files(self._inbox.path)

    def releases(self, until: datetime | None = None) -> Iterator[int]:
        """Release one chunk per iteration and yield its id, up to split point ``until`` if set."""
        if until is not None and until not in self._cuts:
            raise ValueError(f"the feed was not cut at {until}")
        while self._pending and (
            until is None or self._pending[0] < self._portion_at(until)
        ):
            chunk_id = self._pending.popleft()
            (self._waiting / f"portion={chunk_id}").move_to(
                self._inbox / f"portion-{chunk_id}"
            )
            yield chunk_id

    def release(self, until: datetime | None = None) -> None:
        """Release all chunks up to ``until`` at once, simulating a backlog from job downtime."""
        for _ in self.releases(until):
            pass

    def start(
        self,
        job: StreamJob,
        trigger_interval: timedelta = ZERO_TRIGGER_INTERVAL,
        start_at: StartPosition = EARLIEST,
    ) -> StreamingQuery:
        """Start ``job`` on this feed, by default with one state partition per core."""
        cores = str(self._spark.sparkContext.defaultParallelism)
        with default_settings(self._spark, {"spark.sql.shuffle.partitions": cores}):
            return job.start(self.source, trigger_interval, start_at)

    def run(
        self,
        job: StreamJob,
        until: datetime | None = None,
        start_at: StartPosition = EARLIEST,
    ) -> None:
        """Run ``job`` over every chunk up to ``until``, one micro-batch per chunk."""
        query = self.start(job, start_at=start_at)
        try:
            query.processAllAvailable()
            for _ in self.releases(until):
                query.processAllAvailable()
        finally:
            query.stop()

    def _portion_at(self, timestamp: datetime) -> int:
        return bisect_right(self._borders, timestamp)


def run_over_archive(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str, **job_kwargs: Any
) -> DataFrame:
    """Replay the full record log in ``data_dir`` through a new job and return the job's result."""
    job = job_type.private(spark, **job_kwargs)
    ArchiveFeed(Inputs(spark, data_dir)).run(job)
    return job.read()


def _estimate_arrival_quantiles(records: DataFrame, num_chunks: int) -> list[datetime]:
    if num_chunks == 1:
        return []
    probs = [i / num_chunks for i in range(1, num_chunks)]
    return (
        records.agg(
            F.percentile_approx("arrival_ts", probs, 1000 * num_chunks)
        ).first()[0]
        or []
    )
