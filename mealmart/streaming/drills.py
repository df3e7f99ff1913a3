"""Recovery drills: stop, crash and restart the ingest on a stored log to verify fault tolerance."""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.sources.inputs import Inputs
from mealmart.sources.record_stream import LATEST
from mealmart.streaming.archive import ArchiveFeed
from mealmart.streaming.ingest import OrderIngest
from mealmart.streaming.job import Batch

# Default arrival times at which the drills split the log.
INGEST_STOP_TIME = datetime(2024, 9, 10, 19, 30)
INGEST_START_TIME = datetime(2024, 9, 14, 1, 9)


class CrashingIngest(OrderIngest):
    """Injects a worst-case failure: after a batch is written but before it is checkpointed."""

    crashed = False

    def process(self, batch: Batch) -> None:
        super().process(batch)
        self.crashed = True
        raise RuntimeError(
            f"restart drill: deliberate crash after batch {batch.number}"
        )


def run_ingest_restart(
    spark: SparkSession, data_dir: str, stopped_at: datetime = INGEST_STOP_TIME
) -> DataFrame:
    """Ingest the log in two runs, crashing the second once, and tag each row with its run number.

    Apart from ``run_no``, the fact table matches that of a single uninterrupted run.
    """
    feed = ArchiveFeed(Inputs(spark, data_dir), cuts=[stopped_at])
    first_run = OrderIngest.private(spark, extra_columns={"run_no": F.lit(1)})
    feed.run(first_run, until=stopped_at)

    paths = (first_run.target, first_run.checkpoint)
    second_run_columns = {"run_no": F.lit(2)}
    crashing_run = CrashingIngest(spark, *paths, extra_columns=second_run_columns)
    try:
        feed.run(crashing_run)
    except StreamingQueryException:
        if not crashing_run.crashed:
            raise
    restarted_run = OrderIngest(spark, *paths, extra_columns=second_run_columns)
    feed.run(restarted_run)
    return restarted_run.read()


def run_stream_start_latest(
    spark: SparkSession, data_dir: str, joined_at: datetime = INGEST_START_TIME
) -> DataFrame:
    """Start an ingest at the latest position, and show that a restart skips no further records.

    The job first starts at the end of the backlog from before ``joined_at`` and is stopped. More
    records arrive while it is down; it is then restarted, again with ``start_at=LATEST``.
    """
    feed = ArchiveFeed(Inputs(spark, data_dir), cuts=[joined_at])
    ingest = OrderIngest.private(
        spark, extra_columns={"arrival_ts": F.col("arrival_ts")}
    )
    feed.release(until=joined_at)
    feed.run(ingest, until=joined_at, start_at=LATEST)
    next(feed.releases(), None)
    feed.run(ingest, start_at=LATEST)
    return ingest.read()
