"""Export the record log incrementally, resuming each run from the checkpointed cursors."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions import times
from mealmart.operators.joins import join_lookup
from mealmart.plans.log.replay import (
    REPLAY_START,
    Cursors,
    get_max_sequence_numbers,
    read_page,
    replay,
)
from mealmart.schemas import RECORD_COLUMNS, RECORD_DDL
from mealmart.sources.batch_table import BatchTable
from mealmart.sources.folders import Folder
from mealmart.sources.inputs import RECORD_LOG, Inputs
from mealmart.sources.record_stream import RecordSource, read_records
from mealmart.sources.workspace import new_output_path

# Default arrival-time cutoff for the first of the two export runs.
FIRST_RUN_AT = datetime(2024, 9, 21)


@dataclass(frozen=True)
class ExportProgress:
    """Checkpoint of completed runs, written pages and the last exported sequence number per shard."""

    runs: int = 0
    pages: int = 0
    cursors: Cursors = field(default_factory=dict)


class LogExport:
    """Appends raw records to the ``target`` table and checkpoints progress at ``checkpoint_path``.

    Each page is written before its cursors are checkpointed. After a crash between the two, the
    next run recovers the cursors from that page, so no record is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, target: str, checkpoint_path: str) -> None:
        self._spark = spark
        self._table = BatchTable(spark, target)
        self._saved = Folder(spark, checkpoint_path)

    def run(
        self,
        log: RecordSource,
        start: datetime,
        shard: str | None = None,
        page_size: int | None = None,
        until: datetime | None = None,
    ) -> ExportProgress:
        """Export records that arrived in ``[start, until)``, resuming after the saved cursors."""
        progress = self.progress()
        records = replay(
            read_records(self._spark, log, start, progress.cursors), start, shard
        )
        if until is not None:
            records = records.where(F.col("arrival_ts") < times.instant(until))
        committed_keys = set(self._table.keys())
        while True:
            batch_key = f"{progress.pages:010d}"
            if batch_key in committed_keys:
                cursors = progress.cursors | get_max_sequence_numbers(
                    self._table.read(RECORD_DDL, batch_key)
                )
            else:
                page = read_page(records, progress.cursors, page_size)
                if (cursors := page.cursors) == progress.cursors:
                    return self._save(replace(progress, runs=progress.runs + 1))
                run_no = F.lit(progress.runs + 1).alias("run_no")
                self._table.append_new(
                    page.records.select(*RECORD_COLUMNS, run_no), batch_key
                )
            progress = self._save(
                replace(progress, pages=progress.pages + 1, cursors=cursors)
            )

    def progress(self) -> ExportProgress:
        """Load the latest checkpoint, or return empty progress if there is none."""
        step_names = self._saved.names("step=")
        checkpoint = (
            (self._saved / step_names[-1]).read_json("value.json") if step_names else {}
        )
        return ExportProgress(**checkpoint)

    def read(self) -> DataFrame:
        """Return the exported records with their ``run_no`` and shard cursor after that run."""
        records = self._table.read(f"{RECORD_DDL}, run_no int")
        join_keys = ["shard_id", "run_no"]
        end_cursors = records.groupBy(join_keys).agg(
            F.max("sequence_number").alias("saved_cursor")
        )
        return join_lookup(records, end_cursors, join_keys)

    def _save(self, progress: ExportProgress) -> ExportProgress:
        step_dir = self._saved / f"step={progress.runs + progress.pages:010d}"
        return ExportProgress(**step_dir.remember(lambda: asdict(progress)))


def run_log_export_resume(
    spark: SparkSession,
    data_dir: str,
    start: datetime = REPLAY_START,
    first_run_at: datetime = FIRST_RUN_AT,
    shard: str | None = None,
) -> DataFrame:
    """Export the log in two runs, the second resuming solely from the first run's checkpoint."""
    log = RecordSource.files(Inputs(spark, data_dir).location(RECORD_LOG).path)
    root = new_output_path(spark, "log-export")
    paths = f"{root}/records", f"{root}/cursors"
    LogExport(spark, *paths).run(log, start, shard, until=first_run_at)
    resumed_export = LogExport(spark, *paths)
    resumed_export.run(log, start, shard)
    return resumed_export.read()
