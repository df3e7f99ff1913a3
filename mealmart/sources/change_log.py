"""A merge-on-read table for streaming updates, where each batch writes only its changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from mealmart.operators.frames import create_empty_df
from mealmart.sources.folders import Folder

# Every COMPACTION_INTERVAL batches, compact if pending changes reach COMPACTION_RATIO of the
# snapshot size. This bounds write amplification regardless of table size.
COMPACTION_INTERVAL = 32
COMPACTION_RATIO = 0.25

_COMPACTED_BATCHES_FILE = "_absorbed.json"


class ChangeLog:
    """A snapshot seeded from ``initial``, plus the change batches appended since.

    Reads return ``apply(snapshot, changes)``. Both are plain Parquet with the same columns.
    """

    def __init__(
        self,
        path: str,
        initial: DataFrame,
        apply: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        self._spark = initial.sparkSession
        self._schema = initial.schema
        self._apply = apply
        self._snapshots = Folder(self._spark, path) / "snapshots"
        self._changes = Folder(self._spark, path) / "changes"
        self._written: dict[str, Folder] = {}
        if not self._snapshots.names("version="):
            self._write_snapshot(initial, {})

    def append(self, changes: DataFrame, stream_id: str, batch_id: int) -> None:
        """Idempotently write a stream's batch ``batch_id``, skipping it if already committed."""
        folder = self._changes / f"batch={stream_id}-{batch_id:010d}"
        if folder.exists() or self._is_absorbed(
            folder.name, self._snapshot.read_json(_COMPACTED_BATCHES_FILE)
        ):
            return
        with folder.draft() as staging_dir:
            changes.to(self._schema.toNullable()).write.parquet(staging_dir.path)
        self._written[folder.name] = folder
        if (batch_id + 1) % COMPACTION_INTERVAL == 0:
            pending_bytes = sum(batch.size() for batch in self._pending(self._snapshot))
            if pending_bytes >= COMPACTION_RATIO * self._snapshot.size():
                self.compact()

    def read(self) -> DataFrame:
        """Return the current table. The result is readable until the second compaction from now."""
        snapshot = self._snapshot
        return self._resolve(snapshot, self._pending(snapshot))

    def compact(self) -> None:
        """Write a new snapshot and delete this run's batches compacted into the previous one."""
        snapshot = self._snapshot
        compacted = snapshot.read_json(_COMPACTED_BATCHES_FILE)
        pending = self._pending(snapshot)
        latest_by_stream = {
            _parse_stream_name(batch.name): batch.name for batch in pending
        }
        self._write_snapshot(
            self._resolve(snapshot, pending), compacted | latest_by_stream
        )
        for name in list(self._written):
            if self._is_absorbed(name, compacted):
                self._written.pop(name).discard()

    @property
    def _snapshot(self) -> Folder:
        return self._snapshots / self._snapshots.names("version=")[-1]

    def _pending(self, snapshot: Folder) -> list[Folder]:
        compacted = snapshot.read_json(_COMPACTED_BATCHES_FILE)
        names = self._changes.names("batch=")
        return [
            self._changes / name
            for name in names
            if not self._is_absorbed(name, compacted)
        ]

    def _resolve(self, snapshot: Folder, pending: list[Folder]) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        paths = [batch.path for batch in pending]
        changes = (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self._spark, self._schema)
        )
        return self._apply(reader.parquet(snapshot.path), changes)

    def _write_snapshot(self, rows: DataFrame, compacted: dict[str, str]) -> None:
        versions = [
            int(name.partition("=")[2]) for name in self._snapshots.names("version=")
        ]
        with (
            self._snapshots / f"version={max(versions, default=0) + 1:010d}"
        ).draft() as staging_dir:
            rows.write.parquet(staging_dir.path)
            staging_dir.write_json(_COMPACTED_BATCHES_FILE, compacted)

    @staticmethod
    def _is_absorbed(name: str, latest_compacted: dict[str, str]) -> bool:
        return name <= latest_compacted.get(_parse_stream_name(name), "")


def _parse_stream_name(name: str) -> str:
    return name.rpartition("-")[0]
