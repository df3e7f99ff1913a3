"""A Parquet table that can be replaced or merged into while it is being read.

Each commit writes a new directory ``<path>/version=<n>`` with only the changed partitions,
plus a manifest mapping each partition of the table to the version that holds its current data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealmart.operators.frames import cached, create_empty_df
from mealmart.sources.folders import Folder
from mealmart.sources.parquet import NULL_PARTITION, write_parquet

_MANIFEST = "_manifest.json"
_UNPARTITIONED_KEY = ""


@dataclass(frozen=True)
class _Manifest:
    version: int
    schema: dict
    partition_versions: dict[str, int]
    change_key: str | None = None


class VersionedTable:
    """A snapshot of the table as of first access, plus this instance's own commits.

    ``partition_by`` names a date or integer column; for ``gather`` see :func:`write_parquet`.
    A failed commit publishes nothing, and a conflict with a concurrent writer raises
    ``FileExistsError``. A commit with the same ``key`` as the latest one is skipped as a replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        gather: bool = True,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._gather = gather

    def exists(self) -> bool:
        return self._current is not None

    def create_if_missing(self, schema: StructType | str) -> VersionedTable:
        """Publish an empty first version if the table does not exist."""
        if not self.exists():
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            manifest = _Manifest(1, schema.jsonValue(), {})
            with self._version_folder(manifest.version).draft() as staging_dir:
                staging_dir.write_json(_MANIFEST, asdict(manifest))
            self._current = manifest
        return self

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        if not self.exists():
            raise FileNotFoundError(self._folder.path)
        return self._read_partitions(self._current.partition_versions)

    def replace(
        self,
        rows: DataFrame,
        key: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> VersionedTable:
        """Replace the table with ``rows``. ``check`` runs on staged data and may raise to abort."""
        if not self._is_replay(key):
            self._publish(rows, {}, key, check)
        return self

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        key: str | None = None,
    ) -> VersionedTable:
        """Rewrite the partitions affected by ``changes`` as ``combine(existing, changes)``."""
        if self._is_replay(key):
            return self
        with cached(changes):
            affected = self._partitions_of(changes)
            if affected:
                existing = self._current.partition_versions
                unchanged = {
                    name: version
                    for name, version in existing.items()
                    if name not in affected
                }
                merged = combine(
                    self._read_partitions(affected & existing.keys()), changes
                )
                self._publish(merged, unchanged, key)
        return self

    def superseded_paths(self) -> list[str]:
        """Return old version directories that are no longer referenced, for a retention job."""
        if not self.exists():
            return []
        live = {self._current.version, *self._current.partition_versions.values()}
        stored = {
            int(name.partition("=")[2]) for name in self._folder.names("version=")
        }
        unused = sorted(
            version for version in stored - live if version < self._current.version
        )
        return [self._version_folder(version).path for version in unused]

    @cached_property
    def _current(self) -> _Manifest | None:
        names = self._folder.names("version=")
        return (
            _Manifest(**(self._folder / names[-1]).read_json(_MANIFEST))
            if names
            else None
        )

    def _version_folder(self, version: int) -> Folder:
        return self._folder / f"version={version:010d}"

    def _is_replay(self, key: str | None) -> bool:
        return key is not None and self.exists() and self._current.change_key == key

    def _partitions_of(self, rows: DataFrame) -> set[str]:
        if self._partition_by is None:
            return {_UNPARTITIONED_KEY}
        values = (
            rows.select(F.col(self._partition_by).cast("string")).distinct().collect()
        )
        return {
            f"{self._partition_by}={value or NULL_PARTITION}" for (value,) in values
        }

    def _read_partitions(self, names: Iterable[str]) -> DataFrame:
        versions = self._current.partition_versions
        paths = [(self._version_folder(versions[name]) / name).path for name in names]
        return self._read_files(
            StructType.fromJson(self._current.schema), self._folder, paths
        )

    def _read_files(
        self, schema: StructType, base_dir: Folder, paths: list[str]
    ) -> DataFrame:
        if not paths:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", base_dir.path)
        return reader.parquet(*paths).select(schema.fieldNames())

    def _publish(
        self,
        rows: DataFrame,
        unchanged_partitions: dict[str, int],
        key: str | None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        version = self._current.version + 1 if self.exists() else 1
        with self._version_folder(version).draft() as staging_dir:
            write_parquet(rows, staging_dir.path, self._partition_by, self._gather)
            if check is not None:
                check(self._read_files(rows.schema, staging_dir, [staging_dir.path]))
            names = (
                staging_dir.names(f"{self._partition_by}=")
                if self._partition_by
                else [_UNPARTITIONED_KEY]
            )
            partition_versions = unchanged_partitions | dict.fromkeys(names, version)
            manifest = _Manifest(
                version, rows.schema.jsonValue(), partition_versions, key
            )
            staging_dir.write_json(_MANIFEST, asdict(manifest))
        self._current = manifest


def publish(
    rows: DataFrame, path: str, partition_by: str | None = None, gather: bool = True
) -> DataFrame:
    """Commit ``rows`` as the current version of the table at ``path`` and read it back."""
    return (
        VersionedTable(rows.sparkSession, path, partition_by, gather)
        .replace(rows)
        .read()
    )
