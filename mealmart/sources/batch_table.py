"""An append-only Parquet table that stores each batch exactly once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mealmart.operators.frames import create_empty_df
from mealmart.sources.folders import Folder
from mealmart.sources.parquet import write_parquet


class BatchTable:
    """A table stored under ``<path>/batch=<key>``, readable by any Parquet reader."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        gather: bool = True,
    ) -> None:
        self._folder = Folder(spark, path)
        self._write = partial(write_parquet, partition_by=partition_by, gather=gather)

    def append(self, df: DataFrame, key: str) -> None:
        """Idempotently write ``df`` as batch ``key``, skipping it if already committed."""
        if not (self._folder / f"batch={key}").exists():
            self.append_new(df, key)

    def append_new(self, df: DataFrame, key: str) -> None:
        """Write ``df`` as batch ``key``; raise ``FileExistsError`` if the batch exists."""
        with (self._folder / f"batch={key}").draft() as staging_dir:
            self._write(df, staging_dir.path)

    def insert_missing(self, df: DataFrame, id_column: str) -> str:
        """Append rows whose ID is not yet in the table as one new batch, and return its key."""
        key = f"insert-{len(self.keys()):010d}"
        existing_ids = self.read(df.select(id_column).schema).distinct()
        self.append_new(df.join(existing_ids, id_column, "anti"), key)
        return key

    def has(self, key: str) -> bool:
        """Return whether batch ``key`` exists."""
        return (self._folder / f"batch={key}").exists()

    def keys(self) -> list[str]:
        """Return the sorted keys of the committed batches."""
        return [name.removeprefix("batch=") for name in self._folder.names("batch=")]

    def read(self, schema: StructType | str, key: str | None = None) -> DataFrame:
        """Read all batches, or only batch ``key``, with ``schema``. A missing path is empty."""
        spark = self._folder.spark
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        folder = self._folder if key is None else self._folder / f"batch={key}"
        if not folder.exists():
            return create_empty_df(spark, schema)
        return (
            spark.read.schema(schema).parquet(folder.path).select(schema.fieldNames())
        )
