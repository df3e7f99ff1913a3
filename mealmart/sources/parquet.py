"""Write Parquet directories while controlling the number of output files."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Spark's placeholder for null values in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, gather: bool = True
) -> None:
    """Write ``rows`` to a new directory, optionally partitioned by ``partition_by``.

    With ``gather`` the rows are rebalanced first, which puts a small partition in one file and
    splits a large one across tasks. Without it there is no shuffle, and each task writes one file
    per partition value in its input, which suits low-cardinality columns.
    """
    if partition_by is None:
        rows.write.parquet(path)
        return
    if gather:
        rows = rows.hint("rebalance", partition_by)
    rows.write.partitionBy(partition_by).parquet(path)
