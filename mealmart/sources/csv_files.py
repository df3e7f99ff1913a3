"""Read CSV files as numbered lines, so rejected rows can be traced to their source line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.operators.running import CHUNK_COLUMN, add_exclusive_prefix_sums
from mealmart.sources.workspace import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as ``file_name``, ``line_no`` and ``line_text`` columns.

    Large files are read in splits. Lines are numbered within each split and offset by the line
    count of the preceding splits, so no task has to process a whole file.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias(CHUNK_COLUMN),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    indexed = add_exclusive_prefix_sums(
        materialize(lines, "csv-lines"),
        ["file_name"],
        ["position"],
        earlier_lines=F.lit(1),
    )
    return indexed.select(
        "file_name", (F.col("earlier_lines") + 1).alias("line_no"), "line_text"
    )
