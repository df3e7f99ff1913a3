"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from mealmart.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="mealmart-"))
        path = context.getCheckpointDir()
    return Folder(spark, path) / "mealmart"


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique output path for a job whose caller did not specify one."""
    return get_shared_folder(spark).new_child(label).path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner
    accurate size statistics. The files are removed when the application ends.
    """
    spark = rows.sparkSession
    path = (get_shared_folder(spark).temporary_child(label) / "rows").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
