"""Publish a model, its results and its quality metrics together as one versioned release."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from mealmart.sources.folders import Folder

_PREFIX = "release-"


def create_release(spark: SparkSession, target: str) -> AbstractContextManager[Folder]:
    """Open a hidden staging folder, published as the next release under ``target`` on success."""
    release_names = Folder(spark, target).names(_PREFIX)
    next_version = (
        int(release_names[-1].removeprefix(_PREFIX)) + 1 if release_names else 1
    )
    return (Folder(spark, target) / f"{_PREFIX}{next_version:06d}").draft()


def get_latest_release(spark: SparkSession, target: str) -> Folder:
    """Return the folder of the latest published release under ``target``."""
    release_names = Folder(spark, target).names(_PREFIX)
    if not release_names:
        raise FileNotFoundError(f"{target} holds no release")
    return Folder(spark, target) / release_names[-1]


def write_results(release: Folder, df: DataFrame) -> DataFrame:
    """Write the release's predictions and read them back for evaluation before publishing."""
    df.write.parquet((release / "results").path)
    return read_results(release)


def read_results(release: Folder) -> DataFrame:
    return release.spark.read.parquet((release / "results").path)
