"""Rank rows without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALT_BUCKETS = 256


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in the ``rank`` column.

    For small limits, Spark's window group limit optimization keeps only each task's top rows
    before the shuffle. Above its threshold, a salted first pass serves the same purpose.
    """

    def filter_top_n(candidates: DataFrame, *partition_keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return candidates.withColumn(rank, row_number).where(F.col(rank) <= limit)

    if limit > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        df = filter_top_n(
            df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))
        )
    return filter_top_n(df, *keys)
