"""Incrementally update tables of counts and sums by applying deltas."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def make_additive_merge(
    *keys: str, maxima: Collection[str] = ()
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that adds deltas to existing rows by ``keys``.

    Columns in ``maxima`` keep the maximum value instead of the sum.
    """

    def merge(existing: DataFrame, deltas: DataFrame) -> DataFrame:
        agg_exprs = [
            (F.max(name) if name in maxima else F.sum(name).cast(sql_type)).alias(name)
            for name, sql_type in existing.dtypes
            if name not in keys
        ]
        return (
            existing.unionByName(deltas)
            .groupBy(*keys)
            .agg(*agg_exprs)
            .select(existing.columns)
        )

    return merge
