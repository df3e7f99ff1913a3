"""Exact delivery time percentiles, computed from frequency counts instead of sorted rows.

Delivery times are whole minutes, so partial aggregation reduces a group of any size to one row
per distinct minute before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.operators.frames import filter_not_null


def count_by_delivery_time(deliveries: DataFrame, *keys: str) -> DataFrame:
    """Count rows by ``keys`` and ``delivery_time``, excluding null delivery times."""
    return (
        filter_not_null(deliveries, "delivery_time")
        .groupBy(*keys, "delivery_time")
        .count()
    )


def delivery_time_percentile(quantile: float) -> Column:
    """Aggregate :func:`count_by_delivery_time` output into a linearly interpolated percentile."""
    return F.percentile("delivery_time", quantile, F.col("count"))
