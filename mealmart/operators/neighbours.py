"""Pair each value in a sorted sequence with its successor, for sequences of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmart.operators.frames import union_all


def find_adjacent_pairs(
    df: DataFrame, keys: Sequence[str], value: Column, bucket_columns: Sequence[str]
) -> DataFrame:
    """Return one ``(earlier, later)`` row for each pair of consecutive distinct values per key.

    ``bucket_columns`` assign each value to range buckets, ordered from finest to coarsest. Values
    are paired within the finest buckets first. Only each bucket's min and max pass to the next
    level, so each sort is bounded by the number of values or sub-buckets in one bucket.
    """
    distinct_values = df.select(*keys, *bucket_columns, value.alias("low")).distinct()
    spans = distinct_values.withColumn("high", F.col("low"))
    pairs = []
    for level in range(len(bucket_columns)):
        partition_keys = [*keys, *bucket_columns[level:]]
        # The pairing window and the next level's aggregation reuse this shuffle.
        partitioned = spans.repartition(*partition_keys)
        pairs.append(_pair_adjacent_spans(partitioned, keys, partition_keys))
        spans = partitioned.groupBy(partition_keys).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    pairs.append(_pair_adjacent_spans(spans, keys, keys))
    return union_all(pairs)


def _pair_adjacent_spans(
    spans: DataFrame, keys: Sequence[str], partition_keys: Sequence[str]
) -> DataFrame:
    previous_high = F.lag("high").over(
        Window.partitionBy(*partition_keys).orderBy("low")
    )
    pairs = spans.select(
        *keys, previous_high.alias("earlier"), F.col("low").alias("later")
    )
    return pairs.where(F.col("earlier").isNotNull())
