"""Exact-size stratified sampling, independent of partitioning and row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.operators.joins import join_lookup
from mealmart.operators.ranking import top_n_per_group
from mealmart.sources.workspace import materialize


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per stratum, or all rows if there are fewer, and add ``sample_weight``.

    Each row gets an exponentially distributed sort key derived from a hash of its values, and the
    smallest keys are selected. Duplicate rows need independent keys, so they are counted first and
    only their first ``size`` order statistics are generated: for n duplicates, the gaps between
    keys are exponential with rates n, n - 1, ...
    Sampling runs on the hashes alone, and only the selected rows are fetched in full.
    """
    columns = df.columns
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hashed = df.withColumn(
        "row_hash", F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))
    )
    # Wrap the strata in a struct to make the join key null-safe.
    hashed = hashed.withColumn("stratum", F.struct(*strata))

    def add_exponential_gap(acc: Column, copy_index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64("row_hash", copy_index), 11) + 1
        ) / 2.0**53
        return acc - F.log(uniform) / (F.col("count") - copy_index)

    copy_indices = F.sequence(F.lit(0), F.least("count", F.lit(size)) - 1)
    candidates = (
        hashed.groupBy("stratum", "row_hash")
        .count()
        .withColumn("copy", F.explode(copy_indices))
        .withColumn(
            "wait",
            F.aggregate(F.sequence(F.lit(0), "copy"), F.lit(0.0), add_exponential_gap),
        )
    )
    selected = top_n_per_group(candidates, ["stratum"], ["wait", "row_hash"], size)
    weight = F.greatest(F.count("*") / size, F.lit(1.0)).alias("sample_weight")
    sampled_hashes = selected.groupBy("stratum", "row_hash").agg(
        F.count("*").cast("int").alias("draws")
    )
    sampled_hashes = materialize(
        sampled_hashes.join(hashed.groupBy("stratum").agg(weight), "stratum"), "drawn"
    )
    sampled_rows = join_lookup(
        hashed, sampled_hashes, ["stratum", "row_hash"], "inner"
    ).distinct()
    weights = F.array_repeat("sample_weight", F.col("draws"))
    return sampled_rows.select(*columns, F.explode(weights).alias("sample_weight"))
