"""Many-to-one joins that tolerate key skew on the many side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, appending its non-key columns.

    No join hint is used. Spark broadcasts the lookup table if it is small enough; otherwise both
    sides are shuffled and adaptive query execution (AQE) splits skewed partitions. AQE skips the
    split if an adjacent operator shares the join's partitioning, as an aggregation on the same key
    does. Joining on copies of the keys ensures that no other operator shares that partitioning.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_copies = {
        f"{key}_copy": F.expr(f"nvl2(`{key}`, `{key}`, NULL)") for key in join_keys
    }
    joined = df.withColumns(key_copies).join(
        lookup_df.withColumns(key_copies).drop(*join_keys), list(key_copies), how
    )
    return joined.drop(*key_copies)
