"""Size tasks by row count, so larger tables use more tasks instead of more memory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from math import ceil

from pyspark.sql import DataFrame

from mealmart.session import overridden_setting

ROWS_PER_TASK = 250_000

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# These limits are low because Spark measures compressed partition sizes, before joins widen rows.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def estimate_task_count(rows: DataFrame) -> int:
    """Return the number of tasks needed at ``ROWS_PER_TASK`` rows each, at least one per core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(cores, ceil(rows.count() / ROWS_PER_TASK))


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily use small scan and shuffle partitions for ``rows`` and lower skew thresholds."""
    spark = rows.sparkSession
    num_partitions = max(
        estimate_task_count(rows), int(spark.conf.get(_PARTITIONS_SETTING))
    )
    with ExitStack() as stack:
        for name, value in {
            **_SMALL_PARTITION_SETTINGS,
            _PARTITIONS_SETTING: str(num_partitions),
        }.items():
            stack.enter_context(overridden_setting(spark, name, value))
        yield
