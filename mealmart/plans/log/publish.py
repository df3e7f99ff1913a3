"""Publish orders to a sharded record log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions import times
from mealmart.operators import codec
from mealmart.operators.frames import create_empty_df, filter_not_null
from mealmart.schemas import ORDERS, RECORD_COLUMNS, RECORD_DDL
from mealmart.sources.batch_table import BatchTable
from mealmart.sources.folders import Folder
from mealmart.sources.inputs import Inputs
from mealmart.sources.parquet import write_parquet
from mealmart.sources.workspace import new_output_path

SHARD_COUNT = 16
SHARD_NAME_FORMAT = "shardId-%012d"

# Nested in the batch directory so that one rename commits both the records and the unpublished
# orders. The leading underscore hides it from readers of the records.
_STAGING_PATH = "_unpublished/orders"


def build_log_records(
    orders: DataFrame,
    shard_count: int,
    first_sequence_number: int,
    arrival_ts: datetime,
) -> DataFrame:
    """Build one record per order with a non-null id, assigning its shard by hashing the id.

    Each task draws sequence numbers from its own range, so they are unique but not consecutive.
    The orders are then rebalanced into partitions of bounded size and sorted by shard. Encoding
    comes last, so the much larger payloads stream to their files without going through the sort.
    """
    if shard_count < 1:
        raise ValueError("a log needs at least one shard")
    shard_names = F.lit([SHARD_NAME_FORMAT % index for index in range(shard_count)])
    key_hash = F.xxhash64(F.col("order_id").cast("string"))
    position_cols = {
        "shard_id": F.get(
            shard_names, F.pmod(key_hash, F.lit(shard_count)).cast("int")
        ),
        "sequence_number": F.monotonically_increasing_id() + first_sequence_number,
    }
    sharded_orders = filter_not_null(orders, "order_id").withColumns(position_cols)
    by_shard = sharded_orders.hint("rebalance", "shard_id").sortWithinPartitions(
        *position_cols
    )
    records = codec.encode(by_shard, *position_cols).withColumn(
        "arrival_ts", times.instant(arrival_ts)
    )
    return records.select(*position_cols, "partition_key", "arrival_ts", "payload")


class RecordLog:
    """A record log stored as Parquet, with one directory per batch, partitioned by shard.

    ``records_path`` can be streamed as a file source. If two publishers run concurrently, one fails.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.records_path = f"{path}/records"
        self._records = BatchTable(spark, self.records_path)
        self._folder = Folder(spark, self.records_path)

    def publish(self, orders: DataFrame, shard_count: int = SHARD_COUNT) -> None:
        """Atomically append ``orders``, using the current time as their arrival timestamp.

        Their sequence numbers are higher than any in the log. Orders with a null id have no
        partition key, so they are quarantined instead; see :meth:`unpublished`.
        """
        committed_keys = self._records.keys()
        first_sequence = (
            self._last_sequence_number(committed_keys[-1]) + 1 if committed_keys else 1
        )
        batch_key = f"{len(committed_keys):010d}-{first_sequence}"
        records = build_log_records(
            orders, shard_count, first_sequence, datetime.now(timezone.utc)
        )
        with (self._folder / f"batch={batch_key}").draft() as temp_dir:
            by_shard = records.withColumn("shard", F.col("shard_id"))
            write_parquet(by_shard, temp_dir.path, "shard", gather=False)
            null_id_orders = orders.where("order_id IS NULL").select(ORDERS.columns)
            write_parquet(null_id_orders, (temp_dir / _STAGING_PATH).path)

    def read(self) -> DataFrame:
        """Read all records. Filters on ``shard_id`` benefit from partition pruning."""
        records = self._records.read(f"{RECORD_DDL}, shard string")
        return records.withColumn("shard_id", F.col("shard")).select(RECORD_COLUMNS)

    def unpublished(self) -> DataFrame:
        """Return the orders that were quarantined for having a null id."""
        spark = self._folder.spark
        paths = [
            (self._folder / name / _STAGING_PATH).path
            for name in self._folder.names("batch=")
        ]
        reader = spark.read.schema(ORDERS.schema)
        return (
            reader.parquet(*paths) if paths else create_empty_df(spark, ORDERS.schema)
        )

    def _last_sequence_number(self, batch_key: str) -> int:
        """Return a batch's highest sequence number, or its starting one if the batch is empty."""
        batch = self._records.read("sequence_number bigint", batch_key)
        return batch.agg(F.max("sequence_number")).first()[0] or int(
            batch_key.partition("-")[2]
        )


def run_publish_orders(
    spark: SparkSession,
    data_dir: str,
    log_path: str | None = None,
    shard_count: int = SHARD_COUNT,
) -> DataFrame:
    """Publish the fact table's orders to a sharded log as JSON records, and read the log back."""
    log = RecordLog(spark, log_path or new_output_path(spark, "record-log"))
    log.publish(Inputs(spark, data_dir).orders_to_rewrite, shard_count)
    return log.read().drop("arrival_ts")


def run_encode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each order as a partition key and JSON payload for a message broker."""
    return codec.encode(
        filter_not_null(Inputs(spark, data_dir).orders_to_rewrite, "order_id")
    )
