"""Detect orders whose records have the wrong partition key or span multiple shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.operators import codec
from mealmart.sources.inputs import Inputs


def find_misrouted_orders(records: DataFrame) -> DataFrame:
    """Find orders whose valid records span shards or use a partition key other than the order id.

    Ordering is only guaranteed within a shard, so their status updates may arrive out of order.
    """
    routes = (
        codec.decode(records)
        .where(codec.is_valid())
        .groupBy("order_id", "partition_key")
        .agg(
            F.count("*").alias("records"),
            F.collect_set("shard_id").alias("shards"),
            F.min("arrival_ts").alias("first"),
            F.max("arrival_ts").alias("last"),
        )
        .select("*", F.posexplode("shards").alias("place", "shard_id"))
    )
    # Each key is exploded to one row per shard; use only the first to avoid double counting.
    records_per_key = F.when(F.col("place") == 0, F.col("records"))
    is_wrong_key = F.col("partition_key") != F.col("order_id").cast("string")
    shard_ids = F.sort_array(F.collect_set("shard_id"))
    return (
        routes.groupBy("order_id")
        .agg(
            F.sum(records_per_key).alias("record_count"),
            F.zeroifnull(F.sum(F.when(is_wrong_key, records_per_key))).alias(
                "wrong_key_records"
            ),
            F.count(records_per_key).alias("key_count"),
            F.size(shard_ids).cast("bigint").alias("shard_count"),
            F.array_join(shard_ids, ",").alias("shard_ids"),
            F.min("first").alias("first_arrival"),
            F.max("last").alias("last_arrival"),
        )
        .where("wrong_key_records > 0 OR shard_count > 1")
    )


def run_misrouted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders from either producer that have a wrong partition key or span multiple shards."""
    inputs = Inputs(spark, data_dir)
    return find_misrouted_orders(
        inputs.records_to_decode.unionByName(inputs.relayed_records)
    )
