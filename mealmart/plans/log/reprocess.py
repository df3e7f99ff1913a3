"""Reprocess the full record log in batch, without dropping late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions import payloads
from mealmart.operators import codec
from mealmart.operators.dedup import get_first_record_per_order
from mealmart.schemas import ARRIVAL_ORDER, ORDERS
from mealmart.sources.batch_table import BatchTable
from mealmart.sources.inputs import Inputs
from mealmart.sources.workspace import new_output_path

_NUMERIC_KEY_PATTERN = r"\A-?[0-9]+\z"


def extract_logged_orders(records: DataFrame) -> DataFrame:
    """Return the first valid record for each order id, with its arrival metadata."""
    return get_first_record_per_order(codec.select_valid_orders(records))


def profile_resends(records: DataFrame) -> DataFrame:
    """Return each order's first version, record and version counts, and first and last arrival.

    Records that decode to the same values count as one version, regardless of JSON formatting.
    """
    versions = (
        codec.select_valid_orders(records)
        .groupBy(ORDERS.columns)
        .agg(
            F.count("*").alias("records"),
            F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
    )
    orders = versions.groupBy("order_id").agg(
        F.min(F.struct("arrival", *ORDERS.attributes)).alias("first"),
        F.sum("records").alias("record_count"),
        F.count("*").alias("version_count"),
        F.max("last_arrival").alias("last_arrival"),
    )
    return orders.select(
        "order_id",
        *(f"first.{name}" for name in ORDERS.attributes),
        "record_count",
        "version_count",
        F.col("first.arrival.arrival_ts").alias("first_arrival"),
        "last_arrival",
    )


def find_recoverable_orders(records: DataFrame) -> DataFrame:
    """Reconstruct orders that have no valid record from their first invalid JSON object.

    A missing order id falls back to the partition key. Fields that cannot be stored are null.
    """
    key = F.col("partition_key")
    order_id = F.coalesce(
        "order_id", F.when(key.rlike(_NUMERIC_KEY_PATTERN), key.try_cast("bigint"))
    )
    status = F.col("order_status")
    candidates = (
        codec.decode(records)
        .where(
            codec.is_valid()
            | ~F.col("reason").isin(payloads.EMPTY, payloads.NOT_OBJECT)
        )
        .withColumns(
            {
                "id_from_key": F.isnull("order_id"),
                "order_id": order_id,
                "order_status": F.when(~payloads.is_status_too_long(status), status),
            }
        )
        .where("order_id IS NOT NULL")
    )
    recovered_row = F.struct(*ARRIVAL_ORDER, *ORDERS.attributes, "id_from_key")
    return (
        candidates.groupBy("order_id")
        .agg(
            F.bool_or(codec.is_valid()).alias("has_valid_record"),
            F.min(F.when(~codec.is_valid(), recovered_row)).alias("first"),
        )
        .where("NOT has_valid_record")
        .select("order_id", "first.*")
        .select(*ORDERS.columns, "shard_id", "sequence_number", "id_from_key")
    )


def recover_orders(records: DataFrame, target: BatchTable) -> DataFrame:
    """Insert the recoverable orders missing from ``target``, and return the full table."""
    orders = find_recoverable_orders(records)
    target.insert_missing(orders, "order_id")
    return target.read(orders.schema)


def run_decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every raw record into ten typed order columns, with nulls for unparseable values."""
    decoded = codec.decode(Inputs(spark, data_dir).records_to_decode)
    return decoded.select("shard_id", "sequence_number", *ORDERS.columns)


def run_batch_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log to one row per order, with resend statistics."""
    return profile_resends(Inputs(spark, data_dir).records_to_decode)


def run_quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the orders that appear only in invalid records."""
    target = BatchTable(spark, new_output_path(spark, "recovered-orders"))
    return recover_orders(Inputs(spark, data_dir).records_to_decode, target)
