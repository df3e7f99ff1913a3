"""Decode records into orders and encode orders as records, for both batch and streaming."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.functions import payloads
from mealmart.functions.structs import explode_structs
from mealmart.schemas import ARRIVAL_ORDER, ORDERS


def decode(records: DataFrame) -> DataFrame:
    """Add the ten order columns and ``reason``, the validation error (null for valid records).

    No records are dropped. A field that cannot be parsed is null; other fields are unaffected.
    """
    df = records
    for name, column in _build_decoding_columns().items():
        df = df.withColumn(name, column)
    return df.select(*records.columns, explode_structs(F.col("decoded")))


def is_valid() -> Column:
    """Return whether a decoded record is a valid order."""
    return F.col("reason").isNull()


def select_valid_orders(records: DataFrame) -> DataFrame:
    """Decode records and return the arrival-order and ten order columns of the valid ones."""
    return decode(records).where(is_valid()).select(*ARRIVAL_ORDER, *ORDERS.columns)


def clear_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Set ``payload`` to null for valid records, so only invalid ones retain their raw bytes."""
    return decoded.withColumn("payload", F.when(~is_valid(), F.col("payload")))


def encode(orders: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Encode orders as ``payload`` and ``partition_key``, the order id cast to a string.

    The ``passthrough_cols`` are preserved and come first in the output.
    """
    return orders.select(
        *passthrough_cols,
        F.col("order_id").cast("string").alias("partition_key"),
        payloads.encode_order().alias("payload"),
    )


@cache
def _build_decoding_columns() -> dict[str, Column]:
    """Build decoding columns in dependency order, kept separate so the fast path uses codegen.

    The result is cached per process because building it takes thousands of JVM calls.
    """
    payload = F.col("payload")
    canonical = F.col("usual")
    is_complete = (
        canonical["order_id"].isNotNull() & canonical["order_date"].isNotNull()
    )
    return {
        "members": payloads.split_canonical_members(payload),
        "usual": payloads.parse_canonical_layout(F.col("members")),
        "decoded": F.when(is_complete, canonical).otherwise(
            payloads.parse_any_layout(payload)
        ),
    }
