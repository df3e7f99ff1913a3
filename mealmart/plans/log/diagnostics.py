"""Record log diagnostics for shard sizing, ingest tuning and schema drift detection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealmart.functions import payloads, times
from mealmart.functions.structs import named_struct
from mealmart.operators import codec, lateness
from mealmart.schemas import ARRIVAL_ORDER
from mealmart.sources.inputs import Inputs
from mealmart.sources.workspace import materialize

# Candidate allowed-lateness thresholds: 1 minute, 10 minutes, 1 hour, 1 day, 30 days.
LATENESS_MINUTES = (1, 10, 60, 1440, 43200)


def compute_shard_throughput(records: DataFrame) -> DataFrame:
    """Compute record, key and byte counts, peak rate and traffic share per shard and hour."""
    arrival_ts = F.col("arrival_ts")
    join_keys = ["shard_id", "arrival_hour"]
    throughput = (
        records.groupBy(
            "shard_id", times.floor_to(arrival_ts, times.SECOND).alias("arrival_ts")
        )
        .agg(
            F.count("*").alias("records"),
            F.sum(F.length("payload")).alias("bytes"),
            F.max(F.length("payload")).cast("bigint").alias("largest"),
        )
        .groupBy(
            "shard_id", times.floor_to(arrival_ts, times.HOUR).alias("arrival_hour")
        )
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("bytes").alias("payload_bytes"),
            F.max("largest").alias("largest_payload"),
            F.max("records").alias("peak_per_second"),
        )
    )
    key_counts = records.groupBy(
        "shard_id", times.floor_to(arrival_ts, times.HOUR).alias("arrival_hour")
    ).agg(F.count_distinct("partition_key").alias("key_count"))
    hour_total = F.sum("record_count").over(Window.partitionBy("arrival_hour"))
    return throughput.join(key_counts, join_keys).select(
        *join_keys,
        "record_count",
        "key_count",
        "payload_bytes",
        "largest_payload",
        "peak_per_second",
        (F.col("record_count") / hour_total).alias("hour_share"),
    )


def evaluate_lateness_thresholds(
    records: DataFrame, minutes: Sequence[int] = LATENESS_MINUTES
) -> DataFrame:
    """Count dropped records, lost orders and retained orders for each lateness threshold.

    An order is lost if all of its records are late. The log is decoded once for all thresholds.
    """
    events = codec.select_valid_orders(records).select(
        "arrival_ts", "order_id", "order_date"
    )
    events = materialize(events, "dated-records")
    with_prior_max = lateness.with_newest_earlier(events)
    late_columns = {threshold: f"late_at_{threshold}" for threshold in minutes}
    counts_by_order = with_prior_max.groupBy("order_id").agg(
        F.count("*").alias("records"),
        *(
            F.count_if(lateness.is_late(threshold * times.MINUTE)).alias(late_column)
            for threshold, late_column in late_columns.items()
        ),
    )
    metrics = [
        named_struct(
            allowed_minutes=F.lit(threshold),
            late_records=F.zeroifnull(F.sum(late_column)),
            lost_orders=F.expr(f"count_if({late_column} = records)"),
            kept_orders=F.expr(f"count_if({late_column} < records)"),
        )
        for threshold, late_column in late_columns.items()
    ]
    return counts_by_order.agg(F.array(*metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def compute_clock_skew_losses(
    records: DataFrame, allowed_lateness: timedelta = lateness.ALLOWED_LATENESS
) -> DataFrame:
    """Count the on-time records that each future-dated order caused to be dropped as late.

    A record is on time if it arrived less than ``allowed_lateness`` after its own order date.
    When records share a future date, the drops are attributed to the first one to arrive.
    """
    events = codec.select_valid_orders(records).select(
        *ARRIVAL_ORDER, "order_id", "order_date"
    )
    events = materialize(events, "dated-records")
    is_on_time = F.col("order_date") > F.col("arrival_ts") - times.interval(
        allowed_lateness
    )
    dropped_counts = (
        lateness.with_newest_earlier(events)
        .where(lateness.is_late(allowed_lateness) & is_on_time)
        .groupBy(F.col("newest_earlier").alias("order_date"))
        .agg(F.count("*").alias("records_dropped"))
    )
    future_dated = (
        events.where("order_date > arrival_ts")
        .groupBy("order_date")
        .agg(F.min(F.struct(*ARRIVAL_ORDER, "order_id")).alias("first"))
        .select("first.*", "order_date")
    )
    return future_dated.join(dropped_counts, "order_date").select(
        "order_id",
        "shard_id",
        "sequence_number",
        "arrival_ts",
        "order_date",
        "records_dropped",
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Report the record count and first and last arrival per top-level field and JSON type.

    Payload shapes are inferred map-side, so only the per-shape aggregates are shuffled.
    """
    shape_stats = records.groupBy(
        payloads.infer_payload_shape(F.col("payload")).alias("shape")
    ).agg(
        F.count("*").alias("records"),
        F.min("arrival_ts").alias("first"),
        F.max("arrival_ts").alias("last"),
    )
    return (
        shape_stats.select("*", F.inline("shape"))
        .groupBy(F.col("name").alias("field_name"), F.col("kind").alias("value_kind"))
        .agg(
            F.col("name").isin(*payloads.PAYLOAD_FIELDS).alias("in_schema"),
            F.sum("records").alias("record_count"),
            F.min("first").alias("first_arrival"),
            F.max("last").alias("last_arrival"),
        )
    )


def run_shard_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly and peak throughput per shard, to help choose the log's shard count."""
    return compute_shard_throughput(Inputs(spark, data_dir).records)


def run_lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingest's data loss under each of five allowed-lateness thresholds."""
    return evaluate_lateness_thresholds(Inputs(spark, data_dir).records_to_decode)


def run_clock_skew_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the future-dated orders that made the ingest drop on-time records, with counts."""
    return compute_clock_skew_losses(Inputs(spark, data_dir).records_to_decode)


def run_payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added, renamed and retyped payload fields, which decoding silently ignores."""
    return detect_schema_drift(Inputs(spark, data_dir).records_to_decode)
