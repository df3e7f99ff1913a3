"""Find the most frequent restaurants (heavy hitters) in the record stream using bounded memory."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.operators import codec
from mealmart.operators.frames import filter_not_null
from mealmart.sources.versioned_table import VersionedTable
from mealmart.streaming.archive import run_over_archive
from mealmart.streaming.job import Batch, StreamJob

HEAVY_HITTER_THRESHOLD = 0.001
ERROR_TOLERANCE = 0.00025

_SUMMARY_SCHEMA = "total bigint, undercount bigint, counters array<struct<records bigint, restaurant_id bigint>>"


class RestaurantHeavyHitters(StreamJob):
    """Reports every restaurant with at least ``share`` of the records, to within ``error``.

    The state is one row: a Misra-Gries summary of ``1 / error`` counters, merged as in Agarwal et
    al. (2012). Each batch's exact counts are added to the counters, then all are decremented by the
    largest evicted count. ``undercount`` is the sum of those decrements; it bounds how far any
    counter falls below its true count, and stays under ``error`` times the total.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        checkpoint: str,
        share: float = HEAVY_HITTER_THRESHOLD,
        error: float = ERROR_TOLERANCE,
    ) -> None:
        if not 0 < error <= share:
            raise ValueError(
                "the error must be positive and at most the reported share"
            )
        super().__init__(spark, target, checkpoint)
        self._share = share
        self._capacity = ceil(1 / error)
        self.summary = VersionedTable(spark, target).create_if_missing(_SUMMARY_SCHEMA)

    def transform(self, records: DataFrame) -> DataFrame:
        return filter_not_null(
            codec.select_valid_orders(records), "restaurant_id"
        ).select("restaurant_id")

    def process(self, batch: Batch) -> None:
        previous_summary = self.summary.read()
        counters = previous_summary.select(F.inline("counters"), F.lit(0).alias("new"))
        increments = batch.rows.selectExpr("restaurant_id", "1L AS records", "1 AS new")
        counts = batch.cache(
            increments.unionByName(counters)
            .groupBy("restaurant_id")
            .agg(F.sum("records").alias("records"), F.sum("new").alias("new"))
        )
        top_counts = counts.orderBy(F.desc("records"), "restaurant_id").limit(
            self._capacity + 1
        )
        collected_counters = top_counts.agg(
            F.collect_list(F.struct("records", "restaurant_id")).alias("counters"),
            F.when(F.count("*") > self._capacity, F.min("records"))
            .otherwise(0)
            .alias("cut"),
        )
        retained = F.filter("counters", lambda entry: entry["records"] > F.col("cut"))
        decremented = F.transform(
            retained,
            lambda entry: entry.withField("records", entry["records"] - F.col("cut")),
        )
        summary = collected_counters.select(
            (
                _sum_as_scalar(previous_summary, "total")
                + _sum_as_scalar(counts, "new")
            ).alias("total"),
            (_sum_as_scalar(previous_summary, "undercount") + F.col("cut")).alias(
                "undercount"
            ),
            decremented.alias("counters"),
        )
        self.summary.replace(summary, batch.key)

    def read(self) -> DataFrame:
        """Return candidate heavy hitters, estimating each count as the midpoint of its bounds."""
        return (
            self.summary.read()
            .select("total", "undercount", F.inline("counters"))
            .where(
                F.col("records") + F.col("undercount") >= F.col("total") * self._share
            )
            .selectExpr(
                "restaurant_id",
                "records + undercount DIV 2 AS estimated_records",
                "total AS total_records",
            )
        )


def run_stream_heavy_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and estimate which restaurants account for at least 0.1% of the records."""
    return run_over_archive(RestaurantHeavyHitters, spark, data_dir)


def _sum_as_scalar(df: DataFrame, column: str) -> Column:
    return df.select(F.zeroifnull(F.sum(column))).scalar()
