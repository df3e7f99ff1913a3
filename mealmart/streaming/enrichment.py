"""Enrich streaming orders with names and categories from the dimension tables."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from mealmart.operators import codec
from mealmart.operators.frames import create_empty_df
from mealmart.operators.star import join_dimensions, deduplicate_dimension
from mealmart.schemas import ORDERS
from mealmart.session import run_concurrently
from mealmart.sources.batch_table import BatchTable
from mealmart.sources.inputs import Inputs
from mealmart.sources.workspace import materialize
from mealmart.streaming.archive import run_over_archive
from mealmart.streaming.job import Batch, StreamJob
from mealmart.streaming.state import get_first_records


class OrderEnrichment(StreamJob):
    """Appends each order once, enriched with dimension attributes.

    An unmatched join key yields null attributes and does not delay the order. The dimensions are
    snapshotted once, on the first batch. A restart picks up their changes.
    """

    output_mode = "update"
    uses_state_store = True

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        checkpoint: str,
        customers: DataFrame,
        restaurants: DataFrame,
        riders: DataFrame,
    ) -> None:
        super().__init__(spark, target, checkpoint)
        self._table = BatchTable(spark, target)
        self._details = [
            deduplicate_dimension(customers).select("customer_id", "customer_name"),
            deduplicate_dimension(restaurants).select(
                "restaurant_id", "restaurant_name", "cuisine_type"
            ),
            deduplicate_dimension(riders).select(
                "rider_id", "rider_name", "rider_vehicle_type"
            ),
        ]

    def transform(self, records: DataFrame) -> DataFrame:
        return get_first_records(codec.select_valid_orders(records)).select(
            ORDERS.columns
        )

    def process(self, batch: Batch) -> None:
        self._table.append(join_dimensions(batch.rows, *self._snapshots), batch.key)

    def read(self) -> DataFrame:
        return self._table.read(
            join_dimensions(
                create_empty_df(self.spark, ORDERS.schema), *self._details
            ).schema
        )

    @cached_property
    def _snapshots(self) -> list[DataFrame]:
        writes = [
            partial(materialize, dimension, "details") for dimension in self._details
        ]
        return run_concurrently(self.spark, writes)


def run_stream_enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a table of orders with customer, restaurant and rider attributes."""
    inputs = Inputs(spark, data_dir)
    return run_over_archive(
        OrderEnrichment,
        spark,
        data_dir,
        customers=inputs.customers,
        restaurants=inputs.restaurants,
        riders=inputs.riders,
    )
