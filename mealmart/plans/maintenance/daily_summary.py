"""An incrementally refreshed summary table of orders per day and restaurant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions.orders import money_sum, order_day
from mealmart.operators.totals import make_additive_merge
from mealmart.plans.log.reprocess import extract_logged_orders
from mealmart.schemas import ORDERS
from mealmart.sources.batch_table import BatchTable
from mealmart.sources.inputs import Inputs
from mealmart.sources.versioned_table import VersionedTable
from mealmart.sources.workspace import new_output_path


class DailySummary:
    """Maintains the summary table and a ledger of the orders added by incremental refreshes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._summary = VersionedTable(
            spark, f"{path}/summary", partition_by="order_day"
        )
        self._ledger = BatchTable(spark, f"{path}/added_orders")

    def refresh(self, orders: DataFrame, records: DataFrame) -> None:
        """Merge in logged orders that are neither in the fact table nor added by a prior refresh.

        The first call builds the summary from ``orders``. After that, only day partitions with
        new orders are rewritten, regardless of their age.
        """
        if not self._summary.exists():
            self._summary.replace(_summarize(orders, added=False))
        self._apply_latest_additions()
        existing_ids = orders.select("order_id").distinct()
        missing_orders = extract_logged_orders(records).join(
            existing_ids, "order_id", "anti"
        )
        self._ledger.insert_missing(missing_orders.select(ORDERS.columns), "order_id")
        self._apply_latest_additions()

    def read(self) -> DataFrame:
        return self._summary.read()

    def _apply_latest_additions(self) -> None:
        """Idempotently merge the latest ledger batch, completing any interrupted refresh."""
        batch_keys = self._ledger.keys()
        if batch_keys:
            additions = _summarize(
                self._ledger.read(ORDERS.schema, batch_keys[-1]), added=True
            )
            self._summary.merge(
                additions,
                make_additive_merge("order_day", "restaurant_id"),
                batch_keys[-1],
            )


def run_daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table by day and restaurant, then merge in new orders from the log."""
    inputs = Inputs(spark, data_dir)
    summary = DailySummary(spark, new_output_path(spark, "daily-summary"))
    summary.refresh(inputs.orders, inputs.records_to_decode)
    return summary.read()


def _summarize(orders: DataFrame, added: bool) -> DataFrame:
    return orders.groupBy(order_day().alias("order_day"), "restaurant_id").agg(
        F.count("*").alias("order_count"),
        F.count_if(F.lit(added)).alias("added_orders"),
        money_sum("order_value").alias("total_value"),
    )
