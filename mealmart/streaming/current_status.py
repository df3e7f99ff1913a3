"""Track each order's latest status, unlike the ingest, which keeps only its first record."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.operators import codec
from mealmart.operators.dedup import arrival_order_struct, get_latest_record_per_order
from mealmart.operators.frames import create_empty_df, union_all
from mealmart.operators.joins import join_lookup
from mealmart.operators.totals import make_additive_merge
from mealmart.schemas import ARRIVAL_ORDER, MONEY_TOTAL, ORDERS
from mealmart.sources.change_log import ChangeLog
from mealmart.sources.inputs import Inputs
from mealmart.streaming.archive import run_over_archive
from mealmart.streaming.job import Batch, StreamJob
from mealmart.streaming.second_stage import SecondStage, TwoStageJob
from mealmart.streaming.state import BatchStateTable

_STATE_SCHEMA = (
    "order_id bigint, arrival_ts timestamp_ntz, shard_id string, sequence_number bigint, "
    "restaurant_id bigint, order_status string, order_value decimal(8,2)"
)
_BOARD_SCHEMA = (
    "restaurant_id bigint, order_status string, "
    "order_count bigint, valued_orders bigint, total_value decimal(18,2)"
)


class StatusUpsert(StreamJob):
    """Upserts each order's latest record into a fact table seeded with ``initial_orders``.

    A batch writes only the orders that it changes; see :class:`ChangeLog`. Each upserted row
    stores its record's arrival position, so an older record cannot overwrite it even if batches
    arrive out of order.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        checkpoint: str,
        initial_orders: DataFrame,
    ) -> None:
        super().__init__(spark, target, checkpoint)
        null_arrival = F.lit(None).cast(
            "struct<arrival_ts timestamp_ntz, shard_id string, sequence_number bigint>"
        )
        initial = _to_stored_schema(initial_orders, F.lit("kept"), null_arrival)
        self.table = ChangeLog(target, initial, _upsert_latest_records)

    def process(self, batch: Batch) -> None:
        latest = get_latest_record_per_order(batch.rows)
        changes = _to_stored_schema(latest, F.lit("inserted"), F.struct(*ARRIVAL_ORDER))
        self.table.append(changes, batch.stream_id, batch.number)

    def read(self) -> DataFrame:
        """Read the fact table; ``merge_action`` marks each row as kept, updated or inserted."""
        return self.table.read().select(*ORDERS.columns, "merge_action")


class StatusBoard(TwoStageJob):
    """Counts each restaurant's orders by their current status.

    When an order's state changes, its old state is retracted from the totals and the new one is
    added, so a batch reads and writes only the data for its own orders. Order states are written
    to Spark's state store one batch late, so each batch can look up the previous states.
    """

    def __init__(self, spark: SparkSession, target: str, checkpoint: str) -> None:
        super().__init__(spark, target, checkpoint)
        self.table = ChangeLog(
            target, create_empty_df(spark, _BOARD_SCHEMA), _merge_status_totals
        )
        self._unsettled = BatchStateTable(
            spark, f"{checkpoint}/unsettled", _STATE_SCHEMA
        )
        self.second_stage = SecondStage(
            spark, f"{checkpoint}/states", _get_latest_order_states
        )

    def transform(self, records: DataFrame) -> DataFrame:
        return codec.select_valid_orders(records).select(
            "order_id", *ARRIVAL_ORDER, "restaurant_id", "order_status", "order_value"
        )

    def process(self, batch: Batch) -> None:
        latest = batch.cache(get_latest_record_per_order(batch.rows))

        def update_totals(stored_states: DataFrame) -> None:
            old = stored_states.join(latest, "order_id", "semi")
            new = get_latest_record_per_order(latest.unionByName(old))
            changes = _merge_status_totals(
                _build_status_deltas(new, sign=1), _build_status_deltas(old, sign=-1)
            )
            self.table.append(changes, batch.stream_id, batch.number)

        updates_and_lookups = union_all(
            [self._unsettled.before(batch), latest.select("order_id")]
        )
        save_pending = partial(self._unsettled.save, batch, latest)
        self.second_stage.run(
            updates_and_lookups, batch, update_totals, beforehand=[save_pending]
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "restaurant_id",
            "order_status",
            "order_count",
            "if(valued_orders > 0, total_value, NULL) AS total_value",
        )


def run_order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a copy of the fact table, applying status updates and tip corrections."""
    orders = Inputs(spark, data_dir).orders
    return run_over_archive(StatusUpsert, spark, data_dir, initial_orders=orders)


def run_stream_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and count orders by restaurant and current status."""
    return run_over_archive(StatusBoard, spark, data_dir)


def _to_stored_schema(orders: DataFrame, action: Column, arrival: Column) -> DataFrame:
    return orders.select(
        *ORDERS.columns,
        action.alias("merge_action"),
        arrival.alias("arrival"),
    )


def _upsert_latest_records(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace all rows of each changed id with the latest by arrival; null arrivals sort first."""
    changed_ids = changes.select("order_id").distinct()
    latest = (
        changes.unionByName(join_lookup(stored, changed_ids, "order_id", "semi"))
        .groupBy("order_id")
        .agg(
            F.max(F.struct("arrival", *ORDERS.attributes)).alias("latest"),
            F.bool_and(F.col("merge_action") == "inserted").alias("is_new"),
        )
        .select("order_id", "latest.*", "is_new")
    )
    action = F.when(F.col("is_new"), "inserted").otherwise("updated")
    unchanged = join_lookup(stored, changed_ids, "order_id", "anti")
    return union_all([_to_stored_schema(latest, action, F.col("arrival")), unchanged])


def _get_latest_order_states(rows: DataFrame) -> DataFrame:
    """Return each order's latest state. An id-only row emits the state without changing it."""
    state = F.when(F.isnotnull("arrival_ts"), arrival_order_struct(rows))
    latest = rows.groupBy("order_id").agg(F.max(state).alias("state"))
    return latest.where("state IS NOT NULL").select("order_id", "state.*")


def _merge_status_totals(entries: DataFrame, more: DataFrame) -> DataFrame:
    """Sum both inputs by restaurant and status, dropping groups whose totals are all zero."""
    totals = make_additive_merge("restaurant_id", "order_status")(entries, more)
    return totals.where("order_count != 0 OR valued_orders != 0 OR total_value != 0")


def _build_status_deltas(states: DataFrame, sign: int) -> DataFrame:
    return states.select(
        "restaurant_id",
        "order_status",
        F.lit(sign).cast("bigint").alias("order_count"),
        (F.isnotnull("order_value").cast("bigint") * sign).alias("valued_orders"),
        (F.zeroifnull("order_value") * sign).cast(MONEY_TOTAL).alias("total_value"),
    )
