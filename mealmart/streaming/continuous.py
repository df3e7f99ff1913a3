"""A long-running ingest that uses Spark's built-in watermark and state store.

This is the simpler of the two ingest jobs: it runs as a single query. The trade-off is that
lateness depends on where the processing-time trigger places batch boundaries, and Spark keeps an
arbitrary record when a batch contains several for the same order.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mealmart.functions import times
from mealmart.operators import codec
from mealmart.operators.lateness import ALLOWED_LATENESS
from mealmart.schemas import ORDERS
from mealmart.session import default_settings, run_concurrently
from mealmart.sources.batch_table import BatchTable
from mealmart.sources.inputs import Inputs
from mealmart.sources.warehouse import WarehouseTable
from mealmart.streaming.archive import ArchiveFeed
from mealmart.streaming.job import (
    TRIGGER_INTERVAL,
    Batch,
    StreamJob,
    await_nonempty_batch,
    stop_gracefully,
)
from mealmart.streaming.quarantine import Quarantine

SALT_BUCKETS = 1024

# Spark's watermark starts at the Unix epoch. Shift event times so that even year 1 falls after it.
_EVENT_TIME_SHIFT = timedelta(days=720_000)
# By default Spark filters late records with the previous batch's watermark, to protect rows buffered
# by an upstream stateful operator. Deduplication buffers no rows, so the current watermark is safe.
_CURRENT_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


class WatermarkIngest(StreamJob):
    """Appends one on-time record per order to ``<target>/fact_orders``, exactly once.

    With ``forget_ids`` the state stays bounded: an id is evicted once the watermark has passed
    its order, and may then be accepted again with a later order date. If a ``warehouse`` table is
    given, each batch is also appended to it.
    """

    uses_state_store = True

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        checkpoint: str,
        allowed_lateness: timedelta = ALLOWED_LATENESS,
        forget_ids: bool = False,
        warehouse: WarehouseTable | None = None,
    ) -> None:
        super().__init__(spark, target, checkpoint)
        self._delay = f"{allowed_lateness // times.MICROSECOND} microseconds"
        self._forget_ids = forget_ids
        self._facts = BatchTable(spark, f"{target}/{ORDERS.name}")
        self._sinks = (
            [self._facts, warehouse.create_if_missing()] if warehouse else [self._facts]
        )
        self.quarantine = Quarantine(spark, target)

    def transform(self, records: DataFrame) -> DataFrame:
        """Return the deduplicated on-time orders along with the invalid records to quarantine.

        Invalid records get a null event time and a unique key, so they pass through deduplication
        without advancing the watermark or marking their order id as seen. Spark would shuffle all
        duplicates of an order to one task, so a salted pass with short-lived state runs first to
        reduce skew.
        """
        micros = (
            times.epoch_micros(F.col("order_date"))
            + _EVENT_TIME_SHIFT // times.MICROSECOND
        )
        event_time = F.when(codec.is_valid(), F.timestamp_micros(micros))
        invalid_row_key = F.when(
            ~codec.is_valid(), F.concat_ws(":", "shard_id", "sequence_number")
        )
        salt = F.pmod(F.xxhash64("sequence_number"), F.lit(SALT_BUCKETS))
        partially_deduplicated = (
            codec.clear_valid_payloads(codec.decode(records))
            .withColumns(
                {"event_time": event_time, "own_key": invalid_row_key, "salt": salt}
            )
            .withWatermark("event_time", self._delay)
            .dropDuplicatesWithinWatermark(["order_id", "own_key", "salt"])
        )
        if self._forget_ids:
            return partially_deduplicated.dropDuplicatesWithinWatermark(
                ["order_id", "own_key"]
            )
        return partially_deduplicated.dropDuplicates(["order_id", "own_key"])

    def process(self, batch: Batch) -> None:
        orders = batch.rows.where(codec.is_valid()).select(ORDERS.columns)
        appends = [partial(sink.append, orders, batch.key) for sink in self._sinks]
        run_concurrently(
            self.spark, [*appends, partial(self.quarantine.add, batch.rows, batch)]
        )

    def read(self) -> DataFrame:
        """Read the order fact table."""
        return self._facts.read(ORDERS.schema)

    def _launch(
        self, stream_df: DataFrame, trigger_interval: timedelta | None
    ) -> StreamingQuery:
        with default_settings(self.spark, _CURRENT_WATERMARK_SETTINGS):
            return super()._launch(stream_df, trigger_interval)


def run_continuous_ingest(
    spark: SparkSession, data_dir: str, portions: int = 3
) -> DataFrame:
    """Run a single ingest query on a five-second trigger while the log is replayed in chunks."""
    feed = ArchiveFeed(Inputs(spark, data_dir), portions)
    ingest = WatermarkIngest.private(spark)
    backlog = list(islice(feed.releases(), 1))
    query = feed.start(ingest, TRIGGER_INTERVAL)
    try:
        last_batch_id = -1
        for _ in chain(backlog, feed.releases()):
            last_batch_id = await_nonempty_batch(query, last_batch_id)
    finally:
        stop_gracefully(query)
    return ingest.read()
