"""Derive rider shifts and overlapping deliveries from orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealmart.functions import times
from mealmart.functions.orders import is_delivered
from mealmart.operators.frames import filter_not_null
from mealmart.operators.joins import join_lookup
from mealmart.sources.inputs import Inputs
from mealmart.sources.workspace import materialize

SHIFT_BREAK = timedelta(minutes=60)

_MINUTE_MICROS = times.MINUTE // times.MICROSECOND
# The finest grid has cells of 2^32 microseconds (about 72 minutes); each level is 16 times wider.
_FINEST_CELL_BITS = 32
_BITS_PER_GRID = 4
_TRIPS_PER_SLICE = 64


def sessionize_shifts(
    orders: DataFrame, shift_break: timedelta = SHIFT_BREAK
) -> DataFrame:
    """Sessionize each rider's deliveries into shifts, split on idle gaps over ``shift_break``.

    Deliveries last at least a minute, so those starting in the same minute overlap and can be
    pre-aggregated. This caps the window input at one row per rider per minute at any order volume.
    """
    busy_intervals = (
        _build_trip_intervals(orders)
        .groupBy("rider_id", F.col("start") - F.pmod("start", F.lit(_MINUTE_MICROS)))
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.count("*").alias("trips"),
        )
    )
    rider_window = Window.partitionBy("rider_id").orderBy("start")
    busy_until = F.max("end").over(
        rider_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_shift = (
        F.col("start") - F.col("busy_until") > shift_break // times.MICROSECOND
    )
    added_busy_micros = F.expr("greatest(end - greatest(start, busy_until), 0)")
    return (
        busy_intervals.withColumn("busy_until", busy_until)
        .withColumn("shift", F.count_if(is_new_shift).over(rider_window))
        .groupBy("rider_id", "shift")
        .agg(
            times.period_start(F.min("start"), times.MICROSECOND).alias("shift_start"),
            times.period_start(F.max("end"), times.MICROSECOND).alias("shift_end"),
            F.sum("trips").alias("deliveries"),
            (F.sum(added_busy_micros) / (F.max("end") - F.min("start"))).alias(
                "busy_share"
            ),
        )
        .drop("shift")
    )


def find_overlapping_deliveries(orders: DataFrame) -> DataFrame:
    """Return each rider's pairs of overlapping orders, with the overlap duration.

    Two trips overlap if one starts while the other is open. This is a binned range join: each trip
    is exploded into the few time grid cells it spans and joined only to trips starting there, so
    cost scales with the number of actual overlaps. Very long trips use a coarser grid to bound
    their cell count.
    """
    trips = filter_not_null(_build_trip_intervals(orders), "order_id")
    grid_bits = _grid_bits_for_duration(F.col("end") - F.col("start"))
    grids_in_use = (
        trips.select(grid_bits.alias("grid")).distinct().select(F.collect_list("grid"))
    )
    trips = trips.distinct()
    open_trips = trips.withColumn("grid", grid_bits).withColumn(
        "cell", F.expr("explode(sequence(start >> grid, (end - 1) >> grid))")
    )
    starting_trips = (
        trips.withColumn("grids", grids_in_use.scalar())
        .withColumn("grid", F.explode_outer("grids"))
        .selectExpr(
            "rider_id",
            "grid",
            "start >> grid AS cell",
            "order_id AS next_id",
            "start AS next_start",
            "end AS next_end",
        )
    )
    return (
        _meet_in_cells(open_trips, starting_trips)
        .where("order_id != next_id AND start <= next_start AND next_start < end")
        .groupBy(
            "rider_id",
            F.least("order_id", "next_id").alias("order_id"),
            F.greatest("order_id", "next_id").alias("other_order_id"),
        )
        .agg(
            (F.expr("max(least(end, next_end) - next_start)") / 1e6).alias(
                "overlap_seconds"
            )
        )
    )


def run_rider_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rider shifts and the fraction of each shift spent delivering."""
    return sessionize_shifts(Inputs(spark, data_dir).orders)


def run_rider_overlapping_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of orders that a rider carried at the same time."""
    return find_overlapping_deliveries(Inputs(spark, data_dir).orders)


def _meet_in_cells(open_trips: DataFrame, starting_trips: DataFrame) -> DataFrame:
    """Join open and starting trips by cell, salting skewed cells to spread them across tasks.

    A skewed cell has few input rows but many output pairs, so adaptive execution would not split
    it. The partition count is fixed for the same reason: it would coalesce the salted partitions.
    """
    join_keys = ["rider_id", "grid", "cell"]
    slices = F.ceil(F.count("*") / _TRIPS_PER_SLICE).alias("slices")
    skewed_cells = materialize(
        starting_trips.groupBy(join_keys).agg(slices).where("slices > 1"), "crowded"
    )
    num_salts = F.coalesce("slices", F.lit(1))
    num_partitions = int(
        skewed_cells.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def add_salt(trips: DataFrame, salt: Column) -> DataFrame:
        salted = (
            join_lookup(trips, skewed_cells, join_keys)
            .withColumn("slice", salt)
            .drop("slices")
        )
        return salted.repartition(num_partitions, *join_keys, "slice")

    replicated_trips = add_salt(
        open_trips, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_trips = add_salt(
        starting_trips, F.pmod(F.xxhash64("next_id", "next_start"), num_salts)
    )
    return replicated_trips.join(salted_trips, [*join_keys, "slice"])


def _build_trip_intervals(orders: DataFrame) -> DataFrame:
    """Return deliveries as half-open intervals ``[start, end)`` in epoch microseconds."""
    return (
        filter_not_null(orders, "rider_id", "order_date")
        .where(is_delivered() & (F.col("delivery_time") > 0))
        .withColumn("start", times.epoch_micros(F.col("order_date")))
        .withColumn(
            "end",
            F.col("start") + F.col("delivery_time").cast("bigint") * _MINUTE_MICROS,
        )
        .select("rider_id", "order_id", "start", "end")
    )


def _grid_bits_for_duration(duration_micros: Column) -> Column:
    """Return log2 of the cell width of the finest grid where the duration is under 16 cells."""
    level = F.floor((F.log2(duration_micros) - _FINEST_CELL_BITS) / _BITS_PER_GRID)
    return (F.greatest(level, F.lit(0)) * _BITS_PER_GRID + _FINEST_CELL_BITS).cast(
        "int"
    )
